"""Tests for the location of checkpoint and work directories."""

from pathlib import Path
from unittest import mock

import pytest

from claimloom.session import CHECKPOINT_DIR_KEY, new_work_dir, get_shared_dir, store


def test_checkpoints_and_work_dirs_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed = store(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed.frame.count() == 3
    assert new_work_dir(spark, "x").startswith(f"{checkpoint_dir}/x-")


def test_cluster_session_does_not_fall_back_to_local_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
