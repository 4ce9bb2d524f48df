"""Temporary storage for intermediate tables, cleaned up when the job is done with them."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from claimloom.session import (
    MaterializedFrame,
    new_work_dir,
    setting,
    materialize_as_parquet,
)
from claimloom.sources.files import OwnedFolder

SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = Lock()
_active_writers: Counter[SparkSession] = Counter()
_conf_overrides: dict[SparkSession, ExitStack] = {}


class ScratchSpace:
    """Context manager for temporary Parquet tables in shared storage, deleted on exit.

    A job's result must not depend on these tables, so finish with `store` or a write.
    """

    def __init__(self, spark: SparkSession):
        self._folder = OwnedFolder(spark, new_work_dir(spark, "scratch"))
        self._numbers = itertools.count()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

    def keep(self, df: DataFrame) -> MaterializedFrame:
        """Materialize `df` as Parquet, measure its size and delete its obsolete shuffle files."""
        with _enable_shuffle_cleanup(df.sparkSession):
            return materialize_as_parquet(
                df, f"{self._folder.absolute()}/{next(self._numbers)}"
            )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup until the session's last concurrent writer thread finishes."""
    with _lock:
        if not _active_writers[spark]:
            _conf_overrides[spark] = ExitStack()
            _conf_overrides[spark].enter_context(
                setting(spark, SHUFFLE_CLEANUP_CONF_KEY, "true")
            )
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                _conf_overrides.pop(spark).close()
