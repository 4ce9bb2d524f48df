"""Tests for seeds, models, JDBC loads and the full refresh, including interrupted runs."""

import os
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from claimloom.plans import refresh
from claimloom.plans.refresh_sql import PUBLISHED_ROW_COUNTS
from claimloom.plans.warehousing_sql import TYPED_CONSULTATIONS
from claimloom.sources import closures
from claimloom.sources.database import JDBC_CONF_PREFIX, Database
from claimloom.sources.exports import CLAIMS, CONSULTATIONS, PATHOLOGIES
from claimloom.sources.lake import Lake
from tests.support import (
    SimulatedFailure,
    assert_matches_sql,
    assert_rows_equal,
    stop_at_commit,
    to_tuples,
)


def test_publish_supports_relative_lake_root(spark, tmp_path):
    warehouse = Lake(spark, os.path.relpath(tmp_path / "100% it's")).warehouse
    for row_count in (1, 2):
        assert (
            warehouse.publish("nearby.numbers", spark.range(row_count)).count()
            == row_count
        )


def test_publish_does_not_replace_managed_table(spark, tmp_path):
    spark.range(1).write.saveAsTable("default.precious")
    with pytest.raises(ValueError, match="owns its files"):
        Lake(spark, str(tmp_path)).warehouse.publish(
            "default.precious", spark.range(2).toDF("n")
        )
    assert_rows_equal(spark.table("default.precious"), [(0,)])


def test_jdbc_load_is_rewritten_when_task_retry_duplicates_rows(
    spark, tmp_path, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc
    retry_modes = ["append"]

    def duplicate_first_write(writer, url, table, mode, properties):
        original_jdbc(writer, url, table, mode, properties)
        if retry_modes:
            original_jdbc(writer, url, table, retry_modes.pop(), properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = Database(f"jdbc:derby:{tmp_path}/database;create=true", "mart")
    database.replace("numbers", spark.range(3))
    assert not retry_modes
    assert_rows_equal(database.read(spark, "numbers"), [(0,), (1,), (2,)])


def test_failed_load_preserves_existing_table_without_extra_columns(spark, tmp_path):
    database = Database(f"jdbc:derby:{tmp_path}/database;create=true", "mart")
    database.replace("numbers", spark.range(100))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        database.replace("numbers", spark.range(9).selectExpr("1 / (id - 8) AS id"))
    assert_rows_equal(
        spark.read.jdbc(database.url, "mart.numbers"), [(key,) for key in range(100)]
    )
    assert (
        database.read(spark, "numbers").rdd.getNumPartitions() == database.connections
    )
    user_tables_query = (
        "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') own"
    )
    assert_rows_equal(spark.read.jdbc(database.url, user_tables_query), [("NUMBERS",)])


def test_refresh_parses_closures_once(spark, awkward_data, tmp_path):
    with mock.patch.object(
        closures, "with_form", wraps=closures.with_form
    ) as parse_spy:
        refresh.full_refresh(spark, awkward_data, str(tmp_path), [], refresh.MODELS[:1])
    assert parse_spy.call_count == 1
    assert_matches_sql(
        spark.table("models.consultation_table"), awkward_data, TYPED_CONSULTATIONS
    )


def test_connection_settings_are_read_from_session_conf(spark):
    # The URL and credentials are dummy test values.
    settings = {
        "url": "jdbc:postgresql://db.example/x",
        "connections": "9",
        "password": "made-up",
    }
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(JDBC_CONF_PREFIX + key, value)
    database = Database.from_session(session)
    assert database == Database(
        settings["url"], "warehouse", {"password": "made-up"}, 9
    )
    assert "made-up" not in repr(database)


@pytest.mark.parametrize("commits", [0, 5, 7])
def test_refresh_resumes_after_failure_and_starts_new_run_after_success(
    spark, awkward_data, tmp_path, commits
):
    def list_completion_markers(run_id: str) -> list:
        return list((tmp_path / "progress" / "refresh" / run_id).glob("*.finished"))

    with stop_at_commit(commits), pytest.raises(SimulatedFailure):
        refresh.full_refresh(spark, awkward_data, str(tmp_path))
    assert len(list_completion_markers("000000")) == 2 + commits
    flat_files = sorted((tmp_path / "preprocessed" / "consultations.csv").iterdir())

    for table in ("bronze.claims", "models.all_claims"):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    resumed_df = refresh.full_refresh(spark, awkward_data, str(tmp_path))
    assert_matches_sql(resumed_df, awkward_data, PUBLISHED_ROW_COUNTS)
    assert len(list_completion_markers("000000")) == 10
    assert (
        sorted((tmp_path / "preprocessed" / "consultations.csv").iterdir())
        == flat_files
    )
    outcomes_df = Lake(spark, str(tmp_path)).table(refresh.TEST_OUTCOMES).read()
    assert (outcomes_df.count(), outcomes_df.filter("passed").count()) == (4, 2)

    rerun_df = refresh.full_refresh(spark, awkward_data, str(tmp_path))
    assert_matches_sql(rerun_df, awkward_data, PUBLISHED_ROW_COUNTS)
    assert len(list_completion_markers("000001")) == 10
