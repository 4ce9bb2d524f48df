"""Tests that lake table commits are idempotent and merges stay cheap as tables grow."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from claimloom.sources import lake_table
from claimloom.sources.files import Folder
from claimloom.sources.lake_table import LakeTable
from tests.support import assert_rows_equal


def total(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path))
    for label in ("a/b-c.json", "a/b-c.json", "other"):
        table.append(label, spark.range(1))
    assert table.applied() == ["a/b-c.json", "other"]
    assert_rows_equal(table.read(), [(0,), (0,)])


def test_each_commit_lists_log_directory_once(spark, tmp_path, monkeypatch):
    table = LakeTable(spark, str(tmp_path), total)
    df = spark.range(1).withColumn("n", lit(1))
    table.merge("first", df)
    list_calls, original_entries = [], Folder._entries
    monkeypatch.setattr(
        Folder,
        "_entries",
        lambda *args: list_calls.append(args) or original_entries(*args),
    )
    table.merge("second", df)
    table.append("third", df)
    assert len(list_calls) == 2


def test_rejects_commit_log_with_missing_version(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path))
    table.append("first", spark.range(1))
    (tmp_path / "log" / "0000000002-third.json").write_text("{}")
    with pytest.raises(ValueError, match="lost a record"):
        table.append("second", spark.range(1))


def test_folder_listing_preserves_special_characters(spark, tmp_path):
    names = ["100%25 ñ", "a, b", "line\nbreak", "why?#"]
    for name in [*names, "_hidden"]:
        (tmp_path / name).touch()
    assert Folder(spark, str(tmp_path)).names() == names


def test_small_appends_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lake_table, "MAX_SMALL_FOLDERS", 3)
    table = LakeTable(spark, str(tmp_path))
    for i in range(7):
        table.append(str(i), spark.range(i, i + 1))
        assert len(table.locations()) <= 3
    assert_rows_equal(table.read(), [(i,) for i in range(7)])


def test_reads_are_snapshot_isolated(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    snapshot_df = table.read()
    snapshot_locations = table.locations()
    table.replace(snapshot_df.select(snapshot_df.id + 5).toDF("id"))
    assert_rows_equal(snapshot_df, [(0,)])
    assert_rows_equal(table.read(), [(5,)])
    assert table.superseded() == snapshot_locations


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), total, rewrite_bytes=0)
    table.merge("base", spark.range(50_000).withColumn("n", lit(1)))
    (base_location,) = table.locations()
    for i in range(8):
        table.merge(f"delivery {i}", spark.range(2).withColumn("n", lit(10)))
        assert table.locations()[0] == base_location
        assert len(table.locations()) <= 4
    assert_rows_equal(
        table.read(lambda df: df.filter("id < 3")), [(0, 81), (1, 81), (2, 1)]
    )
    assert table.read().count() == 50_000
