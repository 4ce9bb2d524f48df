"""Tests that every join strategy, selected by the size of the small side, matches a plain join."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, nullif, xxhash64

from claimloom.llm import sieve
from claimloom.llm.frames import aggregate_for_join
from claimloom.session import setting, store
from claimloom.sources.scratch import ScratchSpace
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("threshold", "words", "useful"),
    [("1MB", 64, 100), ("-1", 64, 100), ("-1", 1, 100), ("-1", 64, 0)],
    ids=["broadcast", "sieve", "saturated sieve", "no sieve"],
)
def test_join_results_are_exact_for_every_strategy(
    spark, monkeypatch, threshold, words, useful
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    monkeypatch.setattr(sieve, "USEFUL_KEYS", useful)
    df = spark.range(-1, 200).select(nullif("id", lit(-1)).cast("int").alias("id"))
    annotations_df = store(spark.range(0, 300, 5).withColumn("half", col("id") / 2))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        assert_rows_equal(
            sieve.bloom_join(df, annotations_df),
            [(key, key / 2) for key in range(0, 200, 5)],
        )
        annotated_df, annotation_col = sieve.join_annotations(
            df, col("id"), annotations_df
        )
        expected = [(key, None if key % 5 else key / 2) for key in range(200)]
        assert_rows_equal(
            annotated_df.select("id", f"{annotation_col}.half"),
            [*expected, (None, None)],
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashed_df = spark.range(20_000).select(xxhash64("id").alias("hash"))
    hashes = hashed_df.toArrow()["hash"].to_numpy()
    candidates = sieve.BloomFilter(
        store(hashed_df.filter("hash % 4 = 0")), "hash"
    ).passing(hashes)
    members = np.flatnonzero(hashes % 4 == 0)
    assert set(members) <= set(candidates) and len(candidates) < len(members) + 20


def test_joining_aggregates_back_uses_skew_join_for_hot_key(
    spark, no_broadcast, capsys
):
    skewed_df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", expr("if(id % 3 = 0, -1, id)")
    )
    joined_df = skewed_df.join(
        aggregate_for_join(skewed_df, ["key"], F.min("id").alias("least")), "key"
    )
    with (
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        setting(spark, "spark.sql.shuffle.partitions", "64"),
    ):
        totals_df = joined_df.agg(F.sum("least"), F.sum("id"))
        totals_df.collect()
    totals_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark) as scratch:
        scratch_table = scratch.keep(spark.range(3))
        file = Path(urlparse(scratch_table.frame.inputFiles()[0]).path)
        assert scratch_table.rows == 3 and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parent.exists()
