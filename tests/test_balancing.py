"""Tests that a skew join matches a regular join and distributes a hot key across tasks."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, col, spark_partition_id

from claimloom.operators.balancing import skew_join, ensure_parallelism
from claimloom.operators.literals import literal_table
from claimloom.session import get_broadcast_threshold, setting, store
from tests.support import assert_rows_equal, to_tuples

LEFT_KEY_COUNTS = {1: 60, 2: 30, 3: 2, 4: 25, None: 40}
RIGHT_KEY_COUNTS = {1: 1, 2: 25, 3: 25, 5: 25, None: 2}
LEFT = [(key, n % 7) for key, size in LEFT_KEY_COUNTS.items() for n in range(size)]
RIGHT_ROWS = [(key, n) for key, size in RIGHT_KEY_COUNTS.items() for n in range(size)]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("strategy", ["broadcast", "split"])
def test_skew_join_matches_nested_loop_join(spark, request, strategy, how, null_safe):
    if strategy == "split":
        request.getfixturevalue("no_broadcast")
    expected = []
    for key, value in LEFT:
        matches = [
            (n,)
            for right_key, n in RIGHT_ROWS
            if right_key == key and (null_safe or key is not None)
        ]
        right_values_by_join_type = {
            "inner": matches,
            "left": matches or [(None,)],
            "semi": [()] if matches else [],
            "anti": [] if matches else [()],
        }
        expected += [
            (key, value, *right_values)
            for right_values in right_values_by_join_type[how]
        ]
    left_df = literal_table(spark, LEFT, "key bigint, a int")
    right_df = literal_table(spark, RIGHT_ROWS, "key bigint, b int")
    assert_rows_equal(
        skew_join(left_df, right_df, ["key"], how, null_safe, slice_rows=10), expected
    )


@pytest.mark.parametrize("null_safe", [False, True])
def test_skew_join_distributes_duplicate_rows_across_partitions(
    spark, no_broadcast, null_safe
):
    skewed_df = spark.range(0, 40_000, numPartitions=40).selectExpr(
        "id div 40000 AS key"
    )
    keys_df = spark.range(5).toDF("key")
    joined_df = skew_join(
        skewed_df, keys_df, ["key"], "left", null_safe, slice_rows=1_000
    )
    partition_counts = Counter(to_tuples(joined_df.select(spark_partition_id())))
    assert partition_counts.total() == 40_000
    assert max(partition_counts.values()) < 20_000


def test_skew_join_rejects_mismatched_key_types(spark):
    int_key_df = spark.range(1).select(col("id").cast("int"))
    with pytest.raises(TypeError):
        skew_join(spark.range(1), int_key_df, ["id"])


def test_stored_size_includes_string_bytes(spark):
    stored = store(literal_table(spark, [("ñ" * 1_000,), (None,)], "text string"))
    assert stored.rows == 2
    assert 2_000 < stored.bytes < 2_100
    assert stored.may_broadcast()
    assert not store(stored.frame.select(array("text").alias("texts"))).may_broadcast()


@pytest.mark.parametrize(
    ("text", "limit"), [("-1", -1), ("2MB", 2 * 1024**2), ("64k", 65_536)]
)
def test_broadcast_threshold_is_read_from_session_config(spark, text, limit):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", text):
        assert get_broadcast_threshold(spark) == limit


def test_ensure_parallelism_is_noop_with_enough_partitions(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df
