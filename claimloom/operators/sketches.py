"""Single-pass estimates from fixed-size sketches, for columns too large to count exactly.

The DataFrame estimators take melted input (``column_name``, ``value``). Per-task sketches are merged
in two stages, so that no single task has to read a sketch from every input split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    map_from_arrays,
    spark_partition_id,
)

NUM_MERGE_GROUPS = 64
# 2**14 registers: distinct counts have a standard error of 0.8%.
HLL_PRECISION = 14
# Rank error is within 0.02% with 99% confidence.
QUANTILE_SKETCH_CAPACITY = 16_384
# Count error is below 0.1% of the number of values in the column.
MAX_TRACKED_ITEMS = 4_096


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch that can be stored and merged with others."""
    return hll_sketch_agg(value, HLL_PRECISION)


def distinct_estimate(sketch: Column | str) -> Column:
    """Aggregate HyperLogLog sketches into the estimated distinct count of their union."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_distinct(melted_df: DataFrame) -> DataFrame:
    """Compute each column's ``distinct_estimate`` and its exact ``row_count`` and ``null_count``."""
    partial_sketches = _group_for_merge(melted_df).agg(
        count("*").alias("rows"),
        count_if(isnull("value")).alias("nulls"),
        distinct_sketch("value").alias("sketch"),
    )
    return partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.sum("nulls").alias("null_count"),
        distinct_estimate("sketch").alias("distinct_estimate"),
    )


def estimate_quantiles(melted_df: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate `percentiles` for each bigint column that has non-null values.

    Returns ``pct``, the exact count ``n`` and an ``estimate``, which is always a value that occurs
    in the column.
    """
    partial_sketches = _group_for_merge(melted_df.dropna(subset="value")).agg(
        kll_sketch_agg_bigint("value", QUANTILE_SKETCH_CAPACITY).alias("sketch")
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        kll_merge_agg_bigint("sketch").alias("sketch")
    )
    estimates = kll_sketch_get_quantile_bigint(
        "sketch", lit([pct / 100 for pct in percentiles])
    )
    return merged_sketches.select(
        "column_name",
        kll_sketch_get_n_bigint("sketch").alias("n"),
        explode(map_from_arrays(lit(list(percentiles)), estimates)).alias(
            "pct", "estimate"
        ),
    )


def estimate_frequent_items(melted_df: DataFrame, min_share: float) -> DataFrame:
    """Find each ``item`` whose ``count_estimate`` is at least `min_share` of its column's ``n`` values."""
    max_tracked = lit(MAX_TRACKED_ITEMS)
    partial_sketches = _group_for_merge(melted_df.dropna(subset="value")).agg(
        count("*").alias("n"),
        call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
            "sketch"
        ),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("n").alias("n"),
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
    )
    items = inline(call_function("approx_top_k_estimate", col("sketch"), max_tracked))
    return (
        merged_sketches.select(
            "column_name", "n", items.alias("item", "count_estimate")
        )
        .filter(col("count_estimate") >= min_share * col("n"))
        .select("column_name", "item", "n", "count_estimate")
    )


def _group_for_merge(melted_df: DataFrame) -> GroupedData:
    with_merge_group = melted_df.withColumn(
        "merge_group", spark_partition_id() % NUM_MERGE_GROUPS
    )
    return with_merge_group.groupBy("column_name", "merge_group")
