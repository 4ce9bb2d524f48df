"""Exact, interpolated quartiles computed without collecting a group's values in one task.

Spark's ``percentile`` keeps all distinct values of a group in one buffer. This module counts the
values first and assigns them to log-scale bins. The bin totals identify the few bins that contain
the target ranks, and only those are sorted. A bin's width is 0.3% of its values' magnitude, so
around an amount of 10,000.00 it holds at most 2,800 distinct values, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    floor,
    lit,
    log2,
    signum,
    stddev_samp,
    struct,
    when,
    zeroifnull,
)

QUARTILES = {"p25": Decimal("0.25"), "p50": Decimal("0.50"), "p75": Decimal("0.75")}
BINS_PER_DOUBLING = 256


def compute_exact_quartiles(
    df: DataFrame, keys: Sequence[str], column: str, weight: str | None = None
) -> DataFrame:
    """Compute ``n``, ``p25``, ``p50`` and ``p75`` of `column` for each group with a non-null value.

    Quartile q is at position q * (n - 1) of the sorted values. Decimals stay exact. `weight` names
    an optional column holding the number of rows that each input row represents.
    """
    value = col(column)
    log_magnitude = log2(F.abs(value.cast("double")) + 1)
    bin_id = zeroifnull(signum(value) * floor(log_magnitude * BINS_PER_DOUBLING))
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, column)
        .agg((F.sum(weight) if weight else count("*")).alias("_rows"))
        # Wrapping the keys in a struct makes the join null-safe, and non-nullable join keys let both
        # branches below reuse this shuffle.
        .select(struct(*keys).alias("_group"), bin_id.alias("_bin"), value, "_rows")
    )

    positions = {
        name: (col("n") - 1) * lit(fraction) for name, fraction in QUARTILES.items()
    }
    group_window = Window.partitionBy("_group")
    cumulative_count = F.sum("_size").over(group_window.orderBy("_bin"))
    contains_rank = [
        (col("_before") <= ceil(position)) & (floor(position) < col("_through"))
        for position in positions.values()
    ]
    target_bins = (
        counts.groupBy("_group", "_bin")
        .agg(F.sum("_rows").alias("_size"))
        .withColumns(
            {"n": F.sum("_size").over(group_window), "_through": cumulative_count}
        )
        .withColumn("_before", col("_through") - col("_size"))
        .filter(reduce(or_, contains_rank))
    )

    bin_window = Window.partitionBy("_group", "_bin").orderBy(column)
    return (
        counts.join(target_bins, ["_group", "_bin"])
        .withColumn("_through", col("_before") + F.sum("_rows").over(bin_window))
        .groupBy("_group", "n")
        .agg(
            *(
                _interpolate_at_rank(value, position).alias(name)
                for name, position in positions.items()
            )
        )
        .select("_group.*", "n", *QUARTILES)
    )


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of `column` per group."""
    numeric_df = df.select(*keys, df[column].cast("double"))
    stats = numeric_df.groupBy(*keys).agg(
        count(column).alias("n"),
        avg(column).alias("mean"),
        stddev_samp(column).alias("std"),
        F.min(column).alias("min_value"),
        F.max(column).alias("max_value"),
    )
    group_key = struct(*keys).alias("_group")
    quartiles = compute_exact_quartiles(numeric_df, keys, column).select(
        group_key, *QUARTILES
    )
    return (
        stats.select(group_key, "*")
        .join(quartiles, "_group", "left")
        .select(*keys, "n", "mean", "std", "min_value", *QUARTILES, "max_value")
    )


def _interpolate_at_rank(value: Column, position: Column) -> Column:
    """Return an aggregate that interpolates `value` at a fractional rank using cumulative counts."""
    lower = F.min(when(col("_through") > floor(position), value))
    upper = F.min(when(col("_through") > ceil(position), value))
    return lower + (position % 1) * (upper - lower)
