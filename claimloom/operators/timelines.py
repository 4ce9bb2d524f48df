"""Latest-version deduplication, as-of joins and interval merging.

Every window function here runs on data pre-aggregated to one row per key and day. The size of a
window partition is therefore bounded by the date range, however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from claimloom.operators.balancing import skew_join


def get_latest_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Return the row with the highest `version_col` per `key`. Tied rows must be identical."""
    value_cols = [name for name in df.columns if name != key]
    return df.groupBy(key).agg(
        *(max_by(name, version_col).alias(name) for name in value_cols)
    )


def deduplicate_by_precedence(
    df: DataFrame, key: str, precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest row per `key`, comparing `precedence` columns in order with nulls lowest."""
    return (
        df.groupBy(key)
        .agg(F.max(struct(*precedence)).alias("row"))
        .select(key, "row.*")
    )


def asof_join_max(
    df: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Add to each row the maximum `value_col` of its key's `events` on or before its `date_col`.

    This as-of join avoids pairing rows with events: the lookup dates are unioned into the event
    timeline and resolved with a running maximum. Null keys and dates never match.
    """
    join_keys = [*keys, date_col]
    lookups = df.select(*join_keys, lit(True).alias("_asked"))
    timeline = (
        events.select(*join_keys, value_col)
        .unionByName(lookups, allowMissingColumns=True)
        .dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
    )
    running_window = Window.partitionBy(*keys).orderBy(date_col)
    asof_values = (
        timeline.withColumn(value_col, F.max(value_col).over(running_window))
        .filter(col("_asked") & isnotnull(value_col))
        .drop("_asked")
    )
    return skew_join(df, asof_values, join_keys, "left")


def merge_intervals(
    intervals: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's overlapping and adjacent half-open intervals of positive length.

    Each merged span has ``span_start``, ``span_end``, ``periods`` (the number of input intervals),
    ``overlap_days`` (days covered more than once) and ``lapse_days`` (the gap since the key's
    previous span).
    """
    by_start = intervals.groupBy(key, start_col).agg(
        F.max(end_col).alias(end_col),
        count("*").alias("periods"),
        F.sum(datediff(end_col, start_col)).alias("days"),
    )
    window = Window.partitionBy(key).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = datediff(start_col, prev_max_end)
    return (
        by_start.withColumn("lapse", when(gap > 0, gap))
        .withColumn("span", count("lapse").over(window))
        .groupBy(key, "span")
        .agg(
            F.min(start_col).alias("span_start"),
            F.max(end_col).alias("span_end"),
            F.sum("periods").alias("periods"),
            (F.sum("days") - datediff(F.max(end_col), F.min(start_col))).alias(
                "overlap_days"
            ),
            F.max("lapse").alias("lapse_days"),
        )
        .drop("span")
    )
