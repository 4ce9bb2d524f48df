"""Summarise a set of keys as a few range predicates to enable data skipping on clustered files."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_date

NUM_BINS = 4_096
MAX_RANGES = 32


def build_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a filter of at most `MAX_RANGES` ranges that covers every non-null value of `column`.

    The column must hold integers or dates. Its value range is split into `NUM_BINS` equal-width
    bins, and the widest gaps between non-empty bins are excluded from the filter.
    """
    value = col(column)
    numeric_value = (
        unix_date(value) if dict(keys_df.dtypes)[column] == "date" else value
    ).cast("double")
    min_value, max_value = keys_df.agg(
        F.min(numeric_value), F.max(numeric_value)
    ).first()
    if min_value is None:
        return lit(False)
    bin_id = floor(
        (numeric_value - min_value) / max((max_value - min_value) / NUM_BINS, 1)
    ).alias("no")
    grouped = keys_df.dropna(subset=column).groupBy(bin_id)
    bins = sorted(
        grouped.agg(F.min(value).alias("first"), F.max(value).alias("last")).collect()
    )

    gaps = [(bins[i].no - bins[i - 1].no, i) for i in range(1, len(bins))]
    split_points = sorted(
        i for width, i in sorted(gaps, reverse=True)[: MAX_RANGES - 1] if width > 1
    )
    ranges = zip([0, *split_points], [*split_points, len(bins)])
    return reduce(
        or_,
        (value.between(bins[start].first, bins[end - 1].last) for start, end in ranges),
    )
