"""Profile undocumented data to discover formats, keys and drift."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    create_map,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from claimloom.functions.text import fold, shape
from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import melt, explode_rows
from claimloom.operators.literals import literal_table
from claimloom.operators.profiling import compute_value_counts
from claimloom.session import store

MASK_BITS = 63


def profile_text_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, distinct count and minimum value for each text pattern in `columns`."""
    return (
        compute_value_counts(melt(df, columns, "string"))
        .groupBy("column_name", shape(col("value")).alias("shape"))
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("distinct_values"),
            F.min("value").alias("example"),
        )
    )


def find_label_variants(melted_df: DataFrame) -> DataFrame:
    """Map each spelling ``variant`` to its column's most frequent equivalent, ``usual_value``.

    Values are equivalent if `fold` normalises them to the same string.
    """
    group_keys = ["column_name", "folded"]
    counts = store(
        compute_value_counts(melted_df).withColumn("folded", fold(col("value")))
    ).frame
    most_frequent = counts.groupBy(*group_keys).agg(
        min_by("value", struct(-col("row_count"), "value")).alias("usual_value")
    )
    return (
        skew_join(counts, most_frequent, group_keys, "left")
        .filter(col("value") != col("usual_value"))
        .select(
            "column_name", col("value").alias("variant"), "usual_value", "row_count"
        )
    )


def containment(melted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """For each ordered pair of `columns`, compute the fraction of child values found in the parent.

    Each distinct value gets a bitmask of the columns it occurs in. Counting the masks covers all
    pairs with one shuffle of the values.
    """
    if len(columns) > MASK_BITS:
        raise ValueError(f"At most {MASK_BITS} columns can be compared at once.")
    column_bits = create_map(
        *(lit(part) for i, name in enumerate(columns) for part in (name, 1 << i))
    )
    mask_counts = (
        melted_df.dropna(subset="value")
        .groupBy("value")
        .agg(bit_or(column_bits[col("column_name")]).alias("mask"))
        .groupBy("mask")
        .count()
    )
    indices = range(len(columns))
    subsets = {1 << i | 1 << j for i in indices for j in indices}
    sizes_df = mask_counts.select(
        *(
            expr(f"zeroifnull(sum(if(mask & {s} = {s}, count, 0))) AS in_{s}")
            for s in subsets
        )
    )
    sizes = {subset: sizes_df[f"in_{subset}"] for subset in subsets}
    pairs = [
        (columns[i], columns[j], sizes[1 << i], sizes[1 << j], sizes[1 << i | 1 << j])
        for i, j in permutations(indices, 2)
    ]
    output_columns = (
        "child_column",
        "parent_column",
        "child_values",
        "parent_values",
        "shared_values",
    )
    return sizes_df.select(explode_rows(output_columns, pairs)).withColumn(
        "containment", try_divide("shared_values", "child_values")
    )


def profile_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count functional dependency violations for each ordered pair of `columns`, ignoring nulls.

    ``conflicting_values`` counts determinant values with multiple dependent values.
    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold.
    """
    string_columns = [df[name].cast("string") for name in columns]
    indices = range(len(columns))
    pairs = [
        (i, j, string_columns[i], string_columns[j])
        for i, j in combinations(indices, 2)
    ]
    # Count each unordered column pair once, then evaluate it in both directions.
    value_pairs = df.select(explode_rows(("i", "j", "a", "b"), pairs)).dropna()
    counts = value_pairs.groupBy(*value_pairs.columns).count()
    directions = [(counts.i, counts.j, counts.a), (counts.j, counts.i, counts.b)]
    metrics = (
        counts.select(explode_rows(("i", "j", "value"), directions), "count")
        .groupBy("i", "j", "value")
        .agg(F.sum("count").alias("rows"), F.max("count").alias("agreeing"))
        .groupBy("i", "j")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(col("rows") > col("agreeing")).alias("conflicting_values"),
            F.sum(col("rows") - col("agreeing")).alias("violating_rows"),
        )
    )
    all_pairs = literal_table(
        df.sparkSession,
        [(i, j, columns[i], columns[j]) for i, j in permutations(indices, 2)],
        "i int, j int, determinant string, dependent string",
    )
    return all_pairs.join(metrics, ["i", "j"], "left").drop("i", "j").fillna(0)


def measure_drift(df: DataFrame, period: str, columns: Sequence[str]) -> DataFrame:
    """Compare each period's value distribution with the overall one, treating null as a value.

    ``distance`` is the total variation distance. Both distributions sum to one, so it equals the
    sum of the positive frequency differences, and values absent from a period need no rows.
    """
    counts = store(
        melt(df.dropna(subset=period), columns, "string", keep=[period])
        .groupBy(period, "column_name", "value")
        .agg(count("*").alias("rows"))
    ).frame.withColumn("cell", struct("column_name", "value"))
    value_totals = counts.groupBy("cell").agg(
        F.sum("rows").alias("value_rows"), F.min(period).alias("first_period")
    )
    period_totals = counts.groupBy(period, "column_name").agg(
        F.sum("rows").alias("row_count")
    )
    column_totals = counts.groupBy("column_name").agg(F.sum("rows").alias("all_rows"))
    frequency_diff = col("rows") / col("row_count") - col("value_rows") / col(
        "all_rows"
    )
    is_new = isnotnull("value") & (col(period) == col("first_period"))
    return (
        counts.join(value_totals, "cell")
        .join(period_totals.join(column_totals, "column_name"), [period, "column_name"])
        .groupBy(period, "column_name", "row_count")
        .agg(
            zeroifnull(F.sum(when(isnull("value"), col("rows")))).alias("null_rows"),
            count_if(is_new).alias("new_values"),
            F.sum(greatest(frequency_diff, lit(0.0))).alias("distance"),
        )
    )
