"""Sketch-based profiling metrics for tables where exact computation is too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    lit,
    trunc,
    zeroifnull,
)

from claimloom.functions.formats import MONEY_TYPE
from claimloom.operators import sketches
from claimloom.operators.columns import split_column_labels, melt, melt_tables
from claimloom.operators.literals import literal_table
from claimloom.sources.exports import (
    CERTIFICATES,
    CLAIM_AMOUNT_COLUMNS,
    CLAIMS,
    CONSULTATIONS,
    TERMS,
)
from claimloom.sources.lake import Lake, TableSpec

PERCENTS = (25, 50, 75, 99)
SKEWED_COLUMNS = {
    CONSULTATIONS: ("certificate_number", "specialty"),
    CLAIMS: ("numcertificado", "cie10", "diagnosis"),
}
# Given the sketch's error bound, this includes every value above 1% and none below 0.5%.
HEAVY_HITTER_MIN_SHARE = 0.0075
MONTHLY_MEMBER_SKETCHES = TableSpec("monthly_member_sketches")


def estimate_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every raw column; row and null counts are exact."""
    exports = (CERTIFICATES, TERMS, CONSULTATIONS, CLAIMS)
    tables = {export.name: export.whole.raw(spark, data_dir) for export in exports}
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    metrics = sketches.estimate_distinct(melt_tables(tables, columns, "string"))
    return split_column_labels(metrics, columns).fillna(0)


def estimate_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and the 99th percentile of the five claim amounts."""
    amounts = melt(
        CLAIMS.typed(spark, data_dir, *CLAIM_AMOUNT_COLUMNS),
        CLAIM_AMOUNT_COLUMNS,
        MONEY_TYPE,
    )
    cents = amounts.withColumn("value", (col("value") * 100).cast("bigint"))
    percentile_grid = literal_table(
        spark,
        [(name, pct) for name in CLAIM_AMOUNT_COLUMNS for pct in PERCENTS],
        "column_name string, pct int",
    )
    estimate = (col("estimate").cast("decimal(18,0)") / 100).cast(MONEY_TYPE)
    return percentile_grid.join(
        sketches.estimate_quantiles(cents, PERCENTS), ["column_name", "pct"], "left"
    ).withColumns({"n": zeroifnull("n"), "estimate": estimate})


def estimate_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that account for over 1% of a column, such as group certificates."""
    tables = {
        export.name: export.raw(spark, data_dir, *names)
        for export, names in SKEWED_COLUMNS.items()
    }
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    metrics = sketches.estimate_frequent_items(
        melt_tables(tables, columns, "string"), HEAVY_HITTER_MIN_SHARE
    )
    return split_column_labels(metrics, columns, how="inner")


def estimate_members_by_period(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Store monthly sketches and estimate distinct visiting members by month, year and overall."""
    visits = CONSULTATIONS.typed(
        spark, data_dir, "certificate_number", "fecha_consulta"
    ).dropna()
    sketch_table = Lake(spark, lake_root).table(MONTHLY_MEMBER_SKETCHES)
    sketch_table.replace(
        visits.groupBy(trunc("fecha_consulta", "month").alias("month")).agg(
            count("*").alias("row_count"),
            sketches.distinct_sketch("certificate_number").alias("members"),
        )
    )
    return roll_up_member_sketches(sketch_table.read())


def roll_up_member_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct members per month, year and ``all`` using only the monthly sketches."""
    month, year = (date_format("month", pattern) for pattern in ("yyyy-MM", "yyyy"))
    periods = array(month, year, lit("all"))
    return (
        monthly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            sketches.distinct_estimate("members").alias("members_estimate"),
        )
    )
