"""Streaming jobs that maintain the monthly claim profile and the diagnosis mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull

from claimloom.functions.formats import sum_money
from claimloom.operators.balancing import skew_join
from claimloom.operators.catalog_match import match_catalog
from claimloom.plans.matching import (
    PATHOLOGY_MATCH_RULE,
    load_pathology_catalog,
    load_rejected_diagnoses,
)
from claimloom.session import materialize_concurrently
from claimloom.sources.exports import CLAIMS
from claimloom.sources.lake import Lake, TableSpec
from claimloom.streaming.arrivals import Arrivals

MONTHLY_PROFILE = TableSpec("monthly_claim_profile")
DIAGNOSIS_MAPPING = TableSpec("diagnosis_mapping")
# Kept low: each state store partition writes its own files per batch, and there are few months.
MONTH_PARTITIONS = 4


def monthly_profile(
    spark: SparkSession, arrivals: Arrivals, lake_root: str | None = None
) -> DataFrame:
    """Clean incoming claims and publish running aggregates per accounting month after each batch.

    The streaming state is one row per month, so it needs no watermark and late rows still count.
    """
    lake = Lake(spark, lake_root)
    table = lake.table(MONTHLY_PROFILE)
    claims = arrivals.read(spark, CLAIMS).select(
        "cve_mes", "fecha_ocurrido", "fecha_pago", "pagos"
    )
    monthly_stats = (
        CLAIMS.apply_formats(claims)
        .groupBy("cve_mes")
        .agg(
            count("*").alias("claim_rows"),
            count_if(isnull("fecha_pago")).alias("no_payment_date"),
            count_if(isnull("pagos")).alias("no_amount"),
            sum_money("pagos").alias("paid"),
            F.min("pagos").alias("min_paid"),
            F.max("pagos").alias("max_paid"),
            F.min("fecha_ocurrido").alias("first_occurred"),
            F.max("fecha_ocurrido").alias("last_occurred"),
        )
    )
    arrivals.feed(
        monthly_stats,
        lambda _, batch_df: table.replace(batch_df),
        lake,
        MONTHLY_PROFILE,
        output_mode="complete",
        state_partitions=MONTH_PARTITIONS,
    )
    return table.read()


def diagnosis_mapping(
    spark: SparkSession, arrivals: Arrivals, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Match new diagnosis spellings to pathologies and append them to the stored mapping.

    Each spelling is scored only once. The pathologies and rejected diagnoses in `data_dir` are
    loaded at job start. Rejected diagnoses are still mapped, but flagged.
    """
    lake = Lake(spark, lake_root)
    mapping_table = lake.table(DIAGNOSIS_MAPPING)
    catalog, rejected = materialize_concurrently(
        load_pathology_catalog(spark, data_dir),
        load_rejected_diagnoses(spark, data_dir),
    )

    def append_new_mappings(label: str, batch_df: DataFrame) -> None:
        new_diagnoses = batch_df.distinct()
        if mapping_table.exists():
            new_diagnoses = new_diagnoses.join(
                mapping_table.read(), "cie_diagnosis", "anti"
            )
        matched_df = match_catalog(new_diagnoses, catalog, PATHOLOGY_MATCH_RULE)
        flagged_df = skew_join(matched_df, rejected, ["cie_diagnosis"], "left").fillna(
            False
        )
        new_mappings = flagged_df.select(
            "cie_diagnosis", "pathology_id", "similarity", "rejected"
        )
        mapping_table.append(label, new_mappings.hint("rebalance"))

    diagnoses = arrivals.read(spark, CLAIMS).select(
        col("diagnosis").alias("cie_diagnosis")
    )
    non_empty_diagnoses = diagnoses.filter(col("cie_diagnosis") != "")
    arrivals.feed(non_empty_diagnoses, append_new_mappings, lake, DIAGNOSIS_MAPPING)
    return mapping_table.read()
