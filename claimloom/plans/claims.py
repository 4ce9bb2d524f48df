"""Reports on claim costs, provider payments and payment outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    datediff,
    get,
    grouping_id,
    lit,
    months_between,
    struct,
    trunc,
    when,
)

from claimloom.functions.formats import MONEY_TOTAL_TYPE, sum_money
from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import melt, union_all
from claimloom.operators.quantiles import describe, compute_exact_quartiles
from claimloom.plans.matching import assign_pathologies
from claimloom.sources.exports import CERTIFICATES, CLAIM_AMOUNT_COLUMNS, CLAIMS

OUTLIER_IQR_MULTIPLIER = 3
OUTLIER_MIN_ROWS = 10


def claims_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each typed claim to every certificate row with the same certificate number."""
    claims = CLAIMS.typed(
        spark,
        data_dir,
        "siniestro",
        "numcertificado",
        "cie10",
        "fecha_ocurrido",
        "pagos",
    )
    members = CERTIFICATES.raw(
        spark, data_dir, "numero_certificado", "id", "ciudad", "sexo", "edad"
    ).withColumnsRenamed(
        {"numero_certificado": "numcertificado", "id": "certificate_id"}
    )
    return skew_join(claims, members, ["numcertificado"])


def claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the five amount columns by accounting month and cause, by month, and overall.

    ``grain`` distinguishes rollup totals from groups whose month or cause is null.
    """
    keys = ("cve_mes", "causa")
    claims = CLAIMS.typed(spark, data_dir, *keys, "siniestro", *CLAIM_AMOUNT_COLUMNS)
    grain = get(lit(["month_cause", "month", "all"]), bit_count(grouping_id()))
    group = struct(grain.alias("grain"), *keys).alias("group")
    # A rollup of an empty DataFrame has no grand total, so add a dummy row that is not counted.
    padded = union_all(
        [claims.withColumn("is_claim", lit(True)), spark.range(1).drop("id")]
    )
    sums = padded.rollup(*keys).agg(
        group,
        count("is_claim").alias("claim_rows"),
        *(sum_money(name).alias(name) for name in CLAIM_AMOUNT_COLUMNS),
    )
    # Count distinct claims separately to avoid shuffling the amounts with every claim key.
    counts = claims.rollup(*keys).agg(
        group, count_distinct("siniestro").alias("distinct_claims")
    )
    return (
        sums.filter((col("claim_rows") > 0) | (col("group.grain") == "all"))
        .join(counts, "group", "left")
        .select("group.*", "claim_rows", "distinct_claims", *CLAIM_AMOUNT_COLUMNS)
        .fillna(0, "distinct_claims")
    )


def cost_by_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments by best-matching pathology, grouping unmatched claims under a null pathology.

    Claims are aggregated by diagnosis spelling before matching, so the claim rows are scanned
    once and never joined.
    """
    spelling_totals = (
        CLAIMS.typed(spark, data_dir, "diagnosis", "pagos")
        .groupBy(col("diagnosis").alias("cie_diagnosis"))
        .agg(count("*").alias("claim_rows"), sum_money("pagos").alias("paid"))
    )
    return (
        assign_pathologies(spelling_totals, data_dir)
        .groupBy("pathology_id", "pathology_name")
        .agg(F.sum("claim_rows").alias("claim_rows"), sum_money("paid").alias("paid"))
    )


def payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the number of days from occurrence to payment to each claim."""
    claims = CLAIMS.typed(
        spark,
        data_dir,
        "siniestro",
        "clasf_prov",
        "pagos",
        "fecha_ocurrido",
        "fecha_pago",
    )
    return claims.withColumn("days_to_pay", datediff("fecha_pago", "fecha_ocurrido"))


def payment_development(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run-off triangle of payments by occurrence month and payment lag in months.

    Claims missing either date are excluded; payments dated before the occurrence month have
    negative lags.
    """
    occurred = trunc("fecha_ocurrido", "month")
    paid_month = trunc("fecha_pago", "month")
    running_window = Window.partitionBy("occurrence_month").orderBy("months_to_pay")
    return (
        CLAIMS.typed(spark, data_dir, "fecha_ocurrido", "fecha_pago", "pagos")
        .groupBy(
            occurred.alias("occurrence_month"),
            months_between(paid_month, occurred).cast("int").alias("months_to_pay"),
        )
        .agg(count("*").alias("claim_rows"), sum_money("pagos").alias("paid"))
        .dropna(subset="months_to_pay")
        .withColumn(
            "paid_to_date", F.sum("paid").over(running_window).cast(MONEY_TOTAL_TYPE)
        )
    )


def provider_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each provider's payment amounts and delays, with exact quartiles."""
    measures = melt(
        payment_delays(spark, data_dir),
        ("pagos", "days_to_pay"),
        "double",
        keep=["clasf_prov"],
    ).withColumnRenamed("column_name", "measure")
    return describe(measures, ["clasf_prov", "measure"], "value")


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments more than three IQRs outside the quartiles of their diagnosis code.

    Codes with fewer than ten payments are skipped. This catches amounts with a missing comma.
    """
    claims = CLAIMS.typed(spark, data_dir, "siniestro", "cie10", "pagos").dropna(
        subset="cie10"
    )
    quartiles = compute_exact_quartiles(claims, ["cie10"], "pagos").filter(
        col("n") >= OUTLIER_MIN_ROWS
    )
    paid = col("pagos")
    p25 = col("p25")
    p75 = col("p75")
    margin = (p75 - p25) * OUTLIER_IQR_MULTIPLIER
    side = when(paid > p75 + margin, "high").when(paid < p25 - margin, "low")
    return (
        skew_join(claims, quartiles.select("cie10", p25, p75), ["cie10"])
        .withColumns(
            {"p25": p25.cast("double"), "p75": p75.cast("double"), "side": side}
        )
        .dropna(subset="side")
    )
