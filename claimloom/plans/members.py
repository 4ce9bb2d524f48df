"""Demographic, activity and summary reports for insured members."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, when, zeroifnull

from claimloom.functions.formats import MONEY_TOTAL_TYPE, sum_money
from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import union_all
from claimloom.operators.literals import literal_table
from claimloom.plans.consultations import latest_visits
from claimloom.sources.exports import CERTIFICATES, CLAIMS, CONSULTATIONS, TERMS
from claimloom.sources.lake import Lake

# Inclusive upper bound of each age band. Higher ages fall into the open-ended OLDEST_BAND.
AGE_BANDS = {
    "negative": -1,
    "0-17": 17,
    "18-39": 39,
    "40-64": 64,
    "65-84": 84,
    "85-120": 120,
}
OLDEST_BAND, UNKNOWN_BAND = "over_120", "unknown"
MEMBER_SUMMARY = "models.member_summary"


def age_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count certificates, women and men in each age band, including empty bands."""
    age, sex = col("edad"), col("sexo")
    band = when(age.isNull(), UNKNOWN_BAND)
    for name, max_age in AGE_BANDS.items():
        band = band.when(age <= max_age, name)
    counts = (
        CERTIFICATES.stored(spark, data_dir)
        .groupBy(band.otherwise(OLDEST_BAND).alias("band"))
        .agg(
            count("*").alias("row_count"),
            count_if(sex == "F").alias("women"),
            count_if(sex == "M").alias("men"),
        )
    )
    band_rows = [(name,) for name in (*AGE_BANDS, OLDEST_BAND, UNKNOWN_BAND)]
    return (
        literal_table(spark, band_rows, "band string")
        .join(counts, "band", "left")
        .fillna(0)
    )


def member_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all terms, consultations and claims into a single dated activity table.

    Each claim is assigned to the lowest certificate id with a matching certificate number.
    """

    def select_activity(
        kind: str, df: DataFrame, key_col: str, date_col: str, *extra_cols
    ) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            df[key_col].cast("string").alias("record_key"),
            df["certificate_number"].alias("certificate_id"),
            df[date_col].alias("activity_date"),
            *extra_cols,
        )

    key_cols = ("id", "certificate_number")
    terms = TERMS.typed(spark, data_dir, *key_cols, "fecha_inicio_vigencia")
    visits = CONSULTATIONS.typed(spark, data_dir, *key_cols, "fecha_consulta")
    certificate_lookup = (
        CERTIFICATES.stored(spark, data_dir)
        .groupBy(col("numero_certificado").alias("numcertificado"))
        .agg(F.min("id").alias("certificate_number"))
    )
    claims = CLAIMS.typed(
        spark, data_dir, "siniestro", "numcertificado", "fecha_ocurrido", "pagos"
    )
    claims = skew_join(claims, certificate_lookup, ["numcertificado"], "left")
    return union_all(
        [
            select_activity("term", terms, "id", "fecha_inicio_vigencia"),
            select_activity("consultation", visits, "id", "fecha_consulta"),
            select_activity(
                "claim",
                claims,
                "siniestro",
                "fecha_ocurrido",
                claims.pagos.alias("amount"),
            ),
        ]
    )


def member_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish term, visit and claim totals to the warehouse, one row per certificate id and number.

    Each record type is aggregated before joining to avoid join fan-out.
    """
    terms = TERMS.stored(spark, data_dir).select("id", "certificate_number").distinct()
    terms_and_visits = union_all(
        [terms.withColumn("is_term", lit(True)), latest_visits(spark, data_dir)]
    )
    term_visit_totals = terms_and_visits.groupBy(
        col("certificate_number").alias("id")
    ).agg(
        count("is_term").alias("terms"),
        count_if(isnull("is_term")).alias("visits"),
        F.max("fecha_consulta").alias("last_visit"),
    )
    claim_totals = (
        CLAIMS.typed(spark, data_dir, "numcertificado", "pagos")
        .groupBy(col("numcertificado").alias("numero_certificado"))
        .agg(count("*").alias("claim_rows"), sum_money("pagos").alias("paid"))
    )
    members = (
        CERTIFICATES.stored(spark, data_dir)
        .select("id", "numero_certificado")
        .distinct()
    )
    members = skew_join(members, term_visit_totals, ["id"], "left")
    members = skew_join(members, claim_totals, ["numero_certificado"], "left")
    summary = members.fillna(0, ["terms", "visits", "claim_rows"]).withColumn(
        "paid", zeroifnull("paid").cast(MONEY_TOTAL_TYPE)
    )
    return Lake(spark, lake_root).warehouse.publish(MEMBER_SUMMARY, summary)
