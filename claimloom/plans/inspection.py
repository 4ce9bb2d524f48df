"""Standalone queries for exploratory analysis of the exports.

The profiling and preprocessing jobs compute these results together. Run individually, each query
reads only the columns it needs. With `strict`, queries that parse closures raise
`UnreadableInput` on an invalid closure.
"""

from __future__ import annotations

import unicodedata
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    map_keys,
    row_number,
    translate,
    when,
)

from claimloom.functions.json_values import json_type, get_object_entries, get_variant
from claimloom.operators.balancing import skew_join
from claimloom.operators.checks import find_unmatched_rows
from claimloom.operators.cleaning import empty_cells_to_null
from claimloom.operators.columns import drop_columns_strict, map_values, melt, union_all
from claimloom.operators.documents import ROOT_PATH
from claimloom.operators.profiling import compute_value_counts
from claimloom.operators.quantiles import describe
from claimloom.plans.consultations import diagnosis_entries
from claimloom.session import named
from claimloom.sources import closures
from claimloom.sources.exports import (
    CERTIFICATES,
    CLAIM_AMOUNT_COLUMNS,
    CLAIM_DATE_COLUMNS,
    CLAIMS,
    CONSULTATIONS,
    EXPORTS,
    PATHOLOGIES,
    REJECTED_DIAGNOSES,
    TERMS,
)

KEYED_EXPORTS = (CERTIFICATES, TERMS, CONSULTATIONS, PATHOLOGIES, CLAIMS)

CLAIMS_BY_CAUSE = """
    WITH causes (causa, cause) AS (VALUES ('DOLENCIA', 'illness'), ('PERCANCE', 'accident'))
    SELECT coalesce(cause, 'other') AS cause, count(*) AS claim_rows
    FROM {claims} LEFT JOIN causes USING (causa)
    GROUP BY 1
"""


def preview_consultations(
    spark: SparkSession, data_dir: str, rows: int = 3
) -> DataFrame:
    """Return the first consultations received, ordered independently of the file layout."""
    sort_keys = ("received_at", "id")
    preview_df = (
        CONSULTATIONS.whole.raw(spark, data_dir).orderBy(*sort_keys).limit(rows)
    )
    return preview_df.select(
        row_number().over(Window.orderBy(*sort_keys)).alias("row_no"), "*"
    )


def preview(
    spark: SparkSession, data_dir: str, export: str = "claims", rows: int = 3
) -> DataFrame:
    """Return the first rows of an export in key order, including all stored columns."""
    stored_df = EXPORTS[export].stored(spark, data_dir)
    sort_keys = [EXPORTS[export].key, *stored_df.columns]
    sorted_df = empty_cells_to_null(stored_df).orderBy(
        *(named(name).asc_nulls_last() for name in sort_keys)
    )
    return sorted_df.limit(rows)


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and the stored columns of each export."""
    tables = {export.name: export.stored(spark, data_dir) for export in KEYED_EXPORTS}
    return union_all(
        df.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in tables.items()
    )


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each export's key is unique; any null key fails the check."""
    counts = union_all(
        export.raw(spark, data_dir, export.key).select(
            lit(export.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(export.key).alias("distinct_keys"),
        )
        for export in KEYED_EXPORTS
    )
    return counts.withColumn("is_unique", col("row_count") == col("distinct_keys"))


def claim_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw claims column, including columns with no nulls."""
    claims = CLAIMS.whole.raw(spark, data_dir)
    null_counts = [
        count_if(named(name).isNull()).alias(name) for name in claims.columns
    ]
    return claims.agg(*null_counts).unpivot([], None, "column_name", "null_count")


def claim_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct states, diagnosis codes and diagnoses on claims."""
    columns = ("state", "cie10", "diagnosis")
    melted_df = melt(CLAIMS.raw(spark, data_dir, *columns), columns, "string")
    return melted_df.groupBy("column_name").agg(
        count_distinct("value").alias("distinct_count")
    )


def date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each of the eight date columns."""
    date_columns = {
        export: list(export.formats) for export in (CERTIFICATES, TERMS, CONSULTATIONS)
    }
    melted_df = union_all(
        melt(export.typed(spark, data_dir, *columns), columns, "date").withColumn(
            "table_name", lit(export.name)
        )
        for export, columns in {**date_columns, CLAIMS: CLAIM_DATE_COLUMNS}.items()
    )
    return melted_df.groupBy("table_name", "column_name").agg(
        F.min("value").alias("first_day"), F.max("value").alias("last_day")
    )


def payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by payment type, most frequent first."""
    types = CLAIMS.raw(spark, data_dir, "tipo_pago").dropna()
    counts = types.groupBy("tipo_pago").agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), "tipo_pago")


def top_claim_values(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """List the most frequent states, causes and providers on claims."""
    columns = ("state", "causa", "clasf_prov")
    return compute_value_counts(
        melt(CLAIMS.raw(spark, data_dir, *columns), columns, "string"), top
    )


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for the five claim amount columns."""
    melted_df = melt(claim_amounts(spark, data_dir), CLAIM_AMOUNT_COLUMNS, "double")
    return describe(melted_df, ["column_name"], "value")


def accounting_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct pairs of accounting month key and closing date."""
    return CLAIMS.typed(spark, data_dir, "cve_mes", "mes_cont").distinct()


def claim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, diagnosis code and diagnosis of each claim."""
    return CLAIMS.raw(spark, data_dir, "siniestro", "cie10", "diagnosis")


def claim_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five Spanish-format amounts of each claim."""
    return CLAIMS.typed(spark, data_dir, "siniestro", *CLAIM_AMOUNT_COLUMNS)


def claim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four day-first dates of each claim."""
    return CLAIMS.typed(spark, data_dir, "siniestro", *CLAIM_DATE_COLUMNS)


def typed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year-first start and end dates of each coverage term."""
    return TERMS.typed(spark, data_dir)


def normalize_amount_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert amounts to use a decimal point and no thousands separators.

    Values remain strings so that malformed amounts can be inspected.
    """
    claims = CLAIMS.raw(spark, data_dir, "siniestro", *CLAIM_AMOUNT_COLUMNS)
    return claims.withColumns(
        {name: translate(name, ",.", ".") for name in CLAIM_AMOUNT_COLUMNS}
    )


def raw_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unparsed payment dates, replacing the missing-date sentinel with null."""
    claims = CLAIMS.raw(spark, data_dir, "siniestro", "fecha_pago")
    payment_date = CLAIMS.formats["fecha_pago"].without_markers(claims["fecha_pago"])
    return claims.withColumn("fecha_pago", payment_date)


def filter_claims_by_cause(
    spark: SparkSession, data_dir: str, cause: str = "PERCANCE"
) -> DataFrame:
    """Return the raw claims with the given cause (accidents by default)."""
    return empty_cells_to_null(
        CLAIMS.whole.scan(spark, data_dir).filter(col("causa") == cause)
    )


def claims_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims by cause: illness, accident or other."""
    return spark.sql(CLAIMS_BY_CAUSE, claims=CLAIMS.scan(spark, data_dir, "causa"))


def exclude_rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out claims with a manually rejected diagnosis, keeping those with a null diagnosis."""
    rejected = REJECTED_DIAGNOSES.raw(spark, data_dir).toDF("diagnosis")
    return skew_join(claim_diagnoses(spark, data_dir), rejected, ["diagnosis"], "anti")


def early_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose first expense date precedes the occurrence date."""
    return claim_dates(spark, data_dir).filter(
        col("fecha_primergasto") < col("fecha_ocurrido")
    )


def early_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims with a non-null payment date before the occurrence or first expense date."""
    earliest_valid_date = greatest("fecha_ocurrido", "fecha_primergasto")
    return claim_dates(spark, data_dir).filter(col("fecha_pago") < earliest_valid_date)


def certificates_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the certificates with the name and email columns dropped."""
    return drop_columns_strict(
        CERTIFICATES.whole.raw(spark, data_dir), "nombre", "email"
    )


def certificate_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the certificate references of terms and consultations; specialty is null for terms."""
    key_columns = ("id", "certificate_number")
    consultations = CONSULTATIONS.raw(spark, data_dir, *key_columns, "specialty")
    terms = TERMS.raw(spark, data_dir, *key_columns)
    return union_all(
        df.withColumn("kind", lit(kind))
        for kind, df in (("consultation", consultations), ("term", terms))
    )


def normalize_diagnoses_nfc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize diagnoses to Unicode NFC in Python, since Spark has no built-in equivalent."""
    to_nfc = partial(unicodedata.normalize, "NFC")
    return map_values(claim_diagnoses(spark, data_dir), "diagnosis", to_nfc, "string")


def diagnoses_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join diagnosis entries to the pathology catalog to add their code and name."""
    catalog = PATHOLOGIES.raw(spark, data_dir).withColumnRenamed("id", "diagnosis")
    return skew_join(diagnosis_entries(spark, data_dir), catalog, ["diagnosis"])


def unused_pathologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pathologies not referenced by any consultation."""
    referenced = diagnosis_entries(spark, data_dir).withColumnRenamed("diagnosis", "id")
    return find_unmatched_rows(PATHOLOGIES.raw(spark, data_dir), referenced, ["id"])


def closure_types(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each closure's JSON type and key count; both are null for invalid JSON."""
    root = get_variant(col(closures.FORM), ROOT_PATH)
    return closures.read_parsed_consultations(spark, data_dir, strict).select(
        "id",
        "received_at",
        when(root.isNotNull(), json_type(root)).alias("json_type"),
        array_size(map_keys(get_object_entries(root))).alias("key_count"),
    )


def day_notes(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Extract the three fields of each closure's day note."""
    return _extract_closure_fields(
        closures.read_parsed_consultations(spark, data_dir, strict), in_day_note=True
    )


def treatment_plans(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Extract the two goals and the pause flag from the top level of each closure."""
    return _extract_closure_fields(
        closures.read_parsed_consultations(spark, data_dir, strict), in_day_note=False
    )


def _extract_closure_fields(parsed_df: DataFrame, in_day_note: bool) -> DataFrame:
    fields = [
        closures.field(name).alias(name)
        for name, path in closures.FIELD_PATHS.items()
        if path.startswith(closures.DAY_NOTE_PATH) == in_day_note
    ]
    return parsed_df.select("id", "received_at", *fields)
