"""Data quality checks on the exports. Each check reports the rows or values that fail it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    day,
    explode,
    last_day,
    lit,
    month,
    when,
    year,
)

from claimloom.functions.text import normal_code
from claimloom.operators.checks import (
    count_column_conflicts,
    find_duplicate_keys,
    null_rows,
    find_date_order_violations,
    find_unmatched_rows,
)
from claimloom.operators.cleaning import find_unparseable_cells
from claimloom.operators.columns import melt, melt_tables, union_all
from claimloom.session import store
from claimloom.sources import closures
from claimloom.sources.exports import (
    CERTIFICATES,
    CLAIMS,
    CONSULTATIONS,
    PATHOLOGIES,
    TERMS,
)

UNIQUE_COLUMNS = {
    CERTIFICATES: ("id", "numero_certificado"),
    TERMS: ("id",),
    CONSULTATIONS: ("id",),
    PATHOLOGIES: ("code",),
    CLAIMS: ("siniestro",),
}
REQUIRED_CLAIM_COLUMNS = ("siniestro", "cie10", "cve_mes", "numcertificado")
CLAIM_DATE_RULES = {
    "expense_before_occurrence": ("fecha_primergasto", "fecha_ocurrido"),
    "payment_before_occurrence": ("fecha_pago", "fecha_ocurrido"),
    "payment_before_expense": ("fecha_pago", "fecha_primergasto"),
}
# Parent table and column of each foreign key. Despite its name, `certificate_number` references `id`.
PARENT_KEYS = {
    "term_certificate": (CERTIFICATES.name, "id"),
    "consultation_certificate": (CERTIFICATES.name, "id"),
    "claim_certificate": (CERTIFICATES.name, "numero_certificado"),
    "diagnosis_pathology": (PATHOLOGIES.name, "id"),
    "diagnosis_consultation": (CONSULTATIONS.name, "id"),
}
AGE_REFERENCE_DATE = date(2025, 9, 30)


def find_unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date or amount string that would fail a strict load, with its row count."""
    invalid_cells = union_all(
        find_unparseable_cells(export.stored(spark, data_dir), export.formats).select(
            lit(export.name).alias("table_name"), "*"
        )
        for export in (CERTIFICATES, TERMS, CONSULTATIONS, CLAIMS)
    )
    return invalid_cells.groupBy(*invalid_cells.columns).agg(
        count("*").alias("row_count")
    )


def find_closure_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per consultation version and parse or schema error in its closure."""
    parsed_df = closures.read_parsed_consultations(spark, data_dir)
    return parsed_df.select(
        "id", "received_at", explode(closures.faults()).alias("fault")
    ).distinct()


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate values in each key column, with their row variants."""
    return union_all(
        find_duplicate_keys(export.raw(spark, data_dir), columns).select(
            lit(export.name).alias("table_name"), "*"
        )
        for export, columns in UNIQUE_COLUMNS.items()
    )


def find_duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns with conflicting values among records that share a key."""
    return union_all(
        count_column_conflicts(export.raw(spark, data_dir), export.key).select(
            lit(export.name).alias("table_name"), "*"
        )
        for export in (CERTIFICATES, TERMS, CONSULTATIONS, CLAIMS)
    )


def find_duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events (same certificate, occurrence date and diagnosis code) with multiple claim keys."""
    event_cols = ("numcertificado", "fecha_ocurrido", "normal_code")
    return (
        CLAIMS.typed(
            spark, data_dir, "siniestro", "numcertificado", "fecha_ocurrido", "cie10"
        )
        .withColumn("normal_code", normal_code(col("cie10")))
        .select(*event_cols, "siniestro")
        .dropna()
        .distinct()
        .groupBy(*event_cols)
        .agg(
            count("*").alias("claims"),
            F.min("siniestro").alias("first_claim"),
            F.max("siniestro").alias("last_claim"),
        )
        .filter(col("claims") > 1)
    )


def find_incomplete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim and required column that is null."""
    return null_rows(
        CLAIMS.raw(spark, data_dir, *REQUIRED_CLAIM_COLUMNS), REQUIRED_CLAIM_COLUMNS
    )


def find_inverted_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coverage terms that end before they start."""
    days_early = datediff("fecha_inicio_vigencia", "fecha_fin_periodo")
    return (
        TERMS.typed(spark, data_dir)
        .withColumn("days_early", days_early)
        .filter(days_early > 0)
    )


def find_claim_date_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim and violation of the date order: occurrence, first expense, payment."""
    claims = CLAIMS.typed(
        spark,
        data_dir,
        "siniestro",
        "fecha_ocurrido",
        "fecha_primergasto",
        "fecha_pago",
    )
    return find_date_order_violations(claims, CLAIM_DATE_RULES).select(
        "siniestro", "rule", "checked_date", "bound_date", "days_early"
    )


def find_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return child rows with no matching parent, checking all five foreign keys in a single join."""

    def melt_foreign_keys(
        df: DataFrame, key_col: str, foreign_keys: dict[str, str]
    ) -> DataFrame:
        keyed_df = df.withColumn("child_key", df[key_col].cast("string"))
        return melt(keyed_df, foreign_keys, "bigint", keep=["child_key"])

    tables = {
        export.name: export.stored(spark, data_dir)
        for export in (CERTIFICATES, CONSULTATIONS, PATHOLOGIES)
    }
    claims = CLAIMS.raw(spark, data_dir, "siniestro", "numcertificado")
    children = [
        melt_foreign_keys(
            TERMS.stored(spark, data_dir),
            "id",
            {"term_certificate": "certificate_number"},
        ),
        melt_foreign_keys(
            tables[CONSULTATIONS.name],
            "id",
            {"consultation_certificate": "certificate_number"},
        ),
        melt_foreign_keys(claims, "siniestro", {"claim_certificate": "numcertificado"}),
        melt_foreign_keys(
            store(
                closures.bridge(closures.read_parsed_consultations(spark, data_dir))
            ).frame,
            "consultation_id",
            {
                "diagnosis_pathology": "diagnosis",
                "diagnosis_consultation": "consultation_id",
            },
        ),
    ]
    parents = melt_tables(tables, PARENT_KEYS, "bigint")
    return find_unmatched_rows(
        union_all(children), parents, ["column_name", "value"]
    ).select(
        col("column_name").alias("relation"),
        "child_key",
        col("value").alias("missing_key"),
    )


def find_childless_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per certificate and missing child record type: terms, consultations or claims."""
    certificate_keys = {
        "terms": "id",
        "consultations": "id",
        "claims": "numero_certificado",
    }
    foreign_keys = {
        "terms": (TERMS.name, "certificate_number"),
        "consultations": (CONSULTATIONS.name, "certificate_number"),
        "claims": (CLAIMS.name, "numcertificado"),
    }
    certificates = melt(
        CERTIFICATES.stored(spark, data_dir),
        certificate_keys,
        "bigint",
        keep=["id", "numero_certificado"],
    )
    tables = {
        export.name: export.stored(spark, data_dir)
        for export in (TERMS, CONSULTATIONS, CLAIMS)
    }
    children = melt_tables(tables, foreign_keys, "bigint")
    return find_unmatched_rows(certificates, children, ["column_name", "value"]).select(
        "id", "numero_certificado", col("column_name").alias("lacks")
    )


def check_month_key_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each accounting month key (yyyyMM) is paired with the last day of that month."""
    month_key = col("cve_mes")
    accounting_date = col("mes_cont")
    is_valid_key = month_key.between(100_000, 999_999) & (month_key % 100).between(
        1, 12
    )
    matches_month_end = (accounting_date == last_day(accounting_date)) & (
        month_key == year(accounting_date) * 100 + month(accounting_date)
    )
    status = (
        when(month_key.isNull() | ~is_valid_key, "bad_key")
        .when(accounting_date.isNull(), "no_date")
        .when(matches_month_end, "ok")
        .otherwise("mismatch")
    )
    return (
        CLAIMS.typed(spark, data_dir, "cve_mes", "mes_cont")
        .groupBy(month_key, accounting_date)
        .agg(status.alias("status"), count("*").alias("row_count"))
    )


def find_age_birth_mismatches(
    spark: SparkSession, data_dir: str, as_of: date = AGE_REFERENCE_DATE
) -> DataFrame:
    """Return certificates whose stated age differs from the computed age on `as_of` by more than a year."""
    birth_date = col("fecha_nacimiento")
    is_before_birthday = (
        month(birth_date) * 100 + day(birth_date) > as_of.month * 100 + as_of.day
    )
    return (
        CERTIFICATES.typed(spark, data_dir, "id", "edad", "fecha_nacimiento")
        .withColumn(
            "computed_age",
            as_of.year - year(birth_date) - is_before_birthday.cast("int"),
        )
        .filter(F.abs(col("edad").cast("long") - col("computed_age")) > 1)
    )
