"""Data quality profiles of the six datasets, individually or as a combined report.

All use the output schema of `claimloom.operators.profiling.profile`: one row per metric. Duplicate
rows and all record versions are counted, and dates and amounts are parsed before profiling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, when

from claimloom.functions.formats import iso_date
from claimloom.operators.profiling import Link, DistinctListing, TableProfile, profile
from claimloom.plans.preprocessing import DIAGNOSES
from claimloom.session import materialize_as_parquet
from claimloom.sources import closures
from claimloom.sources.exports import (
    CERTIFICATES,
    CLAIM_AMOUNT_COLUMNS,
    CLAIM_DATE_COLUMNS,
    CLAIMS,
    PATHOLOGIES,
    TERMS,
)

CERTIFICATE_CHECKS = TableProfile(
    "certificates",
    key="id",
    distinct=("numero_certificado", "ciudad"),
    frequencies={"ciudad": 10, "sexo": None},
    ranges=("fecha_nacimiento",),
    summaries=("edad",),
)
TERM_CHECKS = TableProfile(
    "terms",
    key="id",
    ranges=("fecha_inicio_vigencia", "fecha_fin_periodo"),
    orderings=[("fecha_fin_periodo", "fecha_inicio_vigencia")],
    links=[Link("certificate_number", "certificates", "id")],
)
CONSULTATION_CHECKS = TableProfile(
    "consultations",
    key="id",
    frequencies={"specialty": 30, **dict.fromkeys(closures.FLAG_FIELDS)},
    ranges=("fecha_consulta",),
    links=[Link("certificate_number", "certificates", "id")],
)
DIAGNOSIS_CHECKS = TableProfile(
    "diagnoses",
    distinct=("consultation_id",),
    links=[
        Link("consultation_id", "consultations", "id"),
        Link("diagnosis", "pathologies", "id", childless=False),
    ],
)
PATHOLOGY_CHECKS = TableProfile(
    "pathologies", key="id", distinct=("code", "name"), frequencies={"name": 10}
)
CLAIM_CHECKS = TableProfile(
    "claims",
    key="siniestro",
    distinct=("state", "cie10", "diagnosis"),
    frequencies={"state": 10, "causa": 10, "clasf_prov": 10, "tipo_pago": None},
    ranges=CLAIM_DATE_COLUMNS,
    summaries=CLAIM_AMOUNT_COLUMNS,
    orderings=[
        ("fecha_primergasto", "fecha_ocurrido"),
        ("fecha_pago", "fecha_ocurrido"),
        ("fecha_pago", "fecha_primergasto"),
    ],
    links=[Link("numcertificado", "certificates", "numero_certificado")],
    listings=[DistinctListing("month_pair", ("cve_mes", "mes_cont"), limit=30)],
)
ALL_CHECKS = (
    CERTIFICATE_CHECKS,
    TERM_CHECKS,
    CONSULTATION_CHECKS,
    DIAGNOSIS_CHECKS,
    PATHOLOGY_CHECKS,
    CLAIM_CHECKS,
)

TYPED_EXPORTS = {
    "certificates": CERTIFICATES,
    "terms": TERMS,
    "pathologies": PATHOLOGIES,
    "claims": CLAIMS,
}


def profile_report(
    spark: SparkSession, data_dir: str, checks: Sequence[TableProfile] = ALL_CHECKS
) -> DataFrame:
    """Run the given checks, by default on all six datasets, and return one long-format report."""
    required_tables = {spec.table for spec in checks} | {
        link.parent for s in checks for link in s.links
    }
    tables = {
        name: TYPED_EXPORTS[name].whole.typed(spark, data_dir)
        for name in required_tables & TYPED_EXPORTS.keys()
    }
    if required_tables & {"consultations", "diagnoses"}:
        tables.update(
            _load_consultation_tables(spark, data_dir, checks, required_tables)
        )
    return profile(tables, checks)


def profile_certificates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the certificates: key uniqueness, city, sex, age and birth date."""
    return profile_report(spark, data_dir, [CERTIFICATE_CHECKS])


def profile_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the coverage terms: key uniqueness, date ranges and order, and certificate foreign key."""
    return profile_report(spark, data_dir, [TERM_CHECKS])


def profile_consultations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the flattened consultations: key uniqueness, dates, specialties, flags and foreign key."""
    return profile_report(spark, data_dir, [CONSULTATION_CHECKS])


def profile_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the diagnosis bridge table and its foreign keys to consultations and pathologies."""
    return profile_report(spark, data_dir, [DIAGNOSIS_CHECKS])


def profile_pathologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the pathology catalog: key uniqueness, distinct codes and names, and most frequent names."""
    return profile_report(spark, data_dir, [PATHOLOGY_CHECKS])


def profile_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the typed claims: key uniqueness, categories, dates, amounts, months and foreign key."""
    return profile_report(spark, data_dir, [CLAIM_CHECKS])


def _load_consultation_tables(
    spark: SparkSession,
    data_dir: str,
    checks: Sequence[TableProfile],
    required_tables: set[str],
) -> dict[str, DataFrame]:
    """Load the flattened consultations and diagnosis bridge, parsing each closure once for all checks.

    Notes make up most of the data, so note columns that no check references are reduced to a
    presence flag.
    """
    profiled_tables = {spec.table for spec in checks}
    referenced_cols = {
        name
        for spec in checks
        if spec.table == "consultations"
        for name in spec.columns
    }
    links = [link for spec in checks for link in spec.links]
    referenced_cols |= {
        link.parent_column for link in links if link.parent == "consultations"
    }
    parsed_df = closures.read_parsed_consultations(spark, data_dir).withColumn(
        DIAGNOSES, closures.diagnoses()
    )
    flat_df = closures.flatten(parsed_df).withColumn(
        "fecha_consulta", iso_date(col("fecha_consulta"))
    )
    flat_df = flat_df.withColumns(
        {
            name: when(isnotnull(name), True)
            for name in set(closures.NOTE_FIELDS) - referenced_cols
        }
    )
    if "consultations" not in profiled_tables:
        flat_df = flat_df.select(*sorted(referenced_cols | {"id", DIAGNOSES}))
    if "diagnoses" not in required_tables:
        return {"consultations": materialize_as_parquet(flat_df.drop(DIAGNOSES)).frame}
    materialized_df = materialize_as_parquet(flat_df).frame
    bridge_df = materialized_df.select("id", explode(DIAGNOSES)).toDF(
        "consultation_id", "diagnosis"
    )
    return {"consultations": materialized_df.drop(DIAGNOSES), "diagnoses": bridge_df}
