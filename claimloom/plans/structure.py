"""Structural profiling of the exports: JSON keys, text formats, undeclared keys and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimloom.operators import discovery
from claimloom.operators.balancing import ensure_parallelism
from claimloom.operators.columns import split_column_labels, melt_tables
from claimloom.operators.documents import ROOT_PATH, profile_json_keys
from claimloom.sources import closures
from claimloom.sources.exports import (
    CERTIFICATES,
    CLAIMS,
    CONSULTATIONS,
    PATHOLOGIES,
    TERMS,
)

ID_COLUMNS = {
    CERTIFICATES: ("id", "numero_certificado"),
    TERMS: ("id", "certificate_number"),
    CONSULTATIONS: ("id", "certificate_number"),
    CLAIMS: ("numcertificado",),
    PATHOLOGIES: ("id",),
}
IDENTIFYING_COLUMNS = (
    "siniestro",
    "state",
    "cie10",
    "diagnosis",
    "cve_mes",
    "mes_cont",
    "numcertificado",
)
CATEGORY_COLUMNS = ("state", "causa", "tipo_pago", "clasf_prov")


def profile_closure_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and JSON types in the closures to detect fields dropped by flattening."""
    parent_paths = {"$": ROOT_PATH, "dayNote": closures.DAY_NOTE_PATH}
    return profile_json_keys(
        closures.read_parsed_consultations(spark, data_dir),
        closures.FORM,
        parent_paths,
        "received_at",
    )


def profile_claim_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the text patterns in the raw key, code, date and amount columns of the claims."""
    columns = ("siniestro", "cie10", *CLAIMS.formats)
    return discovery.profile_text_patterns(
        CLAIMS.raw(spark, data_dir, *columns), columns
    )


def find_category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map categories that differ only in case, accents or padding to their most common spelling."""
    columns_by_export = {
        CERTIFICATES: ["ciudad"],
        CONSULTATIONS: ["specialty"],
        CLAIMS: CATEGORY_COLUMNS,
    }
    tables = {
        export.name: export.stored(spark, data_dir) for export in columns_by_export
    }
    columns = [
        (export.name, name)
        for export, names in columns_by_export.items()
        for name in names
    ]
    variants_df = discovery.find_label_variants(melt_tables(tables, columns, "string"))
    return split_column_labels(variants_df, columns, how="inner")


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure value containment between each pair of ID columns to find candidate foreign keys."""
    tables = {export.name: export.stored(spark, data_dir) for export in ID_COLUMNS}
    columns = {
        f"{export.name}.{name}": (export.name, name)
        for export, names in ID_COLUMNS.items()
        for name in names
    }
    return discovery.containment(melt_tables(tables, columns, "bigint"), list(columns))


def measure_claim_column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure approximate functional dependencies between the identifying claim columns."""
    claims_df = ensure_parallelism(CLAIMS.raw(spark, data_dir, *IDENTIFYING_COLUMNS))
    return discovery.profile_functional_dependencies(claims_df, IDENTIFYING_COLUMNS)


def detect_monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each accounting month's nulls and category distribution drift against all claims."""
    claims_df = CLAIMS.raw(spark, data_dir, "cve_mes", *CATEGORY_COLUMNS)
    return discovery.measure_drift(claims_df, "cve_mes", CATEGORY_COLUMNS)
