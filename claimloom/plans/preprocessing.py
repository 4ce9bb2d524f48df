"""Preprocess raw exports into flattened consultations, a diagnosis bridge table and typed claims.

Each job writes invalid input to the quarantine zone. With `strict` it raises
`UnreadableInput` instead, before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    explode,
    explode_outer,
    isnotnull,
    lit,
    to_json,
    transform,
)

from claimloom.operators.cleaning import raise_on_errors, find_unparseable_cells
from claimloom.sources import closures
from claimloom.sources.csv_files import overwrite_csv
from claimloom.sources.exports import CERTIFICATES, CLAIMS, TERMS
from claimloom.sources.lake import Lake
from claimloom.sources.scratch import ScratchSpace

FLAT_CONSULTATIONS = "consultations"
DIAGNOSIS_BRIDGE = "consultation_diagnoses"
CLAIM_VALUE_QUARANTINE = "claim_values"
PARSE_RESULT_COLUMNS = REASON, STRAYS, DIAGNOSES = "_reason", "_strays", "_diagnoses"


def flatten_consultations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish every consultation row with its JSON closure flattened into six columns.

    Rows whose closure is missing, malformed or not a JSON object are kept, with all six set to null.
    """
    with ScratchSpace(spark) as scratch:
        parsed = parse_consultations(
            closures.read_parsed_consultations(spark, data_dir)
        )
        materialized_df = scratch.keep(parsed.drop(STRAYS, DIAGNOSES)).frame
        return publish_flat(materialized_df, Lake(spark, lake_root), strict)


def consultation_diagnoses(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the consultation-to-diagnosis bridge table, one row per diagnosis entry in a closure.

    Entries are kept even if their value is null, duplicated or not a valid id. Invalid closures,
    and array elements that are neither an entry nor the ``[]`` placeholder, are quarantined.
    """
    with ScratchSpace(spark) as scratch:
        parsed = parse_consultations(
            closures.read_parsed_consultations(spark, data_dir)
        )
        materialized_df = scratch.keep(
            parsed.select("id", "received_at", *PARSE_RESULT_COLUMNS)
        ).frame
        return publish_bridge(materialized_df, Lake(spark, lake_root), strict)


def parse_consultations(consultations: DataFrame) -> DataFrame:
    """Flatten consultations and add `PARSE_RESULT_COLUMNS`, so later steps need not reparse closures."""
    invalid_elements = transform(
        closures.invalid_diagnosis_elements(), lambda element: to_json(element)
    )
    parse_results = {
        REASON: closures.invalid_reason(),
        STRAYS: invalid_elements,
        DIAGNOSES: closures.diagnoses(),
    }
    return closures.flatten(consultations.withColumns(parse_results))


def publish_flat(parsed: DataFrame, lake: Lake, strict: bool = False) -> DataFrame:
    """Publish the flattened table from the materialized output of `parse_consultations`."""
    reasons = parsed.select("id", "received_at", col(REASON).alias("reason"))
    _quarantine_invalid_rows(
        reasons.dropna(subset="reason"), lake, FLAT_CONSULTATIONS, strict
    )
    return overwrite_csv(
        parsed.drop(*PARSE_RESULT_COLUMNS), lake.preprocessed(FLAT_CONSULTATIONS)
    )


def publish_bridge(parsed: DataFrame, lake: Lake, strict: bool = False) -> DataFrame:
    """Publish the diagnosis bridge table from the materialized output of `parse_consultations`."""
    invalid_df = parsed.filter(isnotnull(REASON) | (array_size(STRAYS) > 0)).select(
        "id",
        "received_at",
        coalesce(REASON, lit("entry_shape")).alias("reason"),
        explode_outer(STRAYS).alias("element"),
    )
    _quarantine_invalid_rows(invalid_df, lake, DIAGNOSIS_BRIDGE, strict)
    bridge_df = parsed.select("id", explode(DIAGNOSES)).toDF(
        "consultation_id", "diagnosis"
    )
    return overwrite_csv(bridge_df, lake.preprocessed(DIAGNOSIS_BRIDGE))


def clean_claims(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse the five Spanish-format amounts and four day-first dates of every claim.

    Unparseable values become null and are quarantined with their claim key, column and raw text.
    """
    claims = CLAIMS.whole.scan(spark, data_dir)
    invalid_df = find_unparseable_cells(claims, CLAIMS.formats, keep=["siniestro"])
    _quarantine_invalid_rows(
        invalid_df, Lake(spark, lake_root), CLAIM_VALUE_QUARANTINE, strict
    )
    return CLAIMS.apply_formats(claims)


def export_certificates(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the certificates as standard CSV and return the data as downstream tools would read it."""
    output_path = Lake(spark, lake_root).preprocessed(CERTIFICATES.name)
    return overwrite_csv(CERTIFICATES.whole.scan(spark, data_dir), output_path)


def export_terms(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Export the coverage terms as CSV with a consistent date format."""
    output_path = Lake(spark, lake_root).preprocessed(TERMS.name)
    return overwrite_csv(TERMS.whole.typed(spark, data_dir), output_path)


def _quarantine_invalid_rows(
    invalid_df: DataFrame, lake: Lake, name: str, strict: bool
) -> None:
    if strict:
        raise_on_errors(invalid_df, name)
        invalid_df = invalid_df.limit(0)
    overwrite_csv(invalid_df, lake.quarantine(name))
