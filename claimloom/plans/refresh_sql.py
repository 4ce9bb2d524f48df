"""Expected row counts after a full refresh, in DuckDB SQL."""

from claimloom.sources.exports_sql import DIAGNOSIS_BRIDGE, union

PUBLISHED_ROW_COUNTS = union(
    f"SELECT '{zone}' AS zone, '{dataset}' AS dataset, count(*) AS row_count FROM {source}"
    for zone, dataset, source in [
        ("preprocessed", "consultations", "consultations"),
        ("preprocessed", "consultation_diagnoses", DIAGNOSIS_BRIDGE),
        ("bronze", "certificates", "certificates"),
        ("bronze", "claims", "claims"),
        ("bronze", "pathologies", "pathologies"),
        ("bronze", "coverage_terms", "coverage_terms"),
        ("models", "consultation_table", "consultations"),
        ("models", "all_claims", "claims"),
        ("models", "accident_claims", "claims WHERE causa = 'PERCANCE'"),
    ]
)
