"""Expected contents of the warehouse tables, in DuckDB SQL."""

from claimloom.sources.closures import FLAG_FIELDS
from claimloom.sources.exports_sql import (
    DIAGNOSIS_BRIDGE,
    CLAIMS,
    DATED_FLAT_CONSULTATIONS,
    RAW_CLAIMS,
    TERMS,
    union,
)

ALL_CLAIMS = f"SELECT siniestro, causa FROM {RAW_CLAIMS}"

ACCIDENT_CLAIMS = f"{ALL_CLAIMS} WHERE causa = 'PERCANCE'"

MODEL_TEST_OUTCOMES = union(
    f"""WITH m AS ({model_query})
        SELECT '{model}' AS model, '{test_name}' AS test_name, (SELECT count(*) FROM m) AS model_rows,
            count(*) AS failures, count(*) = 0 AS passed
        FROM (SELECT siniestro FROM m {failure_clause})"""
    for model, model_query in [
        ("all_claims", ALL_CLAIMS),
        ("accident_claims", ACCIDENT_CLAIMS),
    ]
    for test_name, failure_clause in [
        ("unique", "GROUP BY siniestro HAVING count(siniestro) > 1"),
        ("not_null", "WHERE siniestro IS NULL"),
    ]
)

_BOOLEAN_FLAG_COLUMNS = ", ".join(
    f"""CASE WHEN {name} IN ('true', '1', 'si') THEN true
            WHEN {name} IN ('false', '0', 'no') THEN false END AS {name}"""
    for name in FLAG_FIELDS
)

TYPED_CONSULTATIONS = (
    f"SELECT * REPLACE ({_BOOLEAN_FLAG_COLUMNS}) FROM {DATED_FLAT_CONSULTATIONS}"
)

DIAGNOSIS_TABLE = f"SELECT * FROM {DIAGNOSIS_BRIDGE}"

DATABASE_CLAIMS = f"SELECT * FROM {CLAIMS}"

DATABASE_TERMS = f"SELECT * FROM {TERMS}"
