"""DuckDB SQL reference query for the member model test outcomes, including skipped tests."""

from claimloom.sources.exports_sql import LATEST_VISITS, RAW_CLAIMS, union

# Each entry is (model, column, test, all upstream models).
_TESTS = [
    ("members", "id", "unique", []),
    ("members", "id", "not_null", []),
    ("visits", "id", "unique", ["members"]),
    ("visits", "certificate_number", "not_null", ["members"]),
    ("specialties", "specialty", "unique", ["members", "visits"]),
    ("specialties", "specialty", "not_null", ["members", "visits"]),
    ("member_claims", "siniestro", "unique", ["members"]),
    ("member_claims", "siniestro", "not_null", ["members"]),
    ("member_claims", "cie10", "not_null", ["members"]),
    ("accidents", "siniestro", "unique", ["members", "member_claims"]),
    ("accident_codes", "cie10", "not_null", ["members", "member_claims", "accidents"]),
]
_FAILURE_CLAUSES = {
    "unique": "GROUP BY {0} HAVING count({0}) > 1",
    "not_null": "WHERE {0} IS NULL",
}

_UNGATED_TEST_RESULTS = union(
    f"""SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test_name,
            {upstream}::VARCHAR[] AS upstream, (SELECT count(*) FROM {model}) AS size,
            count(*) AS failing
        FROM (SELECT {column} FROM {model} {_FAILURE_CLAUSES[test].format(column)})"""
    for model, column, test, upstream in _TESTS
)

GATED_TEST_OUTCOMES = f"""
    WITH members AS (SELECT id, min(numero_certificado) AS number FROM certificates GROUP BY id),
    visits AS MATERIALIZED (
        FROM {LATEST_VISITS} WHERE certificate_number IN (SELECT id FROM members)),
    specialties AS (SELECT DISTINCT specialty FROM visits),
    member_claims AS (FROM {RAW_CLAIMS} WHERE numcertificado IN (SELECT number FROM members)),
    accidents AS (FROM member_claims WHERE causa = 'PERCANCE'),
    accident_codes AS (SELECT DISTINCT cie10 FROM accidents),
    ungated AS MATERIALIZED ({_UNGATED_TEST_RESULTS})
    SELECT model, column_name, test_name,
        CASE WHEN held THEN 'skipped' WHEN failing = 0 THEN 'pass' ELSE 'fail' END AS status,
        if(held, NULL, size) AS model_rows, if(held, NULL, failing) AS failures
    FROM (SELECT *, EXISTS (FROM ungated u WHERE u.failing > 0 AND u.model IN own.upstream) AS held
          FROM ungated own)"""
