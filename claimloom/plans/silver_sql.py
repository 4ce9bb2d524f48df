"""Silver-layer outcome of every raw row in DuckDB SQL, using windows partitioned by key."""

from claimloom.functions.text_sql import amount, dayfirst_date, iso_date
from claimloom.sources.exports import (
    CLAIM_AMOUNT_COLUMNS,
    CLAIM_DATE_COLUMNS,
    PAYMENT_DATE_SENTINEL,
)
from claimloom.sources.exports_sql import (
    PARSED_CONSULTATIONS,
    RAW_CERTIFICATES,
    RAW_CLAIMS,
    RAW_TERMS,
    union,
)


def _build_row_outcome_sql(
    source: str,
    key: str,
    order_by: str,
    has_parse_failure: str,
    has_date_violation: str,
    has_parent: str,
) -> str:
    return f"""
        SELECT *, {key}::VARCHAR AS record_key, CASE
            WHEN {key} IS NULL THEN 'no_key'
            WHEN rank() OVER by_rank > 1 THEN 'superseded'
            WHEN count(*) OVER by_rank > 1 THEN 'conflict'
            WHEN {has_parse_failure} THEN 'unreadable'
            WHEN {has_date_violation} THEN 'date_order'
            WHEN ({has_parent}) IS NOT TRUE THEN 'orphan'
            ELSE 'kept' END AS outcome
        FROM (SELECT *, count(*) AS equal_rows FROM {source} GROUP BY ALL)
        WINDOW by_rank AS (PARTITION BY {key} {order_by})"""


def _build_parse_failure_sql(parser, expr: str) -> str:
    return f"({expr} IS NOT NULL AND {parser(expr)} IS NULL)"


_START = "fecha_inicio_vigencia"
_END = "fecha_fin_periodo"
_OCCURRED, _PAID, _FIRST_EXPENSE, _ = map(dayfirst_date, CLAIM_DATE_COLUMNS)
_BOOKING_PRECEDENCE = (
    "cve_mes",
    _PAID,
    amount("pagos"),
    amount("ocurrido"),
    "numcertificado",
)
_CLAIM_PARSE_FAILURES = [
    *(_build_parse_failure_sql(amount, name) for name in CLAIM_AMOUNT_COLUMNS),
    *(
        _build_parse_failure_sql(dayfirst_date, name)
        for name in CLAIM_DATE_COLUMNS
        if name != "fecha_pago"
    ),
    _build_parse_failure_sql(
        dayfirst_date, f"nullif(fecha_pago, '{PAYMENT_DATE_SENTINEL}')"
    ),
]
_HAS_MEMBER = (
    "certificate_number IN (SELECT id FROM judged_certificates WHERE outcome = 'kept')"
)

_OUTCOME_QUERIES = {
    "certificates": _build_row_outcome_sql(
        RAW_CERTIFICATES,
        "id",
        "",
        _build_parse_failure_sql(iso_date, "fecha_nacimiento"),
        "false",
        "true",
    ),
    "coverage_terms": _build_row_outcome_sql(
        RAW_TERMS,
        "id",
        "",
        f"{_build_parse_failure_sql(iso_date, _START)} OR {_build_parse_failure_sql(iso_date, _END)}",
        f"{iso_date(_END)} < {iso_date(_START)}",
        _HAS_MEMBER,
    ),
    "consultations": _build_row_outcome_sql(
        PARSED_CONSULTATIONS,
        "id",
        "ORDER BY received_at DESC",
        f"{_build_parse_failure_sql(iso_date, 'fecha_consulta')} OR NOT closure_ok",
        "false",
        _HAS_MEMBER,
    ),
    "claims": _build_row_outcome_sql(
        RAW_CLAIMS,
        "siniestro",
        "ORDER BY "
        + ", ".join(f"{expr} DESC NULLS LAST" for expr in _BOOKING_PRECEDENCE),
        " OR ".join(_CLAIM_PARSE_FAILURES),
        f"{_FIRST_EXPENSE} < {_OCCURRED} OR {_PAID} < {_OCCURRED} OR {_PAID} < {_FIRST_EXPENSE}",
        """numcertificado IN (
            SELECT numero_certificado FROM judged_certificates WHERE outcome = 'kept')""",
    ),
}

ROW_OUTCOMES = (
    "WITH "
    + ", ".join(
        f"judged_{name} AS MATERIALIZED ({query})"
        for name, query in _OUTCOME_QUERIES.items()
    )
    + " SELECT table_name, record_key, outcome, sum(n)::BIGINT AS row_count FROM ("
    + union(
        f"""SELECT '{name}' AS table_name, record_key, unnest([outcome, 'copy']) AS outcome,
                unnest([1, equal_rows - 1]) AS n
            FROM judged_{name}"""
        for name in _OUTCOME_QUERIES
    )
    + ") WHERE n > 0 GROUP BY ALL"
)
