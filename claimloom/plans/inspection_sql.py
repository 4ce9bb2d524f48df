"""DuckDB SQL equivalents of the exploratory queries on the exports."""

from claimloom.plans.claims_sql import SUMMARY_STATISTICS
from claimloom.plans.inspection import KEYED_EXPORTS
from claimloom.sources import exports
from claimloom.sources.exports import CLAIM_AMOUNT_COLUMNS, CLAIM_DATE_COLUMNS
from claimloom.sources.exports_sql import (
    DIAGNOSIS_BRIDGE,
    CERTIFICATES,
    CLAIMS,
    CONSULTATIONS,
    FLAT_CONSULTATIONS,
    PARSED_CONSULTATIONS,
    PATHOLOGIES,
    RAW_CERTIFICATES,
    RAW_CLAIMS,
    RAW_CONSULTATIONS,
    TERMS,
    raw,
    union,
)

CONSULTATION_PREVIEW = f"""
    SELECT row_number() OVER (ORDER BY received_at, id)::INT AS row_no, *
    FROM {RAW_CONSULTATIONS} QUALIFY row_no <= 3"""

TABLE_SHAPES = union(f"""SELECT '{export.name}' AS table_name, count(*) AS row_count,
            (SELECT count(*) FROM (DESCRIBE {export.name}))::INT AS column_count
        FROM {export.name}""" for export in KEYED_EXPORTS)

KEY_UNIQUENESS = union(f"""SELECT '{export.name}' AS table_name, count(*) AS row_count,
            count(DISTINCT {export.key}) AS distinct_keys, row_count = distinct_keys AS is_unique
        FROM {raw(export)}""" for export in KEYED_EXPORTS)

CLAIM_NULL_COUNTS = union(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count FROM {RAW_CLAIMS}"
    for name in exports.CLAIMS.types
)

CLAIM_DISTINCT_COUNTS = union(
    f"""SELECT '{name}' AS column_name, count(DISTINCT {name}) AS distinct_count
        FROM {RAW_CLAIMS} HAVING count(*) > 0"""
    for name in ("state", "cie10", "diagnosis")
)

DATE_RANGES = union(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, min({name}) AS first_day,
            max({name}) AS last_day
        FROM {relation} HAVING count(*) > 0"""
    for table, relation, date_columns in [
        ("certificates", CERTIFICATES, ["fecha_nacimiento"]),
        ("coverage_terms", TERMS, ["fecha_inicio_vigencia", "fecha_fin_periodo"]),
        ("consultations", CONSULTATIONS, ["fecha_consulta"]),
        ("claims", CLAIMS, CLAIM_DATE_COLUMNS),
    ]
    for name in date_columns
)

PAYMENT_TYPES = """
    SELECT tipo_pago, count(*) AS row_count FROM claims WHERE tipo_pago <> '' GROUP BY ALL"""

TOP_CLAIM_VALUES = union(
    f"""SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count,
            row_number() OVER (ORDER BY count(*) DESC, {name})::INT AS place
        FROM claims WHERE {name} <> '' GROUP BY {name} QUALIFY place <= 10"""
    for name in ("state", "causa", "clasf_prov")
)

AMOUNT_SUMMARY = union(
    f"""SELECT '{name}' AS column_name, {SUMMARY_STATISTICS}
        FROM (SELECT {name}::DOUBLE AS value FROM {CLAIMS}) HAVING count(*) > 0"""
    for name in CLAIM_AMOUNT_COLUMNS
)

ACCOUNTING_MONTHS = f"SELECT DISTINCT cve_mes, mes_cont FROM {CLAIMS}"

CLAIM_DIAGNOSES = f"SELECT siniestro, cie10, diagnosis FROM {RAW_CLAIMS}"

TYPED_CLAIM_AMOUNTS = (
    f"SELECT siniestro, {', '.join(CLAIM_AMOUNT_COLUMNS)} FROM {CLAIMS}"
)

TYPED_CLAIM_DATES = f"SELECT siniestro, {', '.join(CLAIM_DATE_COLUMNS)} FROM {CLAIMS}"

TYPED_TERMS = f"SELECT * FROM {TERMS}"

NORMALIZED_AMOUNTS = f"""
    SELECT siniestro, replace(replace(COLUMNS({list(CLAIM_AMOUNT_COLUMNS)}), '.', ''), ',', '.')
    FROM {RAW_CLAIMS}"""

RAW_PAYMENT_DATES = f"""
    SELECT siniestro, nullif(fecha_pago, '45491') AS fecha_pago FROM {RAW_CLAIMS}"""

RAW_ACCIDENT_CLAIMS = f"SELECT * FROM {RAW_CLAIMS} WHERE causa = 'PERCANCE'"

CLAIMS_BY_CAUSE = """
    SELECT
        CASE causa WHEN 'DOLENCIA' THEN 'illness' WHEN 'PERCANCE' THEN 'accident' ELSE 'other' END
            AS cause,
        count(*) AS claim_rows
    FROM claims GROUP BY ALL"""

NON_REJECTED_CLAIMS = f"""{CLAIM_DIAGNOSES}
    WHERE diagnosis IS NULL OR diagnosis NOT IN (FROM rejected_diagnoses)"""

EARLY_EXPENSES = f"{TYPED_CLAIM_DATES} WHERE fecha_primergasto < fecha_ocurrido"

EARLY_PAYMENTS = f"""{TYPED_CLAIM_DATES}
    WHERE fecha_pago < fecha_ocurrido OR fecha_pago < fecha_primergasto"""

CERTIFICATES_WITHOUT_NAMES = f"SELECT * EXCLUDE (nombre, email) FROM {RAW_CERTIFICATES}"

CERTIFICATE_REFERENCES = f"""
    SELECT id, certificate_number, specialty, 'consultation' AS kind FROM {RAW_CONSULTATIONS}
    UNION ALL
    SELECT id, certificate_number, NULL, 'term' FROM coverage_terms"""

NFC_DIAGNOSES = f"""
    SELECT siniestro, cie10, nfc_normalize(diagnosis) AS diagnosis FROM {RAW_CLAIMS}"""

DIAGNOSES_WITH_NAMES = f"""
    SELECT consultation_id, diagnosis, code, name
    FROM {DIAGNOSIS_BRIDGE} JOIN {PATHOLOGIES} ON diagnosis = id"""

UNUSED_PATHOLOGIES = (
    f"SELECT * FROM {PATHOLOGIES} ANTI JOIN {DIAGNOSIS_BRIDGE} ON diagnosis = id"
)

CLOSURE_TYPES = f"""
    SELECT id, received_at,
        CASE WHEN json_type(form) = 'VARCHAR' THEN 'string'
            WHEN json_type(form) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(form)) END AS json_type,
        CASE WHEN closure_ok THEN len(json_keys(form))::INT END AS key_count
    FROM {PARSED_CONSULTATIONS}"""

DAY_NOTES = f"SELECT id, received_at, COLUMNS('^day_note') FROM {FLAT_CONSULTATIONS}"

TREATMENT_PLANS = f"""
    SELECT id, received_at, patiend_goal, specialist_goal, pause_consultations
    FROM {FLAT_CONSULTATIONS}"""
