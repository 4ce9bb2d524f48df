"""Data quality checks in DuckDB SQL."""

from claimloom.functions import text_sql
from claimloom.sources import exports
from claimloom.sources.exports_sql import (
    DIAGNOSIS_BRIDGE,
    CERTIFICATES,
    CLAIMS,
    PARSED_CONSULTATIONS,
    RAW_CLAIMS,
    TERMS,
    raw,
    union,
)

UNPARSEABLE_VALUES = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
            '{parser.__name__}' AS expected, count(*) AS row_count
        FROM {table}
        WHERE {column} <> '' AND ({parser(column)}) IS NULL
            AND NOT ('{column}' = 'fecha_pago' AND {column} = '45491')
        GROUP BY {column}"""
    for table, columns, parser in [
        ("certificates", ["fecha_nacimiento"], text_sql.iso_date),
        (
            "coverage_terms",
            ["fecha_inicio_vigencia", "fecha_fin_periodo"],
            text_sql.iso_date,
        ),
        ("consultations", ["fecha_consulta"], text_sql.iso_date),
        ("claims", exports.CLAIM_DATE_COLUMNS, text_sql.dayfirst_date),
        ("claims", exports.CLAIM_AMOUNT_COLUMNS, text_sql.amount),
    ]
    for column in columns
)

CLOSURE_ERRORS = f"""
    SELECT DISTINCT * FROM (
        SELECT id, received_at, unnest([
            CASE WHEN closure IS NULL THEN 'missing' WHEN form IS NULL THEN 'malformed'
                WHEN NOT closure_ok THEN 'not_object' END,
            CASE WHEN json_type(form, '$.dayNote') NOT IN ('OBJECT', 'NULL')
                AND (form -> '$.dayNote')::VARCHAR <> '[]' THEN 'day_note_shape' END,
            CASE WHEN json_type(form, '$.patientDiagnoses') NOT IN ('ARRAY', 'NULL')
                THEN 'diagnoses_shape' END,
            CASE WHEN len(diagnoses) < len(list_filter(
                    json_extract(form, '$.patientDiagnoses[*]'), lambda e: e::VARCHAR <> '[]'))
                THEN 'entry_shape' END,
            CASE WHEN list_count(diagnoses) < len(list_filter(
                    json_type(form, '$.patientDiagnoses[*].patientDiagnose'),
                    lambda kind: kind <> 'NULL'))
                THEN 'diagnosis_value' END]) AS fault
        FROM {PARSED_CONSULTATIONS})
    WHERE fault IS NOT NULL"""

DUPLICATE_KEYS = union(
    f"""SELECT '{export.name}' AS table_name, '{column}' AS column_name,
            {column}::VARCHAR AS key_value, count(*) AS n_records, count(DISTINCT t) AS n_variants
        FROM {raw(export)} t WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"""
    for export, column in [
        (exports.CERTIFICATES, "id"),
        (exports.CERTIFICATES, "numero_certificado"),
        (exports.TERMS, "id"),
        (exports.CONSULTATIONS, "id"),
        (exports.PATHOLOGIES, "code"),
        (exports.CLAIMS, "siniestro"),
    ]
)

DUPLICATE_KEY_CONFLICTS = union(
    f"""SELECT '{export.name}' AS table_name, '{column}' AS column_name, count(*) AS repeated_keys,
            count(*) FILTER (variants > 1) AS conflicting_keys
        FROM (SELECT count(DISTINCT [{column}]) AS variants FROM {raw(export)}
              GROUP BY {export.key} HAVING count({export.key}) > 1)"""
    for export in (
        exports.CERTIFICATES,
        exports.TERMS,
        exports.CONSULTATIONS,
        exports.CLAIMS,
    )
    for column in export.types
    if column != export.key
)

DUPLICATE_CLAIMS = f"""
    SELECT numcertificado, fecha_ocurrido, {text_sql.normal_code("cie10")} AS normal_code,
        count(DISTINCT siniestro) AS claims, min(siniestro) AS first_claim,
        max(siniestro) AS last_claim
    FROM {CLAIMS}
    WHERE numcertificado IS NOT NULL AND fecha_ocurrido IS NOT NULL AND normal_code IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT siniestro) > 1"""

INCOMPLETE_CLAIMS = union(
    f"""SELECT '{column}' AS column_name, siniestro, cie10, cve_mes, numcertificado
        FROM {RAW_CLAIMS} WHERE {column} IS NULL"""
    for column in ("siniestro", "cie10", "cve_mes", "numcertificado")
)

INVERTED_TERMS = f"""
    SELECT *, (fecha_inicio_vigencia - fecha_fin_periodo)::INT AS days_early
    FROM {TERMS} WHERE fecha_fin_periodo < fecha_inicio_vigencia"""

CLAIM_DATE_VIOLATIONS = union(
    f"""SELECT siniestro, '{rule}' AS rule, {date_column} AS checked_date, {lower_bound} AS bound_date,
            ({lower_bound} - {date_column})::INT AS days_early
        FROM {CLAIMS} WHERE {date_column} < {lower_bound}"""
    for rule, date_column, lower_bound in [
        ("expense_before_occurrence", "fecha_primergasto", "fecha_ocurrido"),
        ("payment_before_occurrence", "fecha_pago", "fecha_ocurrido"),
        ("payment_before_expense", "fecha_pago", "fecha_primergasto"),
    ]
)

ORPHAN_ROWS = union(
    f"""SELECT '{relation}' AS relation, c.{child_key}::VARCHAR AS child_key, c.{foreign_key} AS missing_key
        FROM {child_table} c ANTI JOIN {parent_key.split(".")[0]}
            ON c.{foreign_key} IS NOT DISTINCT FROM {parent_key}"""
    for relation, child_table, child_key, foreign_key, parent_key in [
        (
            "term_certificate",
            "coverage_terms",
            "id",
            "certificate_number",
            "certificates.id",
        ),
        (
            "consultation_certificate",
            "consultations",
            "id",
            "certificate_number",
            "certificates.id",
        ),
        (
            "claim_certificate",
            CLAIMS,
            "siniestro",
            "numcertificado",
            "certificates.numero_certificado",
        ),
        (
            "diagnosis_pathology",
            DIAGNOSIS_BRIDGE,
            "consultation_id",
            "diagnosis",
            "pathologies.id",
        ),
        (
            "diagnosis_consultation",
            DIAGNOSIS_BRIDGE,
            "consultation_id",
            "consultation_id",
            "consultations.id",
        ),
    ]
)

CHILDLESS_CERTIFICATES = union(
    f"""SELECT p.id, p.numero_certificado, '{child_label}' AS lacks
        FROM certificates p ANTI JOIN {child_table} c ON c.{foreign_key} IS NOT DISTINCT FROM p.{parent_key}"""
    for child_label, child_table, foreign_key, parent_key in [
        ("terms", "coverage_terms", "certificate_number", "id"),
        ("consultations", "consultations", "certificate_number", "id"),
        ("claims", "claims", "numcertificado", "numero_certificado"),
    ]
)

MONTH_KEY_CONSISTENCY = f"""
    SELECT cve_mes, mes_cont,
        CASE WHEN regexp_full_match(cve_mes::VARCHAR, '[0-9]{{4}}(0[1-9]|1[0-2])') IS NOT TRUE
                THEN 'bad_key'
            WHEN mes_cont IS NULL THEN 'no_date'
            WHEN mes_cont = last_day(make_date(cve_mes // 100, cve_mes % 100, 1)) THEN 'ok'
            ELSE 'mismatch' END AS status,
        count(*) AS row_count
    FROM {CLAIMS} GROUP BY cve_mes, mes_cont"""

AGE_BIRTH_MISMATCHES = f"""
    SELECT id, edad, fecha_nacimiento,
        (2025 - year(fecha_nacimiento) - (month(fecha_nacimiento) > 9)::INT)::INT AS computed_age
    FROM {CERTIFICATES} WHERE abs(edad::BIGINT - computed_age) > 1"""
