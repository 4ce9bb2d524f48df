"""Structural profiling reports in DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase, digits

from claimloom.functions.text_sql import normalise_text_sql
from claimloom.sources.exports import CLAIM_AMOUNT_COLUMNS, CLAIM_DATE_COLUMNS
from claimloom.sources.exports_sql import PARSED_CONSULTATIONS, RAW_CLAIMS, union

_CLOSURE_KEYS = union(
    f"""SELECT '{parent}' AS parent, member.key, member.type, received_at
        FROM {PARSED_CONSULTATIONS} f, json_each(f.form, '{path}') member
        WHERE json_type(f.form, '{path}') = 'OBJECT'"""
    for parent, path in [("$", "$"), ("dayNote", "$.dayNote")]
)

CLOSURE_KEY_PROFILE = f"""
    SELECT parent, key AS json_key,
        CASE WHEN type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(type)
            WHEN type = 'VARCHAR' THEN 'string' ELSE 'number' END AS json_type,
        count(*) AS row_count, min(received_at) AS first_seen, max(received_at) AS last_seen
    FROM ({_CLOSURE_KEYS}) GROUP BY ALL"""

CLAIM_FORMAT_PROFILE = union(
    f"""SELECT '{column}' AS column_name,
            translate({column}, '{digits}{ascii_uppercase}{ascii_lowercase}',
                repeat('9', 10) || repeat('A', 26) || repeat('a', 26)) AS shape,
            count(*) AS row_count, count(DISTINCT {column}) AS distinct_values,
            min({column}) AS example
        FROM claims WHERE {column} <> '' GROUP BY shape"""
    for column in ("siniestro", "cie10", *CLAIM_DATE_COLUMNS, *CLAIM_AMOUNT_COLUMNS)
)

CATEGORY_VARIANTS = union(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, variant,
            first(variant) OVER (PARTITION BY folded ORDER BY row_count DESC, variant)
                AS usual_value,
            row_count
        FROM (SELECT {column} AS variant, {normalise_text_sql(column)} AS folded, count(*) AS row_count
              FROM {table} GROUP BY {column})
        WHERE folded IS NOT NULL QUALIFY variant <> usual_value"""
    for table, columns in [
        ("certificates", ["ciudad"]),
        ("consultations", ["specialty"]),
        ("claims", ["state", "causa", "tipo_pago", "clasf_prov"]),
    ]
    for column in columns
)

_ID_SETS = union(
    f"""SELECT '{column}' AS name, coalesce(list_distinct(list({column})), []) AS ids
        FROM {column.split(".")[0]}"""
    for column in (
        "certificates.id",
        "certificates.numero_certificado",
        "coverage_terms.id",
        "coverage_terms.certificate_number",
        "consultations.id",
        "consultations.certificate_number",
        "claims.numcertificado",
        "pathologies.id",
    )
)

ID_CONTAINMENT = f"""
    WITH sets AS MATERIALIZED ({_ID_SETS})
    SELECT c.name AS child_column, p.name AS parent_column, len(c.ids) AS child_values,
        len(p.ids) AS parent_values,
        len(c.ids) + len(p.ids) - len(list_distinct(c.ids || p.ids)) AS shared_values,
        shared_values / nullif(child_values, 0) AS containment
    FROM sets c JOIN sets p ON c.name <> p.name"""

_IDENTIFYING_COLUMNS = (
    "siniestro",
    "state",
    "cie10",
    "diagnosis",
    "cve_mes",
    "mes_cont",
    "numcertificado",
)

CLAIM_COLUMN_DEPENDENCIES = union(
    f"""SELECT '{determinant}' AS determinant, '{dependent}' AS dependent,
            coalesce(sum(total), 0)::BIGINT AS row_count,
            count(*) FILTER (partners > 1) AS conflicting_values,
            coalesce(sum(total - commonest), 0)::BIGINT AS violating_rows
        FROM (SELECT sum(n) AS total, max(n) AS commonest, count(*) AS partners
              FROM (SELECT {determinant}, {dependent}, count(*) AS n FROM {RAW_CLAIMS}
                    WHERE {determinant} IS NOT NULL AND {dependent} IS NOT NULL GROUP BY ALL)
              GROUP BY {determinant})"""
    for determinant in _IDENTIFYING_COLUMNS
    for dependent in _IDENTIFYING_COLUMNS
    if determinant != dependent
)

MONTHLY_DRIFT = union(
    f"""WITH used AS (SELECT cve_mes, {column} AS v FROM {RAW_CLAIMS} WHERE cve_mes IS NOT NULL),
        months AS (SELECT cve_mes, count(*) AS size FROM used GROUP BY ALL),
        overall AS (SELECT v, count(*) / (SELECT count(*) FROM used) AS share, min(cve_mes) AS since
                    FROM used GROUP BY v),
        cells AS (SELECT cve_mes, v, count(*) AS n FROM used GROUP BY ALL)
        SELECT m.cve_mes, '{column}' AS column_name, size AS row_count,
            coalesce(sum(n) FILTER (o.v IS NULL), 0)::BIGINT AS null_rows,
            count(o.v) FILTER (since = m.cve_mes) AS new_values,
            sum(abs(coalesce(n, 0) / size - share)) / 2 AS distance
        FROM months m JOIN overall o ON true
        LEFT JOIN cells c ON c.cve_mes = m.cve_mes AND c.v IS NOT DISTINCT FROM o.v
        GROUP BY m.cve_mes, size"""
    for column in ("state", "causa", "tipo_pago", "clasf_prov")
)
