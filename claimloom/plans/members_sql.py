"""DuckDB SQL for the member reports."""

from claimloom.functions.text_sql import total
from claimloom.sources.exports_sql import CLAIMS, CONSULTATIONS, LATEST_VISITS, TERMS

AGE_BAND_COUNTS = """
    WITH bands (band, low, high) AS (VALUES
        ('negative', -2147483648, -1), ('0-17', 0, 17), ('18-39', 18, 39), ('40-64', 40, 64),
        ('65-84', 65, 84), ('85-120', 85, 120), ('over_120', 121, 2147483647),
        ('unknown', NULL, NULL))
    SELECT band, count(id) AS row_count, count(*) FILTER (sexo = 'F') AS women,
        count(*) FILTER (sexo = 'M') AS men
    FROM bands LEFT JOIN certificates ON edad BETWEEN low AND high OR coalesce(edad, low) IS NULL
    GROUP BY band"""

MEMBER_ACTIVITY = f"""
    SELECT 'claim' AS kind, siniestro AS record_key,
        (SELECT min(id) FROM certificates WHERE numero_certificado = numcertificado)
            AS certificate_id,
        fecha_ocurrido AS activity_date, pagos AS amount
    FROM {CLAIMS}
    UNION ALL
    SELECT 'term', id::VARCHAR, certificate_number, fecha_inicio_vigencia, NULL FROM {TERMS}
    UNION ALL
    SELECT 'consultation', id::VARCHAR, certificate_number, fecha_consulta, NULL
    FROM {CONSULTATIONS}"""

MEMBER_SUMMARY = f"""
    WITH latest AS MATERIALIZED {LATEST_VISITS}
    SELECT id, numero_certificado,
        (SELECT count(DISTINCT id) FROM coverage_terms WHERE certificate_number = m.id) AS terms,
        (SELECT count(*) FROM latest WHERE certificate_number = m.id) AS visits,
        (SELECT max(fecha_consulta) FROM latest WHERE certificate_number = m.id) AS last_visit,
        (SELECT count(*) FROM claims WHERE numcertificado = numero_certificado) AS claim_rows,
        (SELECT {total("pagos")} FROM {CLAIMS} WHERE numcertificado = numero_certificado) AS paid
    FROM (SELECT DISTINCT id, numero_certificado FROM certificates) m"""
