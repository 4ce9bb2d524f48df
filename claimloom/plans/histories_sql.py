"""DuckDB SQL reference queries for coverage and consultation history, using naive joins."""

from claimloom.functions.text_sql import total
from claimloom.plans.matching_sql import ASSIGNED_SPELLINGS
from claimloom.sources.exports_sql import CLAIMS, LATEST_DIAGNOSES, LATEST_VISITS, TERMS

COVERAGE_SPANS = f"""
    WITH terms AS MATERIALIZED (
        SELECT DISTINCT id, certificate_number, fecha_inicio_vigencia AS since,
            fecha_fin_periodo AS until
        FROM {TERMS} WHERE certificate_number IS NOT NULL AND since < until),
    starts AS (
        SELECT DISTINCT certificate_number, since AS span_start FROM terms t
        ANTI JOIN terms earlier ON earlier.certificate_number = t.certificate_number
            AND earlier.since < t.since AND earlier.until >= t.since)
    SELECT t.certificate_number, span_start, max(until) AS span_end, count(*) AS terms,
        (sum(until - since) - (max(until) - span_start))::BIGINT AS overlap_days,
        (span_start - lag(max(until)) OVER (
            PARTITION BY t.certificate_number ORDER BY span_start))::INT AS lapse_days
    FROM terms t ASOF JOIN starts s
        ON s.certificate_number = t.certificate_number AND since >= span_start
    GROUP BY t.certificate_number, span_start"""

MONTHLY_EXPOSURE = f"""
    WITH cover AS (
        SELECT date_trunc('month', day)::DATE AS month, count(*) AS days
        FROM ({COVERAGE_SPANS}), range(span_start, span_end, INTERVAL 1 DAY) days (day)
        GROUP BY ALL),
    occurred AS (
        SELECT date_trunc('month', fecha_ocurrido)::DATE AS month, count(*) AS bookings,
            {total("pagos")} AS payments
        FROM {CLAIMS} WHERE fecha_ocurrido IS NOT NULL GROUP BY ALL)
    SELECT month, coalesce(days, 0) AS covered_days, coalesce(bookings, 0) AS claim_rows,
        coalesce(payments, 0) AS paid, paid::DOUBLE / days AS paid_per_day
    FROM cover FULL JOIN occurred USING (month)"""

CLAIMS_OUTSIDE_COVERAGE = f"""
    WITH cover AS MATERIALIZED (
        SELECT numero_certificado, t.*
        FROM {TERMS} t JOIN certificates m ON m.id = certificate_number)
    SELECT siniestro, numcertificado, fecha_ocurrido,
        CASE WHEN NOT EXISTS (FROM certificates WHERE numero_certificado = numcertificado)
                THEN 'no_certificate'
            WHEN fecha_ocurrido IS NULL THEN 'no_date'
            WHEN NOT EXISTS (FROM cover WHERE numero_certificado = numcertificado) THEN 'no_terms'
            ELSE 'outside_terms' END AS reason
    FROM {CLAIMS} ANTI JOIN cover ON numero_certificado = numcertificado
        AND fecha_inicio_vigencia <= fecha_ocurrido AND fecha_ocurrido < fecha_fin_periodo"""

LAST_CONSULTATION_BEFORE_CLAIM = f"""
    WITH visits AS MATERIALIZED (
        SELECT numero_certificado, v.id AS consultation_id, fecha_consulta
        FROM {LATEST_VISITS} v JOIN certificates m ON m.id = certificate_number)
    SELECT siniestro, numcertificado, fecha_ocurrido, consultation_id, fecha_consulta,
        (fecha_ocurrido - fecha_consulta)::INT AS days_before
    FROM (SELECT *, row_number() OVER () AS claim_no FROM {CLAIMS})
    LEFT JOIN visits ON numero_certificado = numcertificado AND fecha_consulta <= fecha_ocurrido
    QUALIFY 1 = row_number() OVER (
        PARTITION BY claim_no ORDER BY fecha_consulta DESC, consultation_id DESC)"""

CLAIMS_WITH_PRIOR_DIAGNOSIS = f"""
    WITH diagnosed AS MATERIALIZED (
        SELECT numero_certificado, v.diagnosis AS found, fecha_consulta
        FROM {LATEST_DIAGNOSES} v JOIN certificates m ON m.id = certificate_number)
    SELECT pathology_id, count(*) AS claim_rows, count(*) FILTER (EXISTS (
        FROM diagnosed WHERE numero_certificado = numcertificado AND found = pathology_id
            AND fecha_ocurrido - fecha_consulta BETWEEN 0 AND 90)) AS foreseen_rows
    FROM {CLAIMS} JOIN {ASSIGNED_SPELLINGS} ON cie_diagnosis = diagnosis
    GROUP BY pathology_id"""
