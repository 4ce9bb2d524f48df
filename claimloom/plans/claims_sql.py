"""DuckDB SQL reference queries for the claim reports."""

from claimloom.functions.text_sql import total
from claimloom.plans.matching_sql import ASSIGNED_SPELLINGS
from claimloom.sources.exports import CLAIM_AMOUNT_COLUMNS
from claimloom.sources.exports_sql import CLAIMS, RAW_CERTIFICATES, union

SUMMARY_STATISTICS = """count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
    quantile_cont(value, 0.75) AS p75, max(value) AS max_value"""

CLAIMS_WITH_MEMBERS = f"""
    SELECT siniestro, numcertificado, cie10, fecha_ocurrido, pagos, id AS certificate_id, ciudad,
        sexo, edad
    FROM {CLAIMS} JOIN {RAW_CERTIFICATES} ON numero_certificado = numcertificado"""

CLAIM_TOTALS = f"""
    SELECT
        CASE grouping(cve_mes, causa) WHEN 0 THEN 'month_cause' WHEN 1 THEN 'month' ELSE 'all' END
            AS grain,
        cve_mes, causa, count(*) AS claim_rows, count(DISTINCT siniestro) AS distinct_claims,
        {", ".join(f"{total(name)} AS {name}" for name in CLAIM_AMOUNT_COLUMNS)}
    FROM {CLAIMS} GROUP BY ROLLUP (cve_mes, causa)"""

COST_BY_PATHOLOGY = f"""
    SELECT pathology_id, pathology_name, count(*) AS claim_rows, {total("pagos")} AS paid
    FROM {CLAIMS} LEFT JOIN {ASSIGNED_SPELLINGS} ON cie_diagnosis = diagnosis GROUP BY ALL"""

PAYMENT_DELAYS = f"""
    SELECT siniestro, clasf_prov, pagos, fecha_ocurrido, fecha_pago,
        (fecha_pago - fecha_ocurrido)::INT AS days_to_pay
    FROM {CLAIMS}"""

PAYMENT_DEVELOPMENT = f"""
    SELECT *, sum(paid) OVER (PARTITION BY occurrence_month ORDER BY months_to_pay)::DECIMAL(28, 2)
        AS paid_to_date
    FROM (SELECT date_trunc('month', fecha_ocurrido)::DATE AS occurrence_month,
              date_diff('month', fecha_ocurrido, fecha_pago)::INT AS months_to_pay,
              count(*) AS claim_rows, {total("pagos")} AS paid
          FROM {CLAIMS} WHERE months_to_pay IS NOT NULL GROUP BY ALL)"""

PROVIDER_SUMMARY = union(
    f"""SELECT clasf_prov, '{measure}' AS measure, {SUMMARY_STATISTICS}
        FROM (SELECT clasf_prov, {measure}::DOUBLE AS value FROM ({PAYMENT_DELAYS}))
        GROUP BY clasf_prov""" for measure in ("pagos", "days_to_pay")
)

AMOUNT_OUTLIERS = f"""
    WITH usual AS (
        SELECT cie10, quantile_cont(pagos::DECIMAL(24, 4), 0.25) AS low,
            quantile_cont(pagos::DECIMAL(24, 4), 0.75) AS high
        FROM {CLAIMS} GROUP BY cie10 HAVING count(pagos) >= 10)
    SELECT siniestro, cie10, pagos, low::DOUBLE AS p25, high::DOUBLE AS p75,
        if(pagos > high, 'high', 'low') AS side
    FROM {CLAIMS} JOIN usual USING (cie10)
    WHERE pagos NOT BETWEEN low - 3 * (high - low) AND high + 3 * (high - low)"""
