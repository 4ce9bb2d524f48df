"""DuckDB subqueries for the raw and typed exports, used as reference results in tests."""

from claimloom.functions.text_sql import amount, dayfirst_date, iso_date
from claimloom.sources import exports
from claimloom.sources.exports import CLAIM_AMOUNT_COLUMNS, CLAIM_DATE_COLUMNS


def _select_replace(relation: str, expressions: dict[str, str]) -> str:
    replacements = ", ".join(f"{expr} AS {name}" for name, expr in expressions.items())
    return f"(SELECT * REPLACE ({replacements}) FROM {relation})"


def raw(export: exports.Export) -> str:
    string_columns = [name for name, dtype in export.types.items() if dtype == "string"]
    return _select_replace(
        export.name, {name: f"nullif({name}, '')" for name in string_columns}
    )


def union(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


RAW_CERTIFICATES = raw(exports.CERTIFICATES)
RAW_TERMS = raw(exports.TERMS)
RAW_CONSULTATIONS = raw(exports.CONSULTATIONS)
RAW_CLAIMS = raw(exports.CLAIMS)
PATHOLOGIES = raw(exports.PATHOLOGIES)
NEXT_PATHOLOGIES = raw(exports.NEXT_PATHOLOGIES)
CIE_CATALOG = raw(exports.CIE_CATALOG)

CERTIFICATES = _select_replace(
    RAW_CERTIFICATES, {"fecha_nacimiento": iso_date("fecha_nacimiento")}
)
TERMS = _select_replace(
    "coverage_terms",
    {name: iso_date(name) for name in ("fecha_inicio_vigencia", "fecha_fin_periodo")},
)
CONSULTATIONS = _select_replace(
    RAW_CONSULTATIONS, {"fecha_consulta": iso_date("fecha_consulta")}
)
CLAIMS = _select_replace(
    RAW_CLAIMS,
    {name: dayfirst_date(name) for name in CLAIM_DATE_COLUMNS}
    | {name: amount(name) for name in CLAIM_AMOUNT_COLUMNS},
)

PARSED_CONSULTATIONS = f"""(
    SELECT *, json_type(form) IS NOT DISTINCT FROM 'OBJECT' AS closure_ok, [
        CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT')
                OR json_type(value) = 'VARCHAR' AND regexp_full_match(value ->> '$', '[0-9]+')
            THEN try_cast(value ->> '$' AS BIGINT) END
        FOR value IN json_extract(form, '$.patientDiagnoses[*].patientDiagnose')] AS diagnoses
    FROM (SELECT *, CASE WHEN json_valid(closure) THEN closure END::JSON AS form
          FROM {RAW_CONSULTATIONS}))"""

FLAT_CONSULTATIONS = f"""(
    SELECT id, certificate_number, fecha_consulta, specialty, received_at,
        nullif(form ->> '$.dayNote.consultationObservation', '')
            AS day_note_consultation_observation,
        nullif(form ->> '$.dayNote.nextConsultationPending', '')
            AS day_note_next_consultation_pending,
        nullif(form ->> '$.dayNote.needsPrescriptionOrMedicalOrder', '')
            AS day_note_needs_prescription_or_medical_order,
        nullif(form ->> '$.patientGoal', '') AS patiend_goal,
        nullif(form ->> '$.specialistGoal', '') AS specialist_goal,
        nullif(form ->> '$.pauseConsultations', '') AS pause_consultations
    FROM {PARSED_CONSULTATIONS})"""

DATED_FLAT_CONSULTATIONS = _select_replace(
    FLAT_CONSULTATIONS, {"fecha_consulta": iso_date("fecha_consulta")}
)

DIAGNOSIS_BRIDGE = f"(SELECT id AS consultation_id, unnest(diagnoses) AS diagnosis FROM {PARSED_CONSULTATIONS})"

LATEST_VISITS = f"""(
    SELECT * REPLACE ({iso_date("fecha_consulta")} AS fecha_consulta) FROM {PARSED_CONSULTATIONS}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC) = 1)"""

LATEST_DIAGNOSES = f"""(
    SELECT id, certificate_number, fecha_consulta, specialty, received_at,
        unnest(list_distinct(diagnoses)) AS diagnosis
    FROM {LATEST_VISITS})"""
