"""Parse the JSON closure form that a specialist submits to close a consultation.

Every key is optional, and the source application serializes an empty object as ``[]``.
`with_form` parses the closure once; the other helpers read the parsed `FORM` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    col,
    exists,
    explode,
    get,
    isnull,
    sort_array,
    transform,
    try_variant_get,
    when,
)

from claimloom.functions.formats import whole_number
from claimloom.functions.json_values import (
    array_length,
    get_array_elements,
    is_missing_or_null,
    is_empty_array,
    is_integer,
    is_object,
    is_string,
    get_text,
    get_variant,
)
from claimloom.functions.text import empty_to_null
from claimloom.operators.balancing import ensure_parallelism
from claimloom.operators.cleaning import raise_on_errors
from claimloom.operators.documents import (
    ROOT_PATH,
    parse_documents,
    parse_with_exact_numbers,
    get_exact_text,
)
from claimloom.operators.timelines import get_latest_versions
from claimloom.sources.exports import CONSULTATIONS

FORM, EXACT_FORM = "_form", "_exact_form"
DAY_NOTE_PATH = f"{ROOT_PATH}.dayNote"
DIAGNOSES_PATH = f"{ROOT_PATH}.patientDiagnoses"
DIAGNOSIS_KEY = "patientDiagnose"
# Flattened column name -> JSON path. Downstream consumers depend on the misspelling `patiend`.
FIELD_PATHS = {
    "day_note_consultation_observation": f"{DAY_NOTE_PATH}.consultationObservation",
    "day_note_next_consultation_pending": f"{DAY_NOTE_PATH}.nextConsultationPending",
    "day_note_needs_prescription_or_medical_order": f"{DAY_NOTE_PATH}.needsPrescriptionOrMedicalOrder",
    "patiend_goal": f"{ROOT_PATH}.patientGoal",
    "specialist_goal": f"{ROOT_PATH}.specialistGoal",
    "pause_consultations": f"{ROOT_PATH}.pauseConsultations",
}
FLAG_FIELDS = ("day_note_needs_prescription_or_medical_order", "pause_consultations")
NOTE_FIELDS = tuple(name for name in FIELD_PATHS if name not in FLAG_FIELDS)


def with_form(consultations: DataFrame) -> DataFrame:
    """Add the parsed closure as `FORM` (null unless it is strict JSON) and `EXACT_FORM`."""
    forms = parse_documents(consultations, "closure", into=FORM)
    return forms.withColumn(
        EXACT_FORM, parse_with_exact_numbers(col("closure"), col(FORM))
    )


def read_parsed_consultations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Read and parse all consultations. If `strict`, invalid closures raise `UnreadableInput`."""
    forms = with_form(ensure_parallelism(CONSULTATIONS.whole.raw(spark, data_dir)))
    if strict:
        reasons_df = forms.select("id", "received_at", invalid_reason().alias("reason"))
        raise_on_errors(reasons_df.dropna(subset="reason"), CONSULTATIONS.name)
    return forms


def field(name: str) -> Column:
    """Extract a `FIELD_PATHS` field as a string; null if missing, empty or not inside an object."""
    text = get_exact_text(col(FORM), col(EXACT_FORM), FIELD_PATHS[name])
    # Unlike `nullif`, this references the expression only once, which halves the generated code.
    return get(array_remove(array(text), ""), 0)


def flatten(forms: DataFrame) -> DataFrame:
    """Replace the closure with its six scalar fields, preserving all rows and other columns."""
    fields = {name: field(name) for name in FIELD_PATHS}
    return forms.withColumns(fields).drop("closure", FORM, EXACT_FORM)


def diagnoses() -> Column:
    """Return an array with each entry's diagnosis ID, or null where the value is not a valid ID.

    An entry is an object in the diagnoses array that contains the diagnosis key.
    """
    return transform(_diagnosis_entry_values(), _parse_id)


def distinct_diagnoses() -> Column:
    """Return the distinct non-null IDs from `diagnoses`, in ascending order."""
    return sort_array(array_distinct(array_compact(diagnoses())))


def bridge(forms: DataFrame) -> DataFrame:
    """Build the bridge table, with one ``consultation_id`` and ``diagnosis`` row per entry."""
    return forms.select(
        col("id").alias("consultation_id"), explode(diagnoses()).alias("diagnosis")
    )


def get_latest_diagnoses(forms: DataFrame, *columns: str) -> DataFrame:
    """Return ``id``, ``received_at``, `columns` and distinct ``diagnoses`` of each latest version.

    Diagnoses are extracted before deduplication to avoid shuffling the notes.
    """
    versions_df = forms.select(
        "id", "received_at", *columns, distinct_diagnoses().alias("diagnoses")
    )
    return get_latest_versions(versions_df, "id", "received_at")


def invalid_reason() -> Column:
    """Return the reason a closure is not a single strict JSON object, or null if it is valid."""
    return (
        when(empty_to_null(col("closure")).isNull(), "missing")
        .when(isnull(FORM), "malformed")
        .when(~is_object(col(FORM), ROOT_PATH), "not_object")
    )


def invalid_diagnosis_elements() -> Column:
    """Return the elements of the diagnoses array that are neither an entry nor ``[]``."""
    return F.filter(
        get_array_elements(col(FORM), DIAGNOSES_PATH),
        lambda item: get_variant(item, f"$.{DIAGNOSIS_KEY}").isNull()
        & ~is_empty_array(item),
    )


def faults() -> Column:
    """Return an array of error codes for a closure's parse failures and schema violations."""
    form = col(FORM)
    is_valid_note = is_object(form, DAY_NOTE_PATH) | is_empty_array(form, DAY_NOTE_PATH)
    error_conditions = {
        "day_note_shape": ~is_valid_note & ~is_missing_or_null(form, DAY_NOTE_PATH),
        "diagnoses_shape": array_length(form, DIAGNOSES_PATH).isNull()
        & ~is_missing_or_null(form, DIAGNOSES_PATH),
        "entry_shape": array_size(invalid_diagnosis_elements()) > 0,
        "diagnosis_value": exists(
            _diagnosis_entry_values(),
            lambda value: ~is_missing_or_null(value) & _parse_id(value).isNull(),
        ),
    }
    error_codes = [
        when(condition, name) for name, condition in error_conditions.items()
    ]
    return array_compact(array(invalid_reason(), *error_codes))


def _diagnosis_entry_values() -> Column:
    entries = try_variant_get(
        FORM, DIAGNOSES_PATH, f"array<struct<{DIAGNOSIS_KEY}:variant>>"
    )
    return array_compact(entries[DIAGNOSIS_KEY])


def _parse_id(value: Column) -> Column:
    """Parse a JSON integer or digit string as a bigint; null if invalid or out of range."""
    return when(is_integer(value), value.try_cast("bigint")).when(
        is_string(value), whole_number(get_text(value))
    )
