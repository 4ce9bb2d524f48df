"""Edge-case tests for parsing closure JSON. The malformed JSON here is synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import lit, struct

from claimloom.operators.documents import ROOT_PATH, profile_json_keys
from claimloom.operators.literals import literal_table
from claimloom.sources import closures
from tests.awkward_rows import closure
from tests.brute_force import add_typos
from tests.support import assert_rows_equal, to_tuples


def read(spark, column, texts) -> dict:
    df = literal_table(spark, [(text,) for text in texts], "closure string")
    return dict(to_tuples(closures.with_form(df).select("closure", column)))


def test_only_single_strict_json_object_is_valid(spark):
    malformed = [
        "  ",
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1,}',
        '{"a": NaN}',
        '{"a": 01}',
        "{a: 1}",
    ]
    malformed += [
        '{"a": "\t"}',
        "{} x",
        "{}{}",
        "{}]",
        "{},{}",
        "{},0]",
        "{} // note",
        "nada",
    ]
    expected = dict.fromkeys(malformed, "malformed") | dict.fromkeys(
        [None, ""], "missing"
    )
    expected |= dict.fromkeys(["[]", "null", "1", '"{}"', "[{}]"], "not_object")
    expected |= dict.fromkeys(["{}", ' \n{"a": [1]}\r\n', '{"a": 1, "a": 2}'])
    assert read(spark, closures.invalid_reason(), expected) == expected


def test_corrupted_closure_parsing_matches_python_json(spark):
    def parse_with_python(text: str) -> dict:
        try:
            parsed = json.loads(text)
        except ValueError:
            return {"reason": "malformed", "diagnoses": None}
        if not isinstance(parsed, dict):
            return {"reason": "not_object", "diagnoses": None}
        elements = parsed.get("patientDiagnoses")
        if not isinstance(elements, list):
            return {"reason": None, "diagnoses": None}
        entries = [item for item in elements if isinstance(item, dict)]
        values = [
            entry["patientDiagnose"] for entry in entries if "patientDiagnose" in entry
        ]
        ids = [
            int(v) if isinstance(v, int) or str(v).isdigit() else None for v in values
        ]
        return {"reason": None, "diagnoses": ids}

    rng = random.Random(1)
    valid_json = closure(12, "34", dayNote={"a": ["ñ"]})
    texts = {
        add_typos(rng, valid_json, n % 4, '{}[]",:\\ \n-.e01') for n in range(20_000)
    }
    result_col = struct(
        closures.invalid_reason().alias("reason"),
        closures.diagnoses().alias("diagnoses"),
    )
    assert read(spark, result_col, texts) == {
        text: parse_with_python(text) for text in texts
    }


def test_fields_are_extracted_as_strings(spark):
    long_note = "ñ" * 200_000
    expected = {
        '{"patientGoal": " a\\u00f1o\\n"}': " año\n",
        '{"patientGoal": true}': "true",
        '{"patientGoal": 1}': "1",
        '{"patientGoal": {"b": [1, 2], "a": null}}': '{"a":null,"b":[1,2]}',
        '{"patientGoal": "first", "patientGoal": "last"}': "last",
        '{"patient\\u0047oal": "escaped key"}': "escaped key",
        '{"patientGoal": "null"}': "null",
        json.dumps({"patientGoal": long_note}): long_note,
    }
    null_cases = [
        '{"patientGoal": null}',
        '{"patientGoal": ""}',
        '{"patientgoal": "x"}',
    ]
    null_cases += [
        '{"other": {"patientGoal": 1}}',
        '[{"patientGoal": 1}]',
        '{"patientGoal": 1} x',
    ]
    expected |= dict.fromkeys(null_cases)
    assert read(spark, closures.field("patiend_goal"), expected) == expected


def test_numbers_preserve_original_formatting(spark):
    values = ["70.0", "1.50", "1e400", "-2E-3", "0.0", "7" * 43, '[1.0,{"a":"2.50"}]']
    expected = {
        f'{{"note": "a \\" 1.0", "patientGoal": {value} }}': value for value in values
    }
    expected |= {
        '{"patientGoal": "dose: 2.50, \\"3\\"", "weight": 7.0}': 'dose: 2.50, "3"',
        '{"patientGoal": 12, "weight": 7.0}': "12",
        '{"patientGoal": 1.0, "patientGoal": 2.00}': "2.00",
        '{"patientGoal": 1.0} x': None,
        '{"patientGoal": 1.0.0}': None,
    }
    assert read(spark, closures.field("patiend_goal"), expected) == expected


def test_day_note_must_be_json_object(spark):
    note = {"consultationObservation": "x"}
    expected = {json.dumps({"dayNote": note}): "x"}
    expected |= {
        json.dumps({"dayNote": non_object}): None
        for non_object in ([], [note], json.dumps(note), None)
    }
    assert (
        read(spark, closures.field("day_note_consultation_observation"), expected)
        == expected
    )


def test_diagnoses_are_integers_or_digit_strings(spark):
    entry = {"patientDiagnose": 1}
    mixed_json = json.dumps({"patientDiagnoses": [entry, [], None, 2, {}, entry]})
    invalid_ids = [
        None,
        1.0,
        1e20,
        2**63,
        str(2**63),
        "-5",
        " 5",
        "5\n",
        "",
        "٥",
        True,
        [5],
        {},
    ]
    expected = {
        mixed_json: [1, 1],
        closure(-5, "007", 2**63 - 1): [-5, 7, 2**63 - 1],
        closure(*invalid_ids): [None] * len(invalid_ids),
        json.dumps(
            {"patientDiagnoses": ['{"patientDiagnose": 1}', [{"patientDiagnose": 1}]]}
        ): [],
        json.dumps({"patientDiagnoses": {"patientDiagnose": 1}}): None,
    }
    assert read(spark, closures.diagnoses(), expected) == expected


@pytest.mark.parametrize(
    ("text", "faults"),
    [
        (closure(1, None, "2", dayNote=[]), []),
        ('{"dayNote": null, "patientDiagnoses": null, "unknown": 1}', []),
        (
            '{"dayNote": "[]", "patientDiagnoses": "[]"}',
            ["day_note_shape", "diagnoses_shape"],
        ),
        ('{"dayNote": [[]], "patientDiagnoses": [[ ]]}', ["day_note_shape"]),
        (
            '{"patientDiagnoses":[null,{"patientDiagnose":"x"}]}',
            ["entry_shape", "diagnosis_value"],
        ),
        ('[{"dayNote": 1}]', ["not_object"]),
    ],
)
def test_reports_schema_violations(spark, text, faults):
    assert read(spark, closures.faults(), [text]) == {text: faults}


def test_profile_json_keys_counts_duplicate_key_once_using_last_value(spark):
    text = '{"a": 1, "a": "1", "A": 1.5, "a.b": [], "": null, "c": {"d": true}}'
    df = closures.with_form(literal_table(spark, [(text,)], "closure string"))
    parent_paths = {"$": ROOT_PATH, "c": f"{ROOT_PATH}.c"}
    profile_df = profile_json_keys(
        df.withColumn("seen", lit(0)), closures.FORM, parent_paths, "seen"
    )
    top_level_types = {
        "a": "string",
        "A": "number",
        "a.b": "array",
        "": "null",
        "c": "object",
    }
    expected = [
        ("$", key, json_type, 1, 0, 0) for key, json_type in top_level_types.items()
    ]
    assert_rows_equal(profile_df, [*expected, ("c", "d", "boolean", 1, 0, 0)])
