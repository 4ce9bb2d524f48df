"""Tests for the publishing jobs on CSV input: results, quarantine, reports and strict mode."""

import json
from datetime import date
from decimal import Decimal

import pytest

from claimloom.operators.cleaning import UnreadableInput
from claimloom.plans import catalogs, matching, preprocessing
from claimloom.sources.csv_files import read_csv, write_csv
from claimloom.sources.exports import CIE_CATALOG, CLAIMS, CONSULTATIONS
from tests.awkward_rows import EDGE_CASE_ROWS, LARGEST_ID
from tests.support import assert_rows_equal, to_tuples, write_exports

INVALID_CLOSURES = [
    ("3", "malformed"),
    ("4", "not_object"),
    ("5", "missing"),
    ("6", "missing"),
]


@pytest.fixture(scope="module")
def csv_data(spark, awkward_data, tmp_path_factory) -> str:
    csv_dir = tmp_path_factory.mktemp("csv")
    for export in (CIE_CATALOG, CLAIMS, CONSULTATIONS):
        write_csv(
            export.scan(spark, awkward_data),
            f"{csv_dir}/{export.name}.csv",
            export.delimiter,
        )
    return str(csv_dir)


def read_quarantine(spark, lake_root, name):
    return read_csv(spark, f"{lake_root}/quarantine/{name}")


def read_latest_report(lake_root, job_name) -> dict:
    return json.loads(
        max((lake_root / "reports" / job_name).glob("*.json")).read_text()
    )


def test_flatten_keeps_all_rows_and_quarantines_invalid_closures(
    spark, csv_data, tmp_path
):
    flat_df = preprocessing.flatten_consultations(spark, csv_data, str(tmp_path))
    assert flat_df.count() == len(EDGE_CASE_ROWS["consultations"])
    (row,) = to_tuples(flat_df.filter(flat_df.id == LARGEST_ID))
    assert row[5:] == (' a;"b"\n', None, "1", None, None, "si")
    quarantine_df = read_quarantine(spark, tmp_path, "consultations")
    assert_rows_equal(quarantine_df.select("id", "reason"), INVALID_CLOSURES)


def test_bridge_keeps_duplicates_and_quarantines_invalid_elements(
    spark, csv_data, tmp_path
):
    bridge_df = preprocessing.consultation_diagnoses(spark, csv_data, str(tmp_path))
    expected = [(1, 20)] * 3 + [(1, 10)] * 4 + [(2, None), (2, None), (2, 77)]
    assert_rows_equal(bridge_df.filter("consultation_id <= 2"), expected)
    errors = [(*error, None) for error in INVALID_CLOSURES]
    errors += [("8", "entry_shape", "5"), ("8", "entry_shape", "null")]
    assert_rows_equal(
        read_quarantine(spark, tmp_path, "consultation_diagnoses").drop("received_at"),
        errors,
    )


def test_clean_claims_quarantines_each_unparseable_value(spark, csv_data, tmp_path):
    claims_df = preprocessing.clean_claims(spark, csv_data, str(tmp_path))
    assert claims_df.count() == len(EDGE_CASE_ROWS["claims"])
    negative_df = claims_df.filter("ocurrido < 0").select(
        "fecha_ocurrido", "fecha_pago", "ocurrido", "pagos"
    )
    assert_rows_equal(
        negative_df, [(date(2024, 3, 1), None, Decimal(-405), Decimal(12300))]
    )
    errors = [
        ("abc-00002", "pagos", "12,3,4"),
        ("abc-00004", "fecha_ocurrido", "45491"),
        ("abc-00004", "fecha_primergasto", "31/02/2024"),
        ("abc-00004", "pagos", "9" * 17),
        ("abc-00006", "ivarec", " "),
        ("abc-00007", "fecha_ocurrido", "01/06/2024\n"),
        ("abc-00007", "pagos", "7\n"),
    ]
    assert_rows_equal(
        read_quarantine(spark, tmp_path, "claim_values").drop("expected"), errors
    )


@pytest.mark.parametrize(
    "job",
    [
        preprocessing.flatten_consultations,
        preprocessing.consultation_diagnoses,
        preprocessing.clean_claims,
    ],
)
def test_strict_mode_publishes_only_valid_input(spark, csv_data, tmp_path, job):
    lake_root = tmp_path / "lake"
    with pytest.raises(UnreadableInput):
        job(spark, csv_data, str(lake_root), strict=True)
    assert not lake_root.exists()

    valid_dir = write_exports(
        tmp_path / "sound",
        consultations=EDGE_CASE_ROWS["consultations"][:1],
        claims=[{"fecha_pago": "45491", "pagos": ""}],
    )
    assert job(spark, valid_dir, str(lake_root), strict=True).count() == 1


def test_code_catalog_keeps_null_pairs_and_reports_counts(spark, csv_data, tmp_path):
    entries = EDGE_CASE_ROWS["cie_catalog"]
    pairs = {(row["catalog_key"] or None, row["nombre"] or None) for row in entries}
    assert_rows_equal(
        catalogs.code_catalog(spark, csv_data, str(tmp_path)), list(pairs)
    )
    report = read_latest_report(tmp_path, "code_catalog")
    assert report == {"pairs": 7, "codes": 5, "names": 5, "one_to_one": False}


def test_crosswalk_reports_row_counts_before_and_after_rejection(
    spark, awkward_data, tmp_path
):
    row_count = matching.publish_crosswalk(spark, awkward_data, str(tmp_path)).count()
    report = read_latest_report(tmp_path, "crosswalk")
    assert report == {
        "rows_before_rejection": row_count + 1,
        "rows_after_rejection": row_count,
    }
