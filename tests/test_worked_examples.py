"""Test reports on small datasets against hand-computed results. All personal data is fictional."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from claimloom.operators.cleaning import UnreadableInput
from claimloom.plans import (
    claims,
    consultations,
    histories,
    identity,
    inspection,
    matching,
    quality,
    revisions,
    silver,
    structure,
)
from claimloom.sources.exports import CERTIFICATES, CONSULTATIONS, PATHOLOGIES, TERMS
from claimloom.sources.lake import Lake
from tests.awkward_rows import claim, closure, records
from tests.support import (
    SimulatedFailure,
    assert_rows_equal,
    stop_at_commit,
    to_tuples,
    write_exports,
    write_rows,
)


def day(day_of_month: int) -> datetime:
    return datetime(2024, 1, day_of_month)


def test_monthly_exposure_counts_covered_days_with_or_without_claims(spark, tmp_path):
    terms = records(
        TERMS, (1, 1, "2024-01-01", "2024-07-01"), (2, 1, "2024-02-01", "2024-02-11")
    )
    claim_rows = [claim("a", 1, "5/3/2024", "62"), claim("b", 1, "5/9/2024", "5")]
    data_dir = write_exports(tmp_path, coverage_terms=terms, claims=claim_rows)
    claim_free_months = {1: 31, 2: 29, 4: 30, 5: 31, 6: 30}
    expected = [
        (date(2024, month, 1), days, 0, 0, 0.0)
        for month, days in claim_free_months.items()
    ]
    expected += [(date(2024, 3, 1), 31, 1, 62, 2.0), (date(2024, 9, 1), 0, 1, 5, None)]
    assert_rows_equal(histories.monthly_exposure(spark, data_dir), expected)


def test_golden_records_do_not_merge_clients_on_shared_broker_email(spark, tmp_path):
    broker_email = "broker@a.example"
    personal_email = "marta@a.example"
    placeholder_dob = "1900-01-01"
    certificates = records(
        CERTIFICATES,
        (1, "Marta Quiroga Paz", broker_email, 0, "Sur", "1980-01-01", 10, "F"),
        (2, "Marta Quirroga Paz", personal_email, 0, "Sur", "1980-01-01", 20, "F"),
        (3, "Marta Quiroga Paz", personal_email, 0, "Norte", placeholder_dob, 30, None),
        (4, "Marta Quiroga Paz", broker_email, 0, "Este", "1955-05-05", 40, "F"),
        (5, "Hugo Lima", broker_email, 0, "Sur", placeholder_dob, 10, "M"),
        (6, "Hugo Lima", broker_email, 0, "Sur", placeholder_dob, 60, "M"),
    )
    expected = [
        (1, 3, "Marta Quiroga Paz", personal_email, date(1980, 1, 1), "Sur", "F", 3),
        (4, 1, "Marta Quiroga Paz", broker_email, date(1955, 5, 5), "Este", "F", 0),
        *((key, 1, "Hugo Lima", broker_email, None, "Sur", "M", 0) for key in (5, 6)),
    ]
    data_dir = write_exports(tmp_path, certificates=certificates)
    assert_rows_equal(identity.build_golden_records(spark, data_dir), expected)


def test_duplicate_key_conflicts_are_counted_by_column(spark, tmp_path):
    terms = records(TERMS, *[(1, 7, "a", "b")] * 2, (2, 7, "a", "b"), (2, 7, "a", None))
    conflicts = quality.find_duplicate_key_conflicts(
        spark, write_exports(tmp_path, coverage_terms=terms)
    )
    expected = [
        (name, 2, int(name == "fecha_fin_periodo")) for name in list(TERMS.types)[1:]
    ]
    assert_rows_equal(
        conflicts.filter("table_name = 'coverage_terms'").drop("table_name"), expected
    )


def test_duplicate_claim_detection_and_payment_development(spark, tmp_path):
    claim_rows = [
        claim("a", 1, "31/1/2024", "10", "A01.1", fecha_pago="31/1/2024"),
        claim("a", 1, "31/1/2024", "5", "A01.1", fecha_pago="1/3/2024"),
        claim("b", 1, "31/01/2024", "2,5", "a011", fecha_pago="31/3/2024"),
        claim("c", 2, "31/1/2024", "99", "A01.1", fecha_pago="45491"),
    ]
    data_dir = write_exports(tmp_path, claims=claim_rows)
    month = date(2024, 1, 1)
    expected_duplicates = [(1, date(2024, 1, 31), "A011", 2, "a", "b")]
    assert_rows_equal(
        quality.find_duplicate_claims(spark, data_dir), expected_duplicates
    )
    expected_triangle = [
        (month, 0, 1, 10, 10),
        (month, 2, 2, Decimal("7.5"), Decimal("17.5")),
    ]
    assert_rows_equal(claims.payment_development(spark, data_dir), expected_triangle)


def test_category_variants_map_to_most_frequent_spelling(spark, tmp_path):
    certificates = [
        {"id": 1, "ciudad": city} for city in ("León", "León", " LEON", "Lugo")
    ]
    variants = structure.find_category_variants(
        spark, write_exports(tmp_path, certificates=certificates)
    )
    assert_rows_equal(variants, [("certificates", "ciudad", " LEON", "León", 1)])


def test_filter_claims_by_cause_converts_empty_strings_to_null(spark, tmp_path):
    data_dir = write_exports(
        tmp_path, claims=[{"causa": "PERCANCE", "state": ""}, {"causa": ""}]
    )
    assert_rows_equal(
        inspection.filter_claims_by_cause(spark, data_dir).select("state"), [(None,)]
    )


@pytest.mark.parametrize(
    ("step", "faulty"),
    [
        (inspection.closure_types, "{"),
        (inspection.day_notes, "[]"),
        (inspection.treatment_plans, None),
        (consultations.diagnosis_entries, '{"patientDiagnoses": [{"other": 1}]}'),
    ],
)
def test_json_steps_reject_invalid_input_in_strict_mode(spark, tmp_path, step, faulty):
    valid_dir = write_exports(
        tmp_path / "sound", consultations=[{"closure": closure(1)}]
    )
    assert step(spark, valid_dir, strict=True).count() == 1
    with pytest.raises(UnreadableInput):
        step(
            spark,
            write_exports(tmp_path, consultations=[{"closure": faulty}]),
            strict=True,
        )


def test_crosswalk_changes_reports_each_change_type(spark, tmp_path):
    old_catalog = [
        (1, "a", "AAA"),
        (2, "b", "BBB"),
        (3, "c", "CCC"),
        (4, "d", "DDX"),
        (5, "e", "EEE"),
    ]
    new_catalog = [
        (1, "a", "AAX"),
        (2, None, "BBB"),
        (4, "d", "DDX"),
        (6, "c", "CCC"),
        (7, "d", "DDD"),
    ]
    data_dir = write_exports(
        tmp_path,
        pathologies=records(PATHOLOGIES, *old_catalog),
        pathologies_next=records(PATHOLOGIES, *new_catalog, (8, "f", "FFF")),
        claims=[
            {"diagnosis": name} for name in "AAA BBB BBB CCC DDD EEE FFF FF".split()
        ],
        rejected_diagnoses=[{"cie_diagnosis": "FF"}],
    )
    changes = matching.crosswalk_changes(spark, data_dir)
    expected = [("BBB", "recoded", 2), ("CCC", "retired", 1), ("DDD", "moved", 1)]
    expected += [("EEE", "lost", 1), ("FFF", "gained", 1)]
    assert_rows_equal(
        changes.select("cie_diagnosis", "change_type", "claim_rows"), expected
    )


def test_late_arriving_version_splits_validity_period_after_failed_commit(
    spark, tmp_path
):
    landing_dir = tmp_path / "inbox"
    lake_root = str(tmp_path / "lake")

    def write_batch(filename: str, *versions: tuple):
        rows = records(
            CONSULTATIONS,
            *(
                (1, None, "", "", payload, day(day_num))
                for day_num, payload in versions
            ),
        )
        write_rows(landing_dir / filename, CONSULTATIONS, rows)

    def merge_and_collect_periods() -> list[tuple]:
        history = revisions.merge_consultation_history(
            spark, str(landing_dir), lake_root
        )
        return sorted(
            to_tuples(history.select("valid_from", "valid_to", "diagnoses", "versions"))
        )

    write_batch(
        "1.parquet", (1, closure(5, 4)), (2, closure("4", 5, 5)), (4, closure(4, 5))
    )
    assert merge_and_collect_periods() == [(day(1), None, [4, 5], 3)]
    write_batch("2.parquet", (3, "{"), (3, "{"), (4, closure(4, 5)))
    with stop_at_commit(0), pytest.raises(SimulatedFailure):
        merge_and_collect_periods()
    assert Lake(spark, lake_root).table(revisions.HISTORY_TABLE).read().count() == 3
    expected = [
        (day(1), day(3), [4, 5], 2),
        (day(3), day(4), [], 1),
        (day(4), None, [4, 5], 1),
    ]
    assert merge_and_collect_periods() == expected == merge_and_collect_periods()


def test_publish_silver_accounts_for_every_row_and_preserves_output_on_failure(
    spark, tmp_path
):
    consultation_rows = [(1, 1, "2024-1-2", "", closure(7), day(2))] * 3
    consultation_rows += [
        (1, 1, "", "", closure(8), day(1)),
        (2, 1, "", "", "{", day(1)),
    ]
    data_dir = write_exports(
        tmp_path / "data",
        certificates=[
            {"id": 1, "numero_certificado": 10},
            {"id": 2},
            {"id": 2, "ciudad": "Sur"},
        ],
        coverage_terms=records(
            TERMS, (1, 1, "2024-2-1", "2024-1-1"), (2, 2, None, None)
        ),
        consultations=records(CONSULTATIONS, *consultation_rows),
        claims=[
            claim("a", 10, "1/1/2024", "1,5", fecha_pago="45491"),
            claim("", 10, None, None),
        ],
    )
    expected = [
        *(("certificates", "1", "kept", 1), ("certificates", "2", "conflict", 2)),
        *(
            ("coverage_terms", "1", "date_order", 1),
            ("coverage_terms", "2", "orphan", 1),
        ),
        *(("consultations", "1", "kept", 1), ("consultations", "1", "copy", 2)),
        *(
            ("consultations", "1", "superseded", 1),
            ("consultations", "2", "unreadable", 1),
        ),
        *(("claims", "a", "kept", 1), ("claims", None, "no_key", 1)),
    ]
    assert_rows_equal(silver.publish_silver(spark, data_dir, str(tmp_path)), expected)

    (tmp_path / "data" / "claims.parquet").write_text("deliberately no Parquet")
    with pytest.raises(Exception, match="(?i)parquet"):
        silver.publish_silver(spark, data_dir, str(tmp_path))

    def read_silver(table_name: str):
        return spark.read.parquet(f"{tmp_path}/silver/{table_name}")

    assert_rows_equal(
        read_silver("claims").select("pagos", "fecha_pago"), [(Decimal("1.5"), None)]
    )
    assert_rows_equal(
        read_silver("consultations").select("fecha_consulta"), [(date(2024, 1, 2),)]
    )
    assert_rows_equal(read_silver("consultation_diagnoses"), [(1, 7)])
    expected_quarantined = [
        (payload,) for payload in (closure(7), closure(7), closure(8), "{")
    ]
    assert_rows_equal(
        read_silver("quarantine/consultations").select("closure"), expected_quarantined
    )
