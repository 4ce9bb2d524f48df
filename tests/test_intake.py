"""Tests for file ingestion and upserts into current bookings. The malformed lines are synthetic."""

from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from claimloom.operators.literals import literal_table
from claimloom.plans import intake
from claimloom.session import setting
from claimloom.sources.deliveries import FeedSpec, parse_lines, read_lines
from claimloom.sources.exports import CLAIMS
from claimloom.sources.lake import Lake
from tests.support import (
    SimulatedFailure,
    assert_rows_equal,
    stop_at_commit,
    write_rows,
)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    long_json = '{"note": "' + 'a;\\"' * 20_000 + '"}'
    quoted_json = '"' + long_json.replace('"', '""') + '"'
    files = {
        "a b+%20.csv": f'\ufeffID;closure;id\r\n1;{quoted_json};9\r\n\r\n2;x\r\n3;a"b;9\r\n',
        "b.csv": 'specialty;lote;Id\n" Piel ";7;x\n"";7;4',
        "c.csv": '"id\n5\n',
        "lost.csv": "6;Piel\n7;Ojos\n",
    }
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    for name, text in files.items():
        (landing_dir / name).write_bytes(text.encode())

    df = intake.load_deliveries(
        spark, str(landing_dir), intake.CONSULTATION_FEED, str(tmp_path)
    )
    accepted = [
        ("a b+%20.csv", 2, 1, None, None, None, long_json),
        ("b.csv", 2, None, None, None, " Piel ", None),
        ("b.csv", 3, 4, None, None, None, None),
    ]
    assert_rows_equal(df, accepted)
    rejected = [
        ("a b+%20.csv", 4, "field_count", "2;x\r"),
        ("a b+%20.csv", 5, "malformed", '3;a"b;9\r'),
        ("c.csv", 2, "no_header", "5"),
        ("c.csv", 1, "no_header", '"id'),
        ("lost.csv", 1, "no_header", "6;Piel"),
        ("lost.csv", 2, "no_header", "7;Ojos"),
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine/consultations_lines"), rejected
    )


def test_accepts_exactly_the_well_formed_csv_lines(spark):
    def generate_strings(max_length: int) -> list[str]:
        return [
            "".join(chars)
            for n in range(max_length + 1)
            for chars in product('a,"', repeat=n)
        ]

    field_values = {
        '"' + text.replace('"', '""') + '"': text for text in generate_strings(5)
    }
    field_values |= {"a" * length: "a" * length for length in range(8)}
    valid_lines = {
        f"{a},{b}": (field_values[a] or None, field_values[b] or None)
        for a in field_values
        for b in field_values
    }
    rows = [
        ("f", line_no, text)
        for line_no, text in enumerate(["x,y", *generate_strings(8)], 1)
    ]
    lines_df = literal_table(
        spark, rows, "file_name string, line_no bigint, line_text string"
    )
    parsed_df = parse_lines(
        lines_df, FeedSpec("test", ",", {"x": "string", "y": "string"})
    )
    expected = [
        (line, *fields) for line, fields in valid_lines.items() if len(line) <= 8
    ]
    assert_rows_equal(
        parsed_df.filter("status = 'accepted'").select("line_text", "x", "y"), expected
    )


@pytest.mark.parametrize(
    "parts",
    [
        ["big.csv"],
        [f"file_name=big.csv/first_line={part}" for part in ("1/a", "1/b", "1001/a")],
    ],
)
def test_lines_are_numbered_across_splits_and_part_files(spark, tmp_path, parts):
    line_numbers = iter(range(1, 500 * len(parts) + 1))
    for part in parts:
        (tmp_path / part).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / part).write_text(
            "".join(f"{next(line_numbers)}\n" for _ in range(500))
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", "300"):
        lines_df = read_lines(spark, str(tmp_path))
    assert_rows_equal(
        lines_df, [("big.csv", n, str(n)) for n in range(1, 500 * len(parts) + 1)]
    )


def test_upsert_handles_late_duplicate_and_interrupted_deliveries(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    lake_root = str(tmp_path / "lake")
    newer = {"siniestro": "abc", "cve_mes": 202402, "pagos": "1", "fecha_pago": "45491"}
    older = {"siniestro": "abc", "cve_mes": 202401, "pagos": "9", "numcertificado": 9}
    write_rows(
        landing_dir / "1.parquet",
        CLAIMS,
        [newer, {"siniestro": "ABC"}, {"siniestro": ""}, {}],
    )
    initial_rows = [("abc", 202402, None, Decimal(1), None, None), ("ABC", *[None] * 5)]
    assert_rows_equal(
        intake.merge_claim_deliveries(spark, str(landing_dir), lake_root), initial_rows
    )
    assert (
        spark.read.parquet(f"{lake_root}/quarantine/keyless_claims/1.parquet").count()
        == 2
    )

    update = {"siniestro": "ABC", "fecha_pago": "2/1/2024"}
    write_rows(landing_dir / "0 late.parquet", CLAIMS, [older, newer, update])
    with stop_at_commit(0), pytest.raises(SimulatedFailure):
        intake.merge_claim_deliveries(spark, str(landing_dir), lake_root)
    table = Lake(spark, lake_root).table(intake.CURRENT_BOOKINGS)
    assert_rows_equal(table.read(), initial_rows)

    final_rows = [initial_rows[0], ("ABC", None, date(2024, 1, 2), None, None, None)]
    for _ in range(2):
        assert_rows_equal(
            intake.merge_claim_deliveries(spark, str(landing_dir), lake_root),
            final_rows,
        )
    assert [label.rsplit(" ", 1)[0] for label in table.applied()] == [
        "1.parquet",
        "0 late.parquet",
    ]


def test_merges_late_arriving_part_file_of_processed_delivery(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    lake_root = str(tmp_path / "lake")
    (landing_dir / "still empty.parquet").mkdir(parents=True)
    for keys in (["a"], ["a", "b"]):
        write_rows(
            landing_dir / "1.parquet" / f"{keys[-1]}.parquet",
            CLAIMS,
            [{"siniestro": keys[-1]}],
        )
        merged_df = intake.merge_claim_deliveries(spark, str(landing_dir), lake_root)
        assert_rows_equal(merged_df.select("siniestro"), [(key,) for key in keys])
