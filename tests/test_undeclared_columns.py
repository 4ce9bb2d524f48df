"""Tests that columns outside the declared schema are passed through to the output."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.operators.cleaning import UnreadableInput
from claimloom.plans import open_schema, preprocessing
from claimloom.sources.closures import FIELD_PATHS
from claimloom.sources.exports import CLAIMS, DELIVERY_LINES
from tests.awkward_rows import records
from tests.support import assert_rows_equal, to_tuples, write_exports


def test_flatten_preserves_undeclared_columns(spark, tmp_path):
    header = (
        "Dr. name;id;certificate_number;fecha_consulta;specialty;closure;form;reason"
    )
    (tmp_path / "consultations.csv").write_text(f"{header}\nx;1;2;;;{{}};y;z\n")
    flat_df = preprocessing.flatten_consultations(
        spark, str(tmp_path), str(tmp_path / "lake")
    )
    assert flat_df.columns[5:] == ["Dr. name", "form", "reason", *FIELD_PATHS]
    assert to_tuples(flat_df)[0][5:8] == ("x", "y", "z")


def test_delivery_schema_is_inferred_from_headers(spark, tmp_path):
    lines = [
        ("a.csv", 1, "claims", 'Status,"a.""b""",,status,Ñ,ñ,_line_no'),
        ("a.csv", 2, "claims", "first,1,lost,second,big,,7"),
        ("b.csv", 1, "claims", "new"),
        ("b.csv", 2, "claims", " x "),
        ("b.csv", 3, "claims", "one,too many"),
        ("c.csv", 1, "consultations", "closure;patiend_goal;doctor"),
        ("c.csv", 2, "consultations", '"{""patientGoal"": 70.0}";replaced;d'),
    ]
    lake_root = tmp_path / "lake"

    def load_deliveries(subdir: str, rows: list[tuple]):
        data_dir = write_exports(
            tmp_path / subdir, delivery_lines=records(DELIVERY_LINES, *rows)
        )
        return open_schema.load_open_schema(
            spark, data_dir, str(lake_root), strict=True
        )

    populated_column_stats = [
        (name, 2, 1, 1) for name in ("status", 'a."b"', "Ñ", "_line_no", "new")
    ]
    report_df = (
        load_deliveries("sound", lines)
        .filter("table_name = 'claims'")
        .drop("table_name")
    )
    assert_rows_equal(report_df, [*populated_column_stats, ("ñ", 2, 2, 0)])
    quarantine_df = spark.read.parquet(f"{lake_root}/quarantine/claims_lines")
    assert_rows_equal(quarantine_df, [("b.csv", 3, "field_count", "one,too many")])
    metrics = json.loads(
        next(lake_root.glob("reports/delivered.claims/*.json")).read_text()
    )
    assert (metrics["rows"], metrics["columns"], metrics["preview"][0]["status"]) == (
        2,
        6,
        "first",
    )

    with pytest.raises(UnreadableInput, match="malformed"):
        load_deliveries("faulty", [*lines, ("c.csv", 3, "consultations", "{;;")])
    flat_df = spark.table("delivered.flat_consultations")
    assert_rows_equal(flat_df.select("patiend_goal", "doctor"), [("70.0", "d")])
