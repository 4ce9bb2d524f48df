"""Tests for CSV round trips and compatibility with other CSV readers and writers."""

import csv
import os
import tempfile
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.operators.cleaning import UnreadableInput
from claimloom.operators.literals import literal_table
from claimloom.session import setting
from claimloom.sources.csv_files import overwrite_csv, read_csv
from claimloom.sources.exports import CONSULTATIONS, MULTILINE_CONF_KEY, PATHOLOGIES
from tests.support import assert_rows_equal, few_examples, to_tuples

edge_case_text = st.text('ab,;"\\ \n\r\t#ñ😀\x00\x85\u2028\ufeff', max_size=6)
cells = st.none() | st.sampled_from(["NA", "null", '""']) | edge_case_text


@few_examples
@given(st.lists(st.tuples(cells, cells, cells), min_size=50, max_size=100))
def test_arbitrary_text_round_trips_with_spark_and_python_readers(spark, rows):
    expected = [tuple(cell or None for cell in row) for row in rows]
    with tempfile.TemporaryDirectory() as tmp_dir:
        df = literal_table(spark, rows, "a string, b string, c string")
        assert_rows_equal(overwrite_csv(df, f"{tmp_dir}/out"), expected)
        actual = []
        for part_file in sorted(Path(tmp_dir, "out").glob("*.csv")):
            with part_file.open(newline="", encoding="utf-8") as file:
                header, *records = csv.reader(file, strict=True)
            assert header == ["a", "b", "c"]
            actual += [tuple(cell or None for cell in record) for record in records]
    assert actual == expected


def test_overwrite_replaces_existing_output(spark, tmp_path):
    overwrite_csv(spark.range(5), str(tmp_path / "out"))
    assert_rows_equal(overwrite_csv(spark.range(1), str(tmp_path / "out")), [(0,)])


def test_failed_overwrite_keeps_existing_output_and_removes_staging_files(
    spark, tmp_path
):
    overwrite_csv(spark.range(2), str(tmp_path / "out"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        overwrite_csv(
            spark.range(9).selectExpr("1 / (id - 8) AS id"), str(tmp_path / "out")
        )
    assert_rows_equal(read_csv(spark, str(tmp_path / "out")), [("0",), ("1",)])
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_round_trip_preserves_microseconds_and_json(spark, awkward_data, tmp_path):
    df = CONSULTATIONS.raw(spark, awkward_data)
    assert_rows_equal(overwrite_csv(df, str(tmp_path / "out")), to_tuples(df))


def test_reads_spreadsheet_export_with_declared_schema(spark, tmp_path):
    text = '\ufeffID,Code,NAME\r\n1,37.100,"TOS, ""SECA"""\r\n2,NA, \r\n3,,""\r\n'
    (tmp_path / "pathologies.csv").write_bytes(text.encode())
    expected = [(1, "37.100", 'TOS, "SECA"'), (2, "NA", " "), (3, None, None)]
    assert_rows_equal(PATHOLOGIES.raw(spark, str(tmp_path)), expected)
    assert_rows_equal(
        PATHOLOGIES.raw(spark, str(tmp_path), "code"), [("37.100",), ("NA",), (None,)]
    )


def test_read_without_schema_keeps_strings_and_applies_null_markers(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a;b\n01;NA\n")
    df = read_csv(
        spark, f"{tmp_path}/t.csv", delimiter=";", multiline=False, null_words=["NA"]
    )
    assert_rows_equal(df, [("01", None)])


def test_resolves_columns_by_name_and_defaults_timestamp_to_file_mtime(spark, tmp_path):
    path = tmp_path / "consultations.csv"
    path.write_text('closure;Lote No.;ID\n"{""a"": 1}";x;7\n')
    os.utime(path, (86_400, 86_400))
    df = CONSULTATIONS.raw(spark, str(tmp_path), "id", "closure", "received_at")
    assert_rows_equal(df, [(7, '{"a": 1}', datetime(1970, 1, 2))])
    with pytest.raises(
        UnreadableInput, match="certificate_number, fecha_consulta, specialty"
    ):
        CONSULTATIONS.raw(spark, str(tmp_path))


def test_single_file_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    lines = "".join(f"{i},a,b\n" for i in range(5_000))
    (tmp_path / "pathologies.csv").write_text(f"id,code,name\n{lines}")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        assert PATHOLOGIES.scan(spark, str(tmp_path)).rdd.getNumPartitions() == 1
        with setting(spark, MULTILINE_CONF_KEY, "false"):
            df = PATHOLOGIES.scan(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 4
        assert_rows_equal(df, [(i, "a", "b") for i in range(5_000)])


@pytest.mark.parametrize("text", ["id,name,code\n1,a,b\n", "id,code,name\nx,a,b\n"])
def test_read_fails_on_part_file_with_swapped_columns_or_invalid_key(
    spark, tmp_path, text
):
    export_dir = tmp_path / "pathologies.csv"
    export_dir.mkdir()
    (export_dir / "part-0.csv").write_text("id,code,name\n1,a,b\n")
    (export_dir / "part-1.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        PATHOLOGIES.raw(spark, str(tmp_path)).collect()
