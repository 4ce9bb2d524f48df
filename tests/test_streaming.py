"""Tests that streaming results are independent of file order, batch boundaries and restarts."""

import random
import shutil
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from claimloom.operators.ranges import build_range_filter
from claimloom.sources.csv_files import write_csv
from claimloom.sources.exports import CLAIMS, CONSULTATIONS
from claimloom.sources.lake_table import LakeTable
from claimloom.streaming import claims, consultations
from claimloom.streaming.arrivals import Arrivals
from tests.awkward_rows import closure, records
from tests.support import assert_rows_equal, stop_at_commit, write_rows

JAN_1 = datetime(2024, 1, 1)
JAN_8 = datetime(2024, 1, 8, 23)
MAY_1 = datetime(2024, 5, 1, microsecond=1)
NOTE = {"consultationObservation": "a;\nb"}

# Visit 1 is updated months later, 2 loses its diagnoses and 3 its date. The truncated JSON is deliberate.
VERSIONS = records(
    CONSULTATIONS,
    *[(1, 1, "2024-01-01", "Piel", closure(10, 10, None), JAN_1)] * 3,
    *[(1, 1, "2024-1-2", "", closure(20, "20", dayNote=NOTE), MAY_1)] * 2,
    (2, 99, "2024-01-01", "Piel", closure(10, pauseConsultations=True), JAN_1),
    (2, 2, "2024-01-01", "Piel", "{", JAN_8),
    (3, 2, "2024-01-01", "Ojos", closure(), JAN_1),
    (3, None, "nunca", "Ojos", closure(30), JAN_8),
)
CLAIM_RECORDS = [
    *[
        {
            "cve_mes": 202401,
            "pagos": "1,5",
            "fecha_ocurrido": "2/1/2024",
            "diagnosis": "TOS",
        }
    ]
    * 3,
    {
        "cve_mes": 202401,
        "pagos": "-7",
        "fecha_pago": "3/1/2024",
        "diagnosis": "FIEBRE ROJAS",
    },
    {"cve_mes": 202413, "pagos": "x", "fecha_pago": "45491", "diagnosis": "zzz"},
    {"diagnosis": ""},
]

CASES = {
    "ingest": (
        consultations.ingest,
        [
            (1, JAN_1, True, None, None, 3),
            (1, MAY_1, True, "a;\nb", None, 2),
            (2, JAN_1, True, None, "true", 1),
            (2, JAN_8, False, None, None, 0),
            (3, JAN_1, True, None, None, 0),
            (3, JAN_8, True, None, None, 1),
        ],
    ),
    "diagnoses": (consultations.current_diagnoses, [(1, 20, MAY_1), (3, 30, JAN_8)]),
    "visits": (
        consultations.daily_visits,
        [(date(2024, 1, 1), "Piel", 1, 0), (date(2024, 1, 2), None, 1, 1)],
    ),
    "quality": (
        consultations.quality_monitor,
        [
            (JAN_1.date(), 5, 0, 0, 1, 1, True),
            (JAN_8.date(), 2, 1, 1, 1, 2, True),
            (MAY_1.date(), 2, 0, 0, 0, 0, False),
        ],
    ),
    "profile": (
        claims.monthly_profile,
        [
            (
                202401,
                4,
                3,
                0,
                Decimal("-2.5"),
                -7,
                Decimal("1.5"),
                *[date(2024, 1, 2)] * 2,
            ),
            (202413, 1, 1, 1, 0, None, None, None, None),
            (None, 1, 1, 1, 0, None, None, None, None),
        ],
    ),
    "mapping": (
        claims.diagnosis_mapping,
        [
            ("TOS", 70, 100, True),
            ("FIEBRE ROJAS", 10, 96, False),
            ("zzz", None, 0, False),
        ],
    ),
}


def prepare(case_name: str, data_dir: str, tmp_path):
    """Return a test case's job (with its paths bound), export, input rows and expected rows."""
    job, expected = CASES[case_name]
    reads_claims = case_name in ("profile", "mapping")
    export, rows = (
        (CLAIMS, CLAIM_RECORDS) if reads_claims else (CONSULTATIONS, VERSIONS)
    )
    job_kwargs = {"data_dir": data_dir} if case_name in ("quality", "mapping") else {}
    return (
        partial(job, lake_root=str(tmp_path / "lake"), **job_kwargs),
        export,
        rows,
        expected,
    )


@pytest.mark.parametrize(
    ("name", "commits"), [*((name, 1) for name in CASES), ("ingest", 5), ("visits", 3)]
)
def test_out_of_order_batches_with_restart_and_late_files(
    spark, awkward_data, tmp_path, name, commits
):
    job, export, rows, expected = prepare(name, awkward_data, tmp_path)
    shuffled_rows = random.Random(commits).sample(rows, len(rows))
    landing_dir = tmp_path / "landing"
    source = Arrivals(str(landing_dir), files_per_batch=1)
    for file_index in range(2):
        write_rows(
            landing_dir / f"{file_index}.parquet", export, shuffled_rows[file_index::3]
        )

    with stop_at_commit(commits), pytest.raises(StreamingQueryException):
        job(spark, source)
    job(spark, source)
    write_rows(landing_dir / "late.parquet", export, shuffled_rows[2::3])
    write_rows(landing_dir / "empty.parquet", export, [])
    assert_rows_equal(job(spark, source), expected)
    assert_rows_equal(job(spark, source), expected)


@pytest.mark.parametrize("name", CASES)
def test_empty_source_then_single_csv_batch(
    spark, no_broadcast, awkward_data, tmp_path, name
):
    job, export, rows, expected = prepare(name, awkward_data, tmp_path)
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    source = Arrivals(str(landing_dir), "csv")
    assert_rows_equal(job(spark, source), [])

    write_rows(tmp_path / "all.parquet", export, rows)
    df = export.scan_path(spark, str(tmp_path / "all.parquet"))
    write_csv(df, str(landing_dir / "first"), export.delimiter)
    assert_rows_equal(job(spark, source), expected)


@pytest.mark.parametrize(
    ("kept", "fault"), [("tables", "cannot continue"), ("progress", "lacks")]
)
def test_stream_fails_when_checkpoint_or_table_is_missing(spark, tmp_path, kept, fault):
    source = Arrivals(str(tmp_path / "landing"))
    write_rows(tmp_path / "landing" / "1.parquet", CONSULTATIONS, VERSIONS[:1])
    consultations.current_diagnoses(spark, source, str(tmp_path / "lake"))
    shutil.copytree(tmp_path / "lake" / kept, tmp_path / "restored" / kept)
    write_rows(tmp_path / "landing" / "2.parquet", CONSULTATIONS, VERSIONS[-1:])
    with pytest.raises(StreamingQueryException, match=fault):
        consultations.current_diagnoses(spark, source, str(tmp_path / "restored"))


def test_range_filter_prunes_clustered_table_despite_outlier_key(spark, tmp_path):
    table = LakeTable(spark, str(tmp_path), clustered_by="id")
    table.replace(spark.range(1_000_000).repartition(4))
    keys_df = spark.range(990_000, 1_000_000).union(spark.range(7, 8))
    filtered_df = table.read().filter(build_range_filter(keys_df, "id"))
    assert len(filtered_df.collect()) == 10_001
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 100_000


def test_range_filter_covers_sparse_and_extreme_keys(spark):
    keys_df = spark.range(-150, 150).selectExpr("id * id * id * 2700000000000 AS id")
    assert keys_df.filter(build_range_filter(keys_df, "id")).count() == 300
