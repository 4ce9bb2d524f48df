"""Helpers for building small exports and for comparing results with DuckDB."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from pyspark.sql import DataFrame

from claimloom.sources import exports
from claimloom.sources.exports import Export
from claimloom.sources.files import Folder

ALL_EXPORTS = list(exports.EXPORTS.values())
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Each example is a whole table and a Spark job, so shrinking a failing one would take minutes.
few_examples = settings(
    max_examples=10, phases=[Phase.generate], deadline=None, derandomize=True
)


def get_sample_data_dir(size: str) -> str:
    """Return the directory containing the sample exports of the given size."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / size)


def write_rows(path: Path, export: Export, records: list[dict]) -> None:
    """Write `records` to Parquet using the export's schema. Omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in export.types.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_exports(data_dir: Path, **records: list[dict]) -> str:
    """Write every export to `data_dir` and return its path. Exports not in `records` are empty."""
    for export in ALL_EXPORTS:
        write_rows(
            data_dir / f"{export.name}.parquet", export, records.get(export.name, [])
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for export in ALL_EXPORTS:
            connection.read_parquet(f"{data_dir}/{export.name}.parquet").create_view(
                export.name
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: list[tuple]) -> None:
    """Assert that rows and duplicate counts match, ignoring order and with a float tolerance."""
    actual_counts = Counter(map(_to_hashable, to_tuples(actual)))
    expected_counts = Counter(map(_to_hashable, expected))
    extra = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(extra) == len(missing), f"unexpected {extra[:5]}, missing {missing[:5]}"
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, to_tuples(expected))


class SimulatedFailure(Exception):
    """Raised to simulate a node failure."""


@contextmanager
def stop_at_commit(commits: int) -> Iterator[None]:
    """Allow `commits` table commits; later writes fail after their data files are written."""
    create_text = Folder.create_text
    attempts = itertools.count()

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if '"folders"' in text and next(attempts) >= commits:
            raise SimulatedFailure
        create_text(folder, name, text)

    with mock.patch.object(Folder, "create_text", create_text_or_fail):
        yield


def _to_hashable(row: tuple) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
