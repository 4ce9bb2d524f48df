"""A Parquet table with atomic, idempotent commits.

Each commit writes a new folder of Parquet files, then adds a small log record listing the folders
that now make up the table. Readers use the latest record, so a failed write leaves the previous
snapshot intact. Each record carries the label of its delivery or micro-batch, and a label is
applied only once. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimloom.sources.files import Folder

REWRITE_THRESHOLD_BYTES = 256 * 1024**2
MAX_SMALL_FOLDERS = 32
COMMIT_NUMBER_WIDTH = 10


class LakeTable:
    """A Parquet table and its commit log, stored under `path`.

    `combine` reduces any mix of existing and new rows to one row per key, and must be associative
    and commutative, like a sum or a maximum. Folders of at most `rewrite_bytes` are considered
    small and therefore cheap to rewrite. Files are sorted by `clustered_by`, so that filters on
    that column can skip irrelevant Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        rewrite_bytes: int = REWRITE_THRESHOLD_BYTES,
        clustered_by: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._combine = combine
        self._rewrite_bytes = rewrite_bytes
        self._clustered_by = clustered_by
        self._data = Folder(spark, f"{path}/data")
        self._log = Folder(spark, f"{path}/log")

    def applied(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return _parse_commit_labels(self._log.names())

    def exists(self) -> bool:
        return self._log.count() > 0

    def claim(self, writer_id: str) -> None:
        """Reserve the table for one writer, since labels are only unique per writer."""
        folder = Folder(self._spark, self.path)
        if not folder.has("writer"):
            folder.create_text("writer", writer_id)
        if (owner := folder.read_text("writer")) != writer_id:
            raise ValueError(
                f"{self.path} was filled by {owner}, so {writer_id} cannot continue it."
            )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return a snapshot as of the latest commit. Later commits do not affect the DataFrame.

        `key_filter` restricts the rows to a subset of keys before they are combined.
        """
        schema, folders = self._last_record(self._log.names())
        if schema is None:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        rows = self._scan(schema, folders)
        if key_filter:
            rows = key_filter(rows)
        return self._combine(rows) if self._combine and len(folders) > 1 else rows

    def locations(self) -> list[str]:
        """Return the paths of the data folders in the current snapshot."""
        return [
            self._location(name) for name in self._last_record(self._log.names())[1]
        ]

    def superseded(self) -> list[str]:
        """Return unreferenced folders, for a retention job to delete once no reader needs them."""
        active_folders = self._last_record(self._log.names())[1]
        return [
            self._location(name)
            for name in self._data.names()
            if name not in active_folders
        ]

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        self._commit(self._log.count(), "rebuild", rows, kept={})

    def append(self, label: str, rows: DataFrame) -> None:
        """Append `rows` unless `label` is already committed. Compact small folders as needed."""
        if label in _parse_commit_labels(commit_files := self._log.names()):
            return
        schema, folders = self._last_record(commit_files)
        small_folders = {
            name: size for name, size in folders.items() if size <= self._rewrite_bytes
        }
        if len(small_folders) >= MAX_SMALL_FOLDERS:
            rows = rows.unionByName(self._scan(schema, small_folders)).hint("rebalance")
            folders = {
                name: size
                for name, size in folders.items()
                if name not in small_folders
            }
        self._commit(len(commit_files), label, rows, kept=folders)

    def merge(self, label: str, rows: DataFrame) -> None:
        """Merge `rows` into the table using `combine`, unless `label` is already committed.

        A small table is rewritten in full. In a large table, a folder is compacted only once the
        newer commits have grown to its size, and `read` merges the few remaining folders. The
        amortized cost of a merge therefore scales with the delivery size, not the table size.
        """
        if label in _parse_commit_labels(commit_files := self._log.names()):
            return
        schema, to_compact = self._last_record(commit_files)
        retained = {}
        for name, size in list(to_compact.items()):
            newer_bytes = sum(to_compact.values()) - size
            if size <= self._rewrite_bytes + newer_bytes:
                break
            retained[name] = to_compact.pop(name)
        if to_compact:
            rows = rows.union(self._scan(schema, to_compact).select(*rows.columns))
        self._commit(len(commit_files), label, self._combine(rows), retained)

    def _commit(
        self, position: int, label: str, rows: DataFrame, kept: dict[str, int]
    ) -> None:
        commit_number = f"{position:0{COMMIT_NUMBER_WIDTH}}"
        folder_name = f"{commit_number}-{uuid.uuid4().hex}"
        clustered_df = rows.orderBy(self._clustered_by) if self._clustered_by else rows
        clustered_df.write.parquet(self._location(folder_name))
        record = {
            "schema": rows.schema.jsonValue(),
            "folders": {**kept, folder_name: self._data.size_of(folder_name)},
        }
        self._log.create_text(
            _format_commit_filename(commit_number, label), json.dumps(record)
        )

    def _last_record(
        self, commit_files: list[str]
    ) -> tuple[StructType | None, dict[str, int]]:
        """Return the latest commit's schema and folder sizes in bytes, oldest folder first."""
        if not commit_files:
            return None, {}
        if not commit_files[-1].startswith(
            f"{len(commit_files) - 1:0{COMMIT_NUMBER_WIDTH}}-"
        ):
            raise ValueError(
                f"The log of {self.path} has lost a record, or has one twice."
            )
        record = json.loads(self._log.read_text(commit_files[-1]))
        return StructType.fromJson(record["schema"]), record["folders"]

    def _scan(self, schema: StructType, folders: dict[str, int]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(*map(self._location, folders))

    def _location(self, name: str) -> str:
        return f"{self.path}/data/{name}"


def _format_commit_filename(number: str, label: str) -> str:
    return f"{number}-{quote(label, safe='')}.json"


def _parse_commit_labels(commit_files: list[str]) -> list[str]:
    return [
        unquote(name.removesuffix(".json").split("-", 1)[1]) for name in commit_files
    ]
