"""Small-file utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

VISIBLE_FILES_GLOB = "[^._]*"
SUPERSEDED = "_superseded"


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Never deletes or overwrites."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        self._new_path = hadoop_fs.Path
        self._new_filter = hadoop_fs.GlobFilter
        self._path = self._new_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def names(self, pattern: str = VISIBLE_FILES_GLOB) -> list[str]:
        """List the sorted entry names matching a glob `pattern`; empty for a missing directory."""
        if not len(entries := self._entries(pattern)):
            return []
        # Join the paths into one string in the JVM to avoid two Py4J calls per entry.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rsplit("/", 1)[1] for path in joined_paths.split("\0"))

    def count(self, pattern: str = VISIBLE_FILES_GLOB) -> int:
        """Count the matching entries without fetching them from the JVM."""
        return len(self._entries(pattern))

    def size_of(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def fingerprint(self, name: str) -> str | None:
        """Hash the names, sizes and mtimes of an entry's visible files; None if there are none."""
        files = sorted(self._visible_files(self._child(name)))
        return hashlib.sha256(repr(files).encode()).hexdigest()[:16] if files else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_columns(self) -> list[str]:
        """Return the column names of this Parquet file, or of the directory's first visible entry.

        The list is empty if that is not a Parquet file. Reading a single footer directly avoids
        the job that Spark launches for schema inference.
        """
        entries = self._entries(VISIBLE_FILES_GLOB)
        if (
            not len(entries)
            or entries[0].isDirectory()
            or (file_size := entries[0].getLen()) < 12
        ):
            return []
        with closing(self._system.open(entries[0].getPath())) as stream:
            stream.seek(file_size - 8)
            footer_length, magic = struct.unpack("<I4s", stream.readAllBytes())
            if magic != b"PAR1":
                return []
            stream.seek(max(file_size - 8 - footer_length, 0))
            return pq.read_schema(pa.BufferReader(magic + stream.readAllBytes())).names

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        if self.has(name):
            raise FileExistsError(self._child(name).toString())
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, creating parent directories as needed. Fails if the target exists."""
        target = self._child(new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(self._child(name), target):
            raise OSError(f"Could not create {target.toString()}")

    def _visible_files(self, path) -> Iterator[tuple[str, int, int]]:
        for entry in self._system.listStatus(
            path, self._new_filter(VISIBLE_FILES_GLOB)
        ):
            if entry.isDirectory():
                yield from self._visible_files(entry.getPath())
            else:
                yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime()

    def _entries(self, pattern: str):
        if not self._system.exists(self._path):
            return []
        return self._system.listStatus(self._path, self._new_filter(pattern))

    def _child(self, name: str):
        return self._new_path(self._path, name)


class OwnedFolder(Folder):
    """A directory that the current run creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._path):
            raise FileExistsError(path)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path that replaces `path` when the block exits successfully.

    On failure, `path` is left unchanged. On success, its previous contents are backed up in the
    sibling `SUPERSEDED` directory, from which they can be restored.
    """
    parent_path, name = Folder(spark, path).absolute().rsplit("/", 1)
    parent_dir = Folder(spark, f"{parent_path}/")
    staging_name = f"_draft-{uuid.uuid4().hex}"
    backup_name = f"{SUPERSEDED}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{name}"
    staging_dir = OwnedFolder(spark, f"{parent_path}/{staging_name}")
    try:
        yield f"{parent_path}/{staging_name}/new"
        if parent_dir.has(name):
            parent_dir.rename(name, backup_name)
        try:
            parent_dir.rename(f"{staging_name}/new", name)
        except BaseException:
            if parent_dir.has(backup_name):
                parent_dir.rename(backup_name, name)
            raise
    finally:
        staging_dir.remove()
