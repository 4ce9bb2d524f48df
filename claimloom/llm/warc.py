"""Read and parse web archive (WARC, ISO 28500) records."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    instr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    try_to_timestamp,
    when,
)

from claimloom.llm.urls import canonical_url

BLANK_LINE = "\r\n\r\n"
CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,10})\s", re.IGNORECASE
)
GZIP_MAGIC = b"\x1f\x8b"
BATCH_BYTES = 8 * 1024 * 1024
RECORD_SCHEMA = pa.schema(
    {"file": pa.string(), "record": pa.binary(), "error": pa.string()}
)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row of `file`, `record` and `error` per record.

    Records are split by Content-Length, so a payload may itself contain WARC content. A task loads
    one file (at most 2 GB) and decompresses it incrementally. A truncated or corrupt file yields a
    final row with a null `record` and the `error` message.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_split_files, "file string, record binary, error string")


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the `record` column into fields. Missing or malformed fields are null.

    Returns `record_id`, `type`, `profile`, `truncated`, `target_uri`, the canonical `url` and
    `date`, plus the HTTP message's `status`, `headers` (an array of name/value structs), cache
    validators `etag` and `last_modified`, and raw `payload`.
    """
    record = col("record").cast("binary")
    parts = records.select(
        record.alias("record"), _before(record, BLANK_LINE).alias("warc")
    )
    content_length = _extract_header("warc", "Content-Length").try_cast("int")
    block = substr(
        col("record"),
        octet_length("warc") + len(BLANK_LINE) + 1,
        coalesce(content_length, length("record")),
    )
    parts = parts.select("warc", block.alias("block"))
    # Some servers use LF line endings instead of CRLF.
    parts = parts.withColumn("http", _before(_before(col("block"), BLANK_LINE), "\n\n"))
    header_end = octet_length("http") + 1
    separator_length = when(
        substr(col("block"), header_end, lit(1)) == lit(b"\n"), 2
    ).otherwise(4)

    target_uri = btrim(_extract_header("warc", "WARC-Target-URI"), lit("<>"))
    parts = parts.withColumn("target_uri", target_uri)
    return parts.select(
        _extract_header("warc", "WARC-Record-ID").alias("record_id"),
        lower(_extract_header("warc", "WARC-Type")).alias("type"),
        _extract_header("warc", "WARC-Profile").alias("profile"),
        _extract_header("warc", "WARC-Truncated").isNotNull().alias("truncated"),
        "target_uri",
        canonical_url(col("target_uri")).alias("url"),
        try_to_timestamp(_extract_header("warc", "WARC-Date")).alias("date"),
        regexp_extract("http", r"^HTTP/[0-9.]+ +([0-9]{3})", 1)
        .try_cast("int")
        .alias("status"),
        _parse_headers(col("http")).alias("headers"),
        coalesce(
            _extract_header("http", "ETag"), _extract_header("warc", "WARC-Etag")
        ).alias("etag"),
        _extract_header("http", "Last-Modified").alias("last_modified"),
        substr(col("block"), header_end + separator_length).alias("payload"),
    )


def _before(data: Column, delimiter: str) -> Column:
    """Return the bytes before the first `delimiter` as a string. Safe for arbitrary binary data."""
    return substring_index(data.cast("string"), delimiter, 1)


def _extract_header(header_column: str, name: str) -> Column:
    return nullif(
        regexp_extract(header_column, rf"\n(?i:{name}):[ \t]*([^\r\n]*[^\s])", 1),
        lit(""),
    )


def _parse_headers(raw_headers: Column) -> Column:
    lines = split(regexp_replace(raw_headers, r"\r?\n[ \t]+", " "), r"\r?\n")
    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        lambda line: struct(
            trim(substring_index(line, ":", 1)).alias("name"),
            btrim(substr(line, instr(line, ":") + 1), lit(" \t")).alias("value"),
        ),
    )


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            rows, buffered_bytes = [], 0
            try:
                for record in _iter_records(_open_archive(content.as_buffer())):
                    rows.append({"file": path, "record": record})
                    if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (EOFError, OSError, ValueError, zlib.error) as error:
                rows.append({"file": path, "error": str(error)})
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_archive(content: pa.Buffer) -> BinaryIO:
    stream = io.BufferedReader(pa.BufferReader(content))
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(GZIP_MAGIC)
        else stream
    )


def _iter_records(stream: BinaryIO) -> Iterator[bytes]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("A record does not begin with a version line.")
        header_lines = [line]
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        if not (length_match := CONTENT_LENGTH_PATTERN.search(header)):
            raise ValueError("A record does not state its length.")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise EOFError("The file ends inside a record.")
        yield header + block
