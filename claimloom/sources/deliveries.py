"""Parse delivered CSV files that may have schema drift and malformed lines.

Spark's CSV reader maps columns by position across all files and silently repairs stray quotes.
This module instead reads files as numbered lines, validates each line against the CSV grammar,
and resolves columns from each file's own header. Large files are split across tasks like any
text file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    url_decode,
    when,
)

from claimloom.functions.formats import is_full_match, whole_number
from claimloom.functions.text import ascii_lower, empty_to_null
from claimloom.operators.balancing import skew_join
from claimloom.operators.cleaning import UnreadableInput
from claimloom.session import store
from claimloom.sources.files import Folder

BYTE_ORDER_MARK = "\ufeff"
MAX_COLUMNS = 10_000
HEADER = "header"
BLANK = "blank"
ACCEPTED = "accepted"
REJECTION_STATUSES = NO_HEADER, MALFORMED, FIELD_COUNT = (
    "no_header",
    "malformed",
    "field_count",
)


@dataclass(frozen=True)
class FeedSpec:
    """A feed's delimiter and the string or integer columns to extract from its files."""

    name: str
    delimiter: str
    types: Mapping[str, str]


def read_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read every delivery in `input_dir` as ``file_name``, ``line_no`` and ``line_text`` rows.

    A delivery is either a single file or part files under ``file_name=<name>/first_line=<number>``,
    where a missing part leaves a gap in the line numbers. Lines are numbered within each input
    split, then offset by the cumulative line count of the preceding splits.
    """
    if Folder(spark, input_dir).count("file_name=*"):
        schema = "value string, file_name string, first_line bigint"
        text_df = spark.read.schema(schema).text(input_dir, lineSep="\n")
    else:
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        unpartitioned_df = spark.read.text(input_dir, lineSep="\n")
        text_df = unpartitioned_df.withColumns(
            {"file_name": file_name, "first_line": lit(1)}
        )
    # Materialize the lines, because a second scan could produce different input splits.
    lines_df = store(
        text_df.select(
            "file_name",
            "first_line",
            col("_metadata.file_name").alias("piece"),
            col("_metadata.file_block_start").alias("start"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    ).frame
    split_keys = ["file_name", "first_line", "piece", "start"]
    cumulative_window = Window.partitionBy("file_name", "first_line").orderBy(
        "piece", "start"
    )
    last_line = col("first_line") - 1 + F.sum("size").over(cumulative_window)
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(*split_keys, (last_line - col("last_serial")).alias("offset"))
    )
    return skew_join(lines_df, offsets_df, split_keys, "left", null_safe=True).select(
        "file_name", (col("serial") + col("offset")).alias("line_no"), "line_text"
    )


def get_header_names(lines_df: DataFrame, delimiter: str) -> list[str]:
    """Return the distinct column names in all well-formed headers, ordered by earliest position."""
    positions_df = _parse_header_fields(lines_df, delimiter).select(
        posexplode("names").alias("place", "name")
    )
    names_df = (
        positions_df.filter("name != ''")
        .groupBy("name")
        .agg(F.min("place").alias("place"))
    )
    rows = names_df.orderBy("place", "name").limit(MAX_COLUMNS + 1).collect()
    if len(rows) > MAX_COLUMNS:
        raise UnreadableInput(
            f"The headers name over {MAX_COLUMNS} columns, too many for a table."
        )
    return [row["name"] for row in rows]


def parse_lines(
    lines_df: DataFrame,
    feed: FeedSpec,
    min_columns: int = 0,
    aliases: Sequence[str] = (),
) -> DataFrame:
    """Add a ``status`` and the feed's columns, optionally renamed to `aliases`, to each line.

    `lines_df` must be deduplicated. The status is header, blank, accepted or one of
    `REJECTION_STATUSES`; only accepted lines have meaningful values. A header is a well-formed
    first line containing at least `min_columns` of the feed's columns. Name matching ignores ASCII
    case and uses the first occurrence of a duplicate name. ``missing_columns`` counts the feed
    columns absent from the header, and is null for files without a header.
    """
    headers_df = _get_header_positions(lines_df, feed).filter(
        col("missing_columns") <= len(feed.types) - min_columns
    )
    trimmed_df = lines_df.withColumn("content", _strip_carriage_return())
    joined_df = skew_join(trimmed_df, headers_df, ["file_name"], "left", null_safe=True)
    fields_df = joined_df.withColumn(
        "fields", _split_fields(col("content"), feed.delimiter)
    )
    status = (
        when((col("line_no") <= 1) & isnotnull("width"), HEADER)
        .when(col("content") == "", BLANK)
        .when(isnull("width"), NO_HEADER)
        .when(isnull("fields"), MALFORMED)
        .when(array_size("fields") != col("width"), FIELD_COUNT)
        .otherwise(ACCEPTED)
    )
    value_columns = []
    for index, (name, dtype) in enumerate(
        zip(aliases or feed.types, feed.types.values())
    ):
        raw_value = get("fields", f"place_{index}")
        value = (
            _unescape_quotes(empty_to_null(raw_value))
            if dtype == "string"
            else whole_number(raw_value, dtype)
        )
        value_columns.append(value.alias(name))
    return fields_df.select(
        *lines_df.columns, status.alias("status"), "missing_columns", *value_columns
    )


def _strip_carriage_return() -> Column:
    """Return ``line_text`` without its trailing carriage return."""
    text = coalesce("line_text", lit(""))
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def _parse_header_fields(lines_df: DataFrame, delimiter: str) -> DataFrame:
    """Return the ASCII-lowercased header ``names`` of each file with a well-formed first line."""
    header = ascii_lower(
        regexp_replace(_strip_carriage_return(), rf"\A{BYTE_ORDER_MARK}", "")
    )
    names = transform(_split_fields(header, delimiter), _unescape_quotes).alias("names")
    return (
        lines_df.filter(col("line_no") == 1)
        .select("file_name", names)
        .dropna(subset="names")
    )


def _get_header_positions(lines_df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return each well-formed header's field count and feed column indexes (-1 if missing)."""
    names = col("names")
    expected_names = lit(list(feed.types)).cast("array<string>")
    return _parse_header_fields(lines_df, feed.delimiter).select(
        "file_name",
        array_size(names).alias("width"),
        array_size(array_except(expected_names, names)).alias("missing_columns"),
        *(
            (array_position(names, name) - 1).cast("int").alias(f"place_{index}")
            for index, name in enumerate(feed.types)
        ),
    )


def _split_fields(line: Column, delimiter: str) -> Column:
    """Split a line into fields and strip enclosing quotes; null if any field is malformed."""
    sep = re.escape(delimiter)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
    quoted = '(?:[^"]++|"")*+'
    unquoted = f'[^"{sep}]*+'
    terminated_line = concat(line, lit(delimiter))
    fields = regexp_extract_all(
        terminated_line, lit(f'"?((?<="){quoted}|{unquoted})"?{sep}')
    )
    return when(
        is_full_match(terminated_line, f'(?:(?:"{quoted}"|{unquoted}){sep})++'), fields
    )
