"""Parse and profile semi-structured JSON whose schema varies between rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    from_json,
    lit,
    regexp_replace,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from claimloom.functions.json_values import json_type, get_object_entries, get_text
from claimloom.operators.columns import explode_rows

# Path to the document within the variant produced by `parse_documents`.
ROOT_PATH = "$[0]"

# Detects possible numbers that a variant could round or reformat: anything but a short integer.
INEXACT_NUMBER_PATTERN = r"[:,\[]\s*+-?\d(?:\d*+[.eE]|\d{18})"
# In valid JSON, captures the text before the next number outside a string, and that number.
NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([-\d][-+.\deE]*+)'
# Prefix for numbers encoded as strings. These Unicode noncharacters are reserved for internal use.
NUMBER_SENTINEL = "\ufdd0\ufdd1"


def parse_documents(df: DataFrame, column: str, into: str) -> DataFrame:
    """Parse `column` into the variant `into`, with the document at `ROOT_PATH`; null if invalid JSON.

    A variant preserves each value's type, whereas a fixed schema nulls a whole array if one element
    does not match. For duplicate keys, the last value is kept. Spark only supports this through a
    session config, which this function enables.

    Spark's parser ignores trailing content after the first value. Parsing ``[text, hash]`` detects
    it, because the hash is the second element only if the text is exactly one value. The wrapper
    array is kept, since extracting the document would copy it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64(column)
    wrapped_json = concat(
        lit("["), df[column], lit(","), checksum.cast("string"), lit("]")
    )
    is_valid = try_variant_get(into, "$[1]", "bigint") == checksum
    parsed = df.withColumn(into, try_parse_json(wrapped_json))
    return parsed.withColumn(into, when(is_valid, parsed[into]))


def parse_with_exact_numbers(text: Column, document: Column) -> Column:
    """Re-parse `text`, the source of `document`, with numbers as strings to keep their formatting.

    Returns null and skips the second parse if all numbers in the text are short integers.
    """
    quoted_json = regexp_replace(text, NEXT_NUMBER_PATTERN, f'$1"{NUMBER_SENTINEL}$2"')
    exact_document = from_json(concat(lit("["), quoted_json, lit("]")), "variant")
    return when(
        document.isNotNull() & text.rlike(INEXACT_NUMBER_PATTERN), exact_document
    )


def get_exact_text(document: Column, exact_document: Column, path: str) -> Column:
    """Like `get_text`, but preserve number formatting using the `parse_with_exact_numbers` result."""
    exact_text = regexp_replace(
        get_text(exact_document, path), rf'"?{NUMBER_SENTINEL}([-+.\deE]++)"?', "$1"
    )
    return coalesce(exact_text, get_text(document, path))


def profile_json_keys(
    df: DataFrame, document_column: str, parents: Mapping[str, str], time_column: str
) -> DataFrame:
    """Count the keys and JSON types directly under each of `parents`, given as ``{label: path}``.

    ``first_seen`` and ``last_seen`` are the minimum and maximum of `time_column`.
    """
    parent_entries = [
        (label, get_object_entries(df[document_column], path))
        for label, path in parents.items()
    ]
    return (
        df.select(time_column, explode_rows(("parent", "members"), parent_entries))
        .select(time_column, "parent", explode("members").alias("json_key", "value"))
        .groupBy("parent", "json_key", json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("row_count"),
            F.min(time_column).alias("first_seen"),
            F.max(time_column).alias("last_seen"),
        )
    )
