"""Read and write standard CSV: UTF-8, one header line, quotes escaped by doubling, no trimming.

Spark's defaults can corrupt data: the escape character is a backslash, which splits JSON fields,
and the writer trims values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.types import StructType

from claimloom.sources.files import replacing


def read_options(delimiter: str = ",", multiline: bool = True) -> dict[str, str]:
    """Return reader options that fail fast on a header/schema mismatch or a malformed field.

    With `multiline` enabled, Spark reads each file in a single task. Disable it for very large
    files with no embedded line breaks so that they can be split across tasks.
    """
    return {
        "sep": delimiter,
        "header": "true",
        "escape": '"',
        # If unset, NUL is treated as an escape character and dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        "multiLine": str(multiline).lower(),
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    delimiter: str = ",",
    multiline: bool = True,
    null_words: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file or directory. Without `schema`, all columns are strings.

    Schema inference is never used, because it would read the amount ``37.100`` as 37.1. Empty
    fields and strings listed in `null_words` become null.
    """
    df = spark.read.options(**read_options(delimiter, multiline)).csv(
        path, schema=schema
    )
    if not null_words:
        return df
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: when(~df[name].isin(*null_words), df[name]) for name in string_columns}
    )


def read_csv_by_name(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str],
    delimiter: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Read all columns, applying `types` by case-insensitive name and reading the rest as strings.

    Columns may appear in any order, but all files in a directory must have the same header.
    """
    header_schema = read_csv(spark, path, None, delimiter, multiline).schema
    return read_csv(
        spark, path, apply_declared_types(header_schema, types), delimiter, multiline
    )


def apply_declared_types(
    source_schema: StructType, types: Mapping[str, str]
) -> StructType:
    """Return `source_schema` with the declared name casing and type for each column in `types`."""
    declared_schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items())
    )
    fields_by_name = {field.name: field for field in declared_schema}
    return StructType(
        [fields_by_name.get(field.name.lower(), field) for field in source_schema]
    )


def write_csv(df: DataFrame, path: str, delimiter: str = ",") -> None:
    """Write `df` to the new directory `path` as CSV part files, each with a header."""
    df.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(
        path,
        sep=delimiter,
        header=True,
        escape='"',
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def overwrite_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `df` as CSV and read it back. A failed write leaves `path` intact."""
    with replacing(df.sparkSession, path) as staging_path:
        write_csv(df, staging_path)
    return read_csv(df.sparkSession, path, df.schema)
