"""Helpers for reshaping DataFrames and applying custom functions to column values."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    explode,
    from_json,
    inline,
    lit,
    udf,
)
from pyspark.sql.types import DataType

from claimloom.operators.literals import literal_table
from claimloom.session import named


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    value_type: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` into one row of `keep`, ``column_name`` and ``value`` per cell.

    This lets many columns share one scan and one shuffle. Pass a ``{label: column}`` mapping to
    use custom labels.
    """
    columns_by_label = (
        columns if isinstance(columns, Mapping) else dict(zip(columns, columns))
    )
    value_columns = [
        named(column).cast(value_type).alias(label)
        for label, column in columns_by_label.items()
    ]
    return df.unpivot(list(keep), value_columns, "column_name", "value")


def melt_tables(
    tables: Mapping[str, DataFrame],
    columns: Sequence[tuple] | Mapping[str, tuple[str, str]],
    value_type: str,
) -> DataFrame:
    """Unpivot columns ``(table, column, ...)`` from several tables, labelled ``table.column``.

    Pass a ``{label: (table, column)}`` mapping to use custom labels. Each table is scanned once.
    """
    if not isinstance(columns, Mapping):
        columns = {
            f"{table}.{column}": (table, column) for table, column, *_ in columns
        }
    columns_by_table: dict[str, dict[str, str]] = {}
    for label, (table, column) in columns.items():
        columns_by_table.setdefault(table, {})[label] = column
    return union_all(
        melt(tables[table], table_columns, value_type)
        for table, table_columns in columns_by_table.items()
    )


def split_column_labels(
    metrics: DataFrame,
    columns: Sequence[tuple],
    extra_schema: str = "",
    how: str = "left",
) -> DataFrame:
    """Replace the labels from `melt_tables` with ``table_name`` and ``column_name``.

    Additional tuple elements in `columns` become the columns declared in `extra_schema`. The
    default left join keeps columns that have no metrics, such as those of an empty table.
    """
    label_lookup = literal_table(
        metrics.sparkSession,
        [(f"{row[0]}.{row[1]}", *row) for row in columns],
        ", ".join(
            filter(
                None,
                ["label string, table_name string, column_name string", extra_schema],
            )
        ),
    )
    labelled = metrics.withColumnRenamed("column_name", "label")
    return label_lookup.join(labelled, "label", how).drop("label")


def explode_rows(names: Sequence[str], rows: Iterable[Sequence[Any]]) -> Column:
    """Return a generator expression expanding each input row into `rows` of columns or literals."""

    def to_array(values: Sequence[Any]) -> Column:
        if all(value is None or isinstance(value, str) for value in values):
            # Encode all labels as a single literal to keep the plan and generated code small.
            return from_json(lit(json.dumps(values)), "array<string>")
        return array(*map(lit, values))

    arrays = [
        to_array(values).alias(name)
        for name, values in zip(names, zip(*rows), strict=True)
    ]
    return inline(arrays_zip(*arrays))


def pushdown_barrier(expr: Column) -> Column:
    """Block filter pushdown through an expensive expression. Use at most once per ``select``.

    Spark would inline the expression into each predicate, but cannot push those past a generator.
    """
    return explode(array(expr))


def drop_columns_strict(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns, raising `KeyError` for unknown names that Spark would silently ignore."""
    unknown = sorted(set(columns) - set(df.columns))
    if unknown:
        raise KeyError(f"No such columns: {', '.join(unknown)}")
    return df.drop(*columns)


def map_values(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Any],
    result_type: DataType | str,
    into: str | None = None,
) -> DataFrame:
    """Apply `func` to every non-null value of `column` using an Arrow-optimized Python UDF.

    The result is written to `into` if given, and otherwise replaces `column`. Nulls skip `func`.
    """

    @udf(returnType=result_type, useArrow=True)
    def apply_if_not_null(value):
        return None if value is None else func(value)

    return df.withColumn(into or column, apply_if_not_null(column))
