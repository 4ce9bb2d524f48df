"""Parse string columns into typed columns and report unparseable values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    raise_error,
    struct,
    when,
)

from claimloom.functions.formats import TextFormat
from claimloom.session import quoted


class UnreadableInput(ValueError):
    """Raised when input is missing a required column or contains invalid data in strict mode."""


def empty_cells_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    columns = [(quoted(name), dtype == "string") for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            f"nullif({column}, '') AS {column}" if is_string else column
            for column, is_string in columns
        )
    )


def parse_columns(
    df: DataFrame, formats: Mapping[str, TextFormat], strict: bool = False
) -> DataFrame:
    """Replace each column in `formats` with its parsed value.

    Unparseable values become null or, if `strict`, fail the query that evaluates the column.
    """
    non_string_columns = [
        name for name, dtype in df.dtypes if name in formats and dtype != "string"
    ]
    if non_string_columns:
        # An amount read as a number has already lost digits: 37.100 becomes 37.1.
        raise TypeError(
            f"Only text can be parsed, unlike the columns {', '.join(non_string_columns)}."
        )

    def parse_column(name: str, text_format: TextFormat) -> Column:
        value = text_format.parse(df[name])
        if not strict:
            return value
        message = concat(lit(f"{name} holds no {text_format.name}: "), df[name])
        return when(text_format.is_fault(df[name]), raise_error(message)).otherwise(
            value
        )

    return df.withColumns(
        {name: parse_column(name, text_format) for name, text_format in formats.items()}
    )


def find_unparseable_cells(
    df: DataFrame, formats: Mapping[str, TextFormat], keep: Sequence[str] = ()
) -> DataFrame:
    """Return `keep`, ``column_name``, ``raw_value`` and ``expected`` for each unparseable cell."""
    parse_errors = [
        when(
            text_format.is_fault(df[name]),
            struct(
                lit(name).alias("column_name"),
                df[name].alias("raw_value"),
                lit(text_format.name).alias("expected"),
            ),
        )
        for name, text_format in formats.items()
    ]
    exploded = df.select(*keep, explode(array(*parse_errors)).alias("fault"))
    return exploded.filter(col("fault").isNotNull()).select(*keep, "fault.*")


def raise_on_errors(errors_df: DataFrame, source: str) -> None:
    """Raise `UnreadableInput` with an example row if `errors_df` is not empty."""
    example = errors_df.first()
    if example is not None:
        raise UnreadableInput(
            f"{source} cannot be read strictly, for example {example.asDict()}"
        )
