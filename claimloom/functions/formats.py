"""Parsers for dates, amounts, keys and flags stored as strings. Invalid input returns null.

Spark's casts tolerate padding, trailing text and exponents, so each parser validates the whole
value against a pattern before casting.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, lit, substring_index, trim, when

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Values used by the consultation form's yes/no fields.
TRUE_VALUES = ("true", "1", "si")
FALSE_VALUES = ("false", "0", "no")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike ``$``, rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def iso_date(text: Column) -> Column:
    """Parse a year-month-day date, with or without leading zeros."""
    return when(is_full_match(text, r"[1-9]\d{3}-\d\d?-\d\d?"), text.try_cast("date"))


def dayfirst_date(text: Column) -> Column:
    """Parse a day/month/year date, with or without leading zeros."""
    day = substring_index(text, "/", 1)
    year = substring_index(text, "/", -1)
    month = substring_index(substring_index(text, "/", 2), "/", -1)
    date = concat_ws("-", year, month, day).try_cast("date")
    return when(is_full_match(text, r"\d\d?/\d\d?/[1-9]\d{3}"), date)


def spanish_amount(text: Column, decimal_type: str = MONEY_TYPE) -> Column:
    """Parse an amount such as ``1.234,56``. Dots are thousands separators, so ``12.5`` is 125.

    Rounds half away from zero and returns null if the amount overflows `decimal_type`.
    """
    number = F.replace(trim(text), lit("."))
    value = F.replace(number, lit(","), lit(".")).try_cast(decimal_type)
    return when(is_full_match(number, r"[+-]?\d+(,\d+)?"), value)


def whole_number(text: Column, integer_type: str = "bigint") -> Column:
    """Parse a digits-only key, returning null if it overflows `integer_type`."""
    return when(is_full_match(text, r"\d+"), text.try_cast(integer_type))


def flag(text: Column) -> Column:
    """Parse one of the consultation form's yes/no values as a boolean."""
    return when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact decimal sum, returning zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


@dataclass(frozen=True)
class TextFormat:
    """String format of a column. `null_markers` denote missing values, not parse errors."""

    name: str
    reader: Callable[[Column], Column]
    null_markers: tuple[str, ...] = ()

    def with_null_markers(self, *markers: str) -> TextFormat:
        return replace(self, null_markers=markers)

    def without_markers(self, text: Column) -> Column:
        """Replace null markers in `text` with null."""
        return when(~text.isin(*self.null_markers), text) if self.null_markers else text

    def parse(self, text: Column) -> Column:
        return self.reader(self.without_markers(text))

    def is_fault(self, text: Column) -> Column:
        """Check whether `text` holds a non-missing value that fails to parse. Never null."""
        return (
            text.isNotNull()
            & ~text.isin("", *self.null_markers)
            & self.reader(text).isNull()
        )


ISO_DATE = TextFormat("iso_date", iso_date)
DAYFIRST_DATE = TextFormat("dayfirst_date", dayfirst_date)
AMOUNT = TextFormat("amount", spanish_amount)
