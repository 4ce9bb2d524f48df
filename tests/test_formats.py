"""Tests for date, amount and text functions against examples and Python reference code."""

import re
import sys
import unicodedata
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from claimloom.functions import formats, text
from claimloom.operators.cleaning import parse_columns, find_unparseable_cells
from claimloom.operators.literals import literal_table
from claimloom.plans.identity import name_key
from tests.support import assert_rows_equal, few_examples, to_tuples


def apply(spark, function, values) -> dict:
    df = literal_table(spark, [(value,) for value in values], "text string")
    return dict(to_tuples(df.select("text", function(col("text")))))


def test_parses_spanish_amounts(spark):
    valid_amounts = {
        " 12.300 ": "12300",
        "37.100": "37100",
        "-405 ": "-405",
        "1234,5": "1234.50",
        "12.5": "125",
        "+1.234.567,89": "1234567.89",
        "0,005": "0.01",
        "-0,005": "-0.01",
        "0,00" + "4" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "9" * 16 + ",994": "9" * 16 + ".99",
    }
    invalid_amounts = [
        None,
        "",
        " ",
        "abc",
        "1,",
        ",5",
        "1,2,3",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "١",
        ". 1",
    ]
    expected = {raw: Decimal(value) for raw, value in valid_amounts.items()}
    expected |= dict.fromkeys([*invalid_amounts, "9" * 16 + ",995", "9" * 60])
    assert apply(spark, formats.spanish_amount, expected) == expected


@few_examples
@given(st.lists(st.text("0159.,+- ", max_size=22), min_size=100, max_size=200))
def test_amount_parsing_matches_python_decimal(spark, values):
    def parse_amount(raw):
        number = raw.strip(" ").replace(".", "")
        if not re.fullmatch(r"[+-]?[0-9]+(,[0-9]+)?", number):
            return None
        with localcontext(prec=50):
            amount = Decimal(number.replace(",", ".")).quantize(
                Decimal("0.01"), ROUND_HALF_UP
            )
        return amount if abs(amount) < 10**16 else None

    assert apply(spark, formats.spanish_amount, values) == {
        raw: parse_amount(raw) for raw in values
    }


@pytest.mark.parametrize(
    ("function", "layout"),
    [(formats.iso_date, "{0}-{1}-{2}"), (formats.dayfirst_date, "{2}/{1}/{0}")],
)
def test_parses_dates(spark, function, layout):
    valid_dates = [
        ("2024", "02", "29"),
        ("2024", "2", "1"),
        ("1000", "1", "1"),
        ("1582", "10", "10"),
    ]
    invalid_dates = [
        ("2023", "2", "29"),
        ("1500", "2", "29"),
        ("0999", "1", "1"),
        ("24", "1", "1"),
    ]
    invalid_dates += [
        ("2024", "13", "1"),
        ("2024", "0", "0"),
        ("2024", "001", "1"),
        ("12024", "1", "1"),
    ]
    date_str = layout.format("2024", "01", "01")
    expected = {layout.format(*parts): date(*map(int, parts)) for parts in valid_dates}
    expected |= dict.fromkeys(layout.format(*parts) for parts in invalid_dates)
    expected |= dict.fromkeys(
        [None, "", "45491", f" {date_str}", f"{date_str}\n", f"{date_str} 00:00"]
    )
    assert apply(spark, function, expected) == expected


def test_parses_integers_and_booleans(spark):
    numbers = {"007": 7, str(2**63 - 1): 2**63 - 1} | dict.fromkeys(
        [str(2**63), "-1", " 1", "1.0"]
    )
    assert apply(spark, formats.whole_number, numbers) == numbers
    flags = {"si": True, "1": True, "false": False, "no": False, "SI": None, "": None}
    assert apply(spark, formats.flag, flags) == flags


def test_code_normalization_and_pattern_masking_only_change_ascii(spark):
    codes = {" a01.1": "A011", "ñ1": "ñ1", ". ": None}
    assert apply(spark, text.normal_code, codes) == codes
    patterns = {" 12.300 ": " 99.999 ", "aBñ-1": "aAñ-9"}
    assert apply(spark, text.shape, patterns) == patterns


def test_native_fold_matches_unicode_decomposition(spark):
    # Use only Unicode 3.2 characters, on which Java and Python are guaranteed to agree.
    characters = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.ucd_3_2_0.category(char) == unicodedata.category(char)
        and unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        "x".join(characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    texts += ["Peña-Ruíz ", "Pen\u0303a", "ß", "--"]
    assert apply(spark, text.fold, texts) == {value: name_key(value) for value in texts}


def test_parse_columns_rejects_numeric_amount_column(spark):
    with pytest.raises(TypeError, match="paid"):
        parse_columns(
            literal_table(spark, [(37.1,)], "paid double"), {"paid": formats.AMOUNT}
        )


def test_null_markers_and_empty_strings_are_not_parse_errors(spark):
    df = literal_table(
        spark, [("45491",), ("",), (None,), ("1/2/2024",)], "paid string"
    )
    formats_with_marker = {"paid": formats.DAYFIRST_DATE.with_null_markers("45491")}
    assert find_unparseable_cells(df, formats_with_marker).count() == 0
    assert_rows_equal(
        parse_columns(df, formats_with_marker, strict=True),
        [(None,)] * 3 + [(date(2024, 2, 1),)],
    )

    default_formats = {"paid": formats.DAYFIRST_DATE}
    assert_rows_equal(
        find_unparseable_cells(df, default_formats),
        [("paid", "45491", "dayfirst_date")],
    )
    with pytest.raises(PySparkException, match="paid holds no dayfirst_date: 45491"):
        parse_columns(df, default_formats, strict=True).collect()
