"""Tests for quartiles and profiles against NumPy and pandas, plus key checks and column helpers."""

import random
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from claimloom.operators.checks import run_key_tests, find_unmatched_rows
from claimloom.operators.columns import drop_columns_strict, map_values
from claimloom.operators.literals import literal_table
from claimloom.operators.profiling import TableProfile, profile
from claimloom.operators.quantiles import describe, compute_exact_quartiles
from claimloom.plans.profiles import profile_report
from tests.support import assert_rows_equal, to_tuples


def test_summary_statistics_match_numpy(spark):
    rng = random.Random(1)
    groups = {
        "example": [1.0, 2.0, 4.0, 10.0],
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 6) for _ in range(999)],
        "narrow": [1e6 + rng.random() for _ in range(502)],
        "tied": [0.0] * 300 + [5.0] * 100,
        None: [-3.0, 7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    rows += [("single", 2.0), ("blank", None)]
    expected = [
        (
            key,
            len(v),
            np.mean(v),
            np.std(v, ddof=1),
            *np.percentile(v, [0, 25, 50, 75, 100]),
        )
        for key, v in groups.items()
    ]
    expected += [("single", 1, 2.0, None, *[2.0] * 5), ("blank", 0, *[None] * 7)]
    df = literal_table(spark, rows, "key string, value double")
    assert_rows_equal(describe(df, ["key"], "value"), expected)


def test_quartiles_are_exact_at_max_decimal_precision(spark):
    base = Decimal("9999999999999999.00")
    rows = [(1, base), (1, base + Decimal("0.01"))]
    df = literal_table(spark, rows, "key int, value decimal(18,2)")
    quartiles = [base + Decimal("0.0025") * step for step in (1, 2, 3)]
    assert_rows_equal(
        compute_exact_quartiles(df, ["key"], "value"), [(1, 2, *quartiles)]
    )


def test_profile_matches_pandas_and_treats_nan_as_null(spark):
    rows = [(1, 1.5), (2, float("nan")), (3, None), (None, 4.0), (5, 9.0)]
    df = literal_table(spark, rows, "id int, size double")
    report_df = profile({"t": df}, [TableProfile("t", key="id", summaries=["size"])])
    metrics = {row[1:4]: row[4] for row in to_tuples(report_df)}
    summary = pd.Series([size for _, size in rows]).describe()
    for statistic, value in summary.rename(
        {"25%": "p25", "50%": "p50", "75%": "p75"}
    ).items():
        assert metrics["summary", "size", statistic] == pytest.approx(value)
    assert metrics["nulls", "size", None] == 2
    assert metrics["key_unique", "id", None] == 0


def test_custom_frequency_check_reports_note_text(spark, awkward_data):
    note_column = "day_note_consultation_observation"
    checks = [TableProfile("consultations", frequencies={note_column: 1})]
    report_df = profile_report(spark, awkward_data, checks)
    assert_rows_equal(
        report_df.where("check_name = 'frequency'").select("item"), [(' a;"b"\n',)]
    )


def test_null_keys_pass_unique_check_and_fail_not_null_check(spark):
    df = literal_table(spark, [(1,), (None,), (None,)], "id int")
    assert_rows_equal(
        run_key_tests(df, "id"), [("unique", 3, 0, True), ("not_null", 3, 2, False)]
    )


def test_null_key_is_unmatched_unless_parent_has_null_key(spark):
    child_df = literal_table(spark, [(1,), (2,), (None,)], "id int")
    parent_df = literal_table(spark, [(1,), (1,), (None,)], "id int")
    assert_rows_equal(find_unmatched_rows(child_df, parent_df, ["id"]), [(2,)])
    assert_rows_equal(
        find_unmatched_rows(child_df, parent_df.dropna(), ["id"]), [(2,), (None,)]
    )


def test_map_values_supports_custom_return_type(spark):
    df = literal_table(spark, [("a b",), (None,)], "name string")
    assert to_tuples(map_values(df, "name", str.split, "array<string>")) == [
        (["a", "b"],),
        (None,),
    ]


def test_dropping_unknown_column_raises(spark):
    with pytest.raises(KeyError, match="closure"):
        drop_columns_strict(spark.range(1), "closure")
