"""Data quality checks. Row-level checks return the violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import melt, explode_rows

KEY_TESTS = UNIQUE, NOT_NULL = "unique", "not_null"


def find_duplicate_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the duplicated non-null values in each of `columns`.

    ``n_records`` counts the rows with that value and ``n_variants`` the distinct ones, which
    distinguishes exact duplicates from conflicts. Rows are compared by a 128-bit hash to avoid
    shuffling wide rows.
    """
    hash_inputs = [part for name in df.columns for part in (isnull(name), df[name])]
    hashed = df.select(
        *columns,
        xxhash64(lit(1), *hash_inputs).alias("_digest_a"),
        xxhash64(lit(2), *hash_inputs).alias("_digest_b"),
    )
    variants = (
        melt(hashed, columns, "string", keep=["_digest_a", "_digest_b"])
        .dropna(subset="value")
        .groupBy(
            "column_name", col("value").alias("key_value"), "_digest_a", "_digest_b"
        )
        .count()
    )
    return (
        variants.groupBy("column_name", "key_value")
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_variants"))
        .filter(col("n_records") > 1)
    )


def count_column_conflicts(df: DataFrame, key: str) -> DataFrame:
    """For each non-key column, count how many of the ``repeated_keys`` have conflicting values.

    Null counts as a distinct value. Values are compared by hash to avoid shuffling strings.
    """
    hashes = {name: xxhash64(isnull(name), name) for name in df.columns if name != key}
    duplicate_keys = (
        df.dropna(subset=key)
        .groupBy(key)
        .agg(
            count("*").alias("_rows"),
            *(
                (F.min(value_hash) != F.max(value_hash)).alias(name)
                for name, value_hash in hashes.items()
            ),
        )
        .filter(col("_rows") > 1)
    )
    metrics = [(name, count("*"), count_if(name)) for name in hashes]
    return duplicate_keys.select(
        explode_rows(("column_name", "repeated_keys", "conflicting_keys"), metrics)
    )


def null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null value in `columns`, naming the column in ``column_name``."""
    null_columns = array(*(when(isnull(name), name) for name in columns))
    exploded = df.select(explode(null_columns).alias("column_name"), "*")
    return exploded.dropna(subset="column_name")


def run_key_tests(
    df: DataFrame, column: str, tests: Sequence[str] = KEY_TESTS
) -> DataFrame:
    """Run the ``unique`` and ``not_null`` tests on `column` in one pass, returning a row per test.

    ``failures`` counts duplicated non-null values for ``unique`` and null rows for ``not_null``.
    """
    group_size = col("_size")
    is_null = isnull(column)
    totals = (
        df.groupBy(column)
        .agg(count("*").alias("_size"))
        .agg(
            zeroifnull(F.sum(group_size)).alias("rows"),
            count_if(~is_null & (group_size > 1)).alias("unique"),
            zeroifnull(F.sum(when(is_null, group_size))).alias("not_null"),
        )
    )
    results = [
        (test, totals["rows"], totals[test], totals[test] == 0) for test in tests
    ]
    return totals.select(
        explode_rows(("test_name", "model_rows", "failures", "passed"), results)
    )


def find_date_order_violations(
    df: DataFrame, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Return each row once per rule ``{name: (checked, bound)}`` where checked precedes bound.

    Equal dates and null dates pass. Adds ``rule``, ``checked_date``, ``bound_date`` and
    ``days_early``.
    """
    date_pairs = [
        (name, df[checked], df[bound]) for name, (checked, bound) in rules.items()
    ]
    return (
        df.select("*", explode_rows(("rule", "checked_date", "bound_date"), date_pairs))
        .withColumn("days_early", datediff("bound_date", "checked_date"))
        .filter(col("days_early") > 0)
    )


def find_unmatched_rows(
    df: DataFrame, reference_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return rows of `df` whose key is not in `reference_df`, such as orphans or childless parents.

    A null key is unmatched unless `reference_df` also has one. Missing keys are computed first from
    the key columns alone. They are usually few enough to broadcast, which avoids shuffling `df`.
    """
    tagged_keys = df.select(*on, lit(False).alias("_found")).union(
        reference_df.select(*on, lit(True))
    )
    missing_keys = (
        tagged_keys.groupBy(*on)
        .agg(F.max("_found").alias("_found"))
        .filter(~col("_found"))
    )
    return skew_join(df, missing_keys.drop("_found"), on, "semi", null_safe=True)
