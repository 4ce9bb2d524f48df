"""Join and scan helpers that mitigate data skew from hot keys and large files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    equal_null,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from claimloom.session import MaterializedFrame, named, store, get_task_count

ROWS_PER_SALT = 10_000
# Rows per salt bucket for high fan-out joins, where even a moderately frequent key is expensive.
FAN_OUT_SLICE_ROWS = 2_000
MAX_HOT_KEYS = 10_000
# Approximate rows sampled per salt bucket to estimate key frequencies. Only affects the salting.
SAMPLES_PER_SALT = 50


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan to use all cores if it has too few splits. Large inputs are unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def skew_join(
    left: DataFrame,
    right: DataFrame | MaterializedFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    slice_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join that spreads hot keys across tasks.

    `right` is materialized and sized first. If it fits the session's broadcast threshold, it is
    broadcast and `left` is not shuffled. Otherwise hot keys are salted into buckets of about
    `slice_rows` rows, and the other side's matching rows are replicated to each bucket. Inner joins
    salt both sides; other join types assume few `right` rows per key. Hot key detection scans the
    keys of `left`, so materialize `left` if it is expensive. With `null_safe`, null keys match.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join cannot be split by copying the right side.")
    materialized = store(right)
    right = materialized.frame
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(
            f"The join columns {list(on)} must have the same types on both sides."
        )
    if materialized.may_broadcast():
        return _equi_join(left, broadcast(right), on, how, null_safe)

    hot_keys = _find_hot_keys(
        left, right if how == "inner" else right.limit(0), on, slice_rows
    )
    if hot_keys is None:
        return _equi_join(left, right.hint("merge"), on, how, null_safe)
    return _salted_join(left, right, hot_keys, on, how, null_safe)


def _find_hot_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_rows: int
) -> DataFrame | None:
    """Return the hottest keys' hashes with each side's salt bucket count, or None if no key is hot.

    The result has at most `MAX_HOT_KEYS` fixed-width rows, so it is safe to broadcast. Any key
    beyond that limit accounts for under 0.01% of the rows and is joined without salting.
    """
    spark = left.sparkSession
    key_hash = xxhash64(*on).alias("_key")
    tagged_keys = left.select(key_hash, lit(True).alias("is_left")).union(
        right.select(key_hash, lit(False))
    )
    samples_per_salt = min(SAMPLES_PER_SALT, slice_rows)
    hot_keys = (
        tagged_keys.sample(samples_per_salt / slice_rows, seed=0)
        .groupBy("_key")
        .agg(
            count_if("is_left").alias("_left"),
            count_if(~col("is_left")).alias("_right"),
        )
        .filter(greatest("_left", "_right") > samples_per_salt)
        .orderBy(greatest("_left", "_right").desc())
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    if hot_keys.num_rows == 0:
        return None
    max_salts = lit(get_task_count(spark))
    salt_counts = {
        side: least(ceil(col(side) / samples_per_salt), max_salts)
        for side in ("_left", "_right")
    }
    return spark.createDataFrame(hot_keys).withColumns(salt_counts)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool,
) -> DataFrame:
    left = _add_salt(left, hot_keys, on, own="_left", other="_right")
    right = _add_salt(right, hot_keys, on, own="_right", other="_left")
    if null_safe:
        # Struct equality is null-safe per field and, unlike `<=>`, preserves the partitioning below.
        left = left.withColumn("_key", struct(*on))
        right = right.withColumn("_key", struct(*on)).drop(*on)
        on = ["_key"]
    # Repartition explicitly: salted buckets compress so well that AQE would coalesce them again.
    num_partitions = get_task_count(left.sparkSession)
    join_keys = [*on, "_left", "_right"]
    left = left.repartition(num_partitions, *join_keys)
    right = right.repartition(num_partitions, *join_keys)
    joined = _equi_join(left, right.hint("merge"), join_keys, how, null_safe=False)
    return joined.drop("_key", "_left", "_right")


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row one `own` salt value and replicate it for every `other` salt value."""
    # The partition ID spreads even identical rows and, unlike a random salt, is stable on retry.
    salt = xxhash64(spark_partition_id(), *map(named, df.columns))
    own_salt_count, other_salt_count = (greatest(side, lit(1)) for side in (own, other))
    return (
        df.join(broadcast(hot_keys), xxhash64(*on) == col("_key"), "left")
        .drop("_key")
        .withColumn(own, pmod(salt, own_salt_count))
        .withColumn(other, explode(sequence(lit(0), other_salt_count - 1)))
    )


def _equi_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join, keeping the columns of `left` first and in order, with one copy of each join key."""
    aliases = {name: f"_partner_{name}" for name in on}
    conditions = [
        equal_null(name, alias) if null_safe else col(name) == col(alias)
        for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
