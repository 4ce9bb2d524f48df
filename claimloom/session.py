"""Spark session setup and helpers for shared storage, materialization and parallelism."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
FIELD_BYTES = 8
# Matches variable-width column types other than top-level string and binary.
VARIABLE_WIDTH_TYPE_PATTERN = re.compile("array<|map<|variant|vector|:string|:binary")

# Defaults applied by `build_session`. The jobs do not require any of them.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile generated methods larger than this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Reports have many small stages; these settings reduce planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class MaterializedFrame(NamedTuple):
    """A DataFrame materialized to shared storage, with its row count and estimated size."""

    frame: DataFrame
    rows: int
    bytes: int

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> MaterializedFrame:
        """Apply a rename, projection or filter, keeping the existing stats as upper bounds."""
        return self._replace(frame=transform(self.frame))

    def may_broadcast(self) -> bool:
        """Return whether the size estimate covers all columns and fits the broadcast threshold."""
        is_size_known = not any(
            VARIABLE_WIDTH_TYPE_PATTERN.search(dtype) for _, dtype in self.frame.dtypes
        )
        return is_size_known and self.bytes <= get_broadcast_threshold(
            self.frame.sparkSession
        )


def build_session(
    app_name: str = "claimloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, where every task can access local paths."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    A session on one machine falls back to a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_single_machine(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="claimloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for output with no explicit location."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def store(df: DataFrame | MaterializedFrame) -> MaterializedFrame:
    """Checkpoint `df` to the shared directory, collecting size stats in the same pass.

    The result survives executor loss, and its stats let downstream steps choose a strategy.
    """
    if isinstance(df, MaterializedFrame):
        return df
    get_shared_dir(df.sparkSession)
    return _materialize_with_stats(df, lambda observed_df: observed_df.checkpoint())


def materialize_as_parquet(df: DataFrame, path: str | None = None) -> MaterializedFrame:
    """Materialize `df` like `store`, but as Parquet so later scans benefit from column pruning.

    `path` must not exist and defaults to a new path in the shared directory. Spark does not clean
    up these files.
    """
    path = path or new_work_dir(df.sparkSession, "table")

    def write_and_reload(observed_df: DataFrame) -> DataFrame:
        observed_df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    return _materialize_with_stats(df, write_and_reload)


def _materialize_with_stats(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> MaterializedFrame:
    row_bytes = lit(FIELD_BYTES * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += coalesce(octet_length(named(name)), lit(0))
    stats = Observation()
    materialized_df = materialize(
        df.observe(stats, count("*").alias("rows"), F.sum(row_bytes).alias("bytes"))
    )
    return MaterializedFrame(
        materialized_df, stats.get["rows"], stats.get["bytes"] or 0
    )


def quoted(name: str) -> str:
    """Quote a column name, which may contain dots or backticks, as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, treating dots and backticks literally."""
    return col(quoted(name))


def materialize_concurrently(
    *dfs: DataFrame | MaterializedFrame,
) -> list[MaterializedFrame]:
    """Checkpoint several DataFrames from the same session concurrently using `store`."""
    first_df = dfs[0].frame if isinstance(dfs[0], MaterializedFrame) else dfs[0]
    get_shared_dir(first_df.sparkSession)
    return run_concurrently(first_df.sparkSession, *(partial(store, df) for df in dfs))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently so that small jobs do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes, negative if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_task_count(spark: SparkSession, work_units: float = math.inf) -> int:
    """Return a compute-heavy stage's task count: one per work unit, up to session parallelism."""
    shuffle_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    max_tasks = max(spark.sparkContext.defaultParallelism, shuffle_partitions)
    return max(math.ceil(min(work_units, max_tasks)), 1)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
