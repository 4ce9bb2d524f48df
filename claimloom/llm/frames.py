"""Spark helpers shared by the operators: text columns, sampling and Arrow batch processing."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimloom.operators.balancing import ensure_parallelism

# Approximate amount of text a task processes at a time, so that its arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024
OUTPUT_BATCH_ROWS = 65_536

BatchFunction = Callable[[pa.RecordBatch], Mapping[str, Any]]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Return a surrogate key that tolerates null or reused ids. Only duplicate rows share a key."""
    return xxhash64("doc_id", text_or_empty())


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `extra_cols` and the text, with enough partitions to use all cores."""
    return ensure_parallelism(docs.select(*extra_cols, text_or_empty().alias("text")))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def aggregate_for_join(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate `df` by `keys` so that the result can be joined back with skew handling.

    Spark splits a skewed join key across tasks only if both sides are shuffled for that join.
    Adding the hash of the keys to the grouping leaves the groups unchanged, but prevents the join
    from reusing the aggregate's partitioning.
    """
    key_hash = xxhash64(*keys).alias("key_hash")
    return df.groupBy(*keys, key_hash).agg(*agg_exprs).drop("key_hash")


def bounded_sample(df: DataFrame, limit: int, seed: int = 0) -> DataFrame:
    """Sample at most `limit` rows for model fitting, using a hash of `doc_id`."""
    sample_hash = xxhash64("doc_id", lit(seed))
    oversampled = df.filter(pmod(sample_hash, lit(max(df.count(), 1))) < 2 * limit)
    return oversampled.orderBy(sample_hash, *df.columns).limit(limit)


def map_text_chunks(
    df: DataFrame,
    func: BatchFunction,
    schema: str,
    combine: Callable[[pa.Table], pa.Table] = pa.table,
) -> DataFrame:
    """Apply `func` to chunks of whole rows. It may return any number of rows matching `schema`.

    `combine` is an optional map-side combiner applied to the chunk results of each batch.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine(_apply_in_chunks(batch, func, arrow_schema)).to_batches(
                OUTPUT_BATCH_ROWS
            )

    return df.mapInArrow(process_batches, spark_schema)


def apply_text_udf(func: BatchFunction, schema: str, *extra_cols: Column) -> Column:
    """Compute a struct from each row's text and `extra_cols`. No other column leaves the JVM."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(rows: pa.Array) -> pa.Array:
        result = _apply_in_chunks(
            pa.RecordBatch.from_struct_array(rows), func, arrow_schema
        )
        return result.to_struct_array().combine_chunks()

    return arrow_udf(process_batch, spark_schema)(
        struct(text_or_empty().alias("text"), *extra_cols)
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` to `docs` as columns, replacing any with the same name."""
    temp_col = unique_column_name(docs, "fields")
    with_struct = docs.withColumn(temp_col, struct_col)
    columns = {
        field: col(temp_col)[field]
        for field in with_struct.schema[temp_col].dataType.names
    }
    return with_struct.withColumns(columns).drop(temp_col)


def _apply_in_chunks(
    batch: pa.RecordBatch, func: BatchFunction, schema: pa.Schema
) -> pa.Table:
    chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), batch.num_rows]
    results = [
        pa.RecordBatch.from_pydict(func(batch[start:end]), schema)
        for start, end in itertools.pairwise(boundaries)
    ]
    return pa.Table.from_batches(results, schema).combine_chunks()
