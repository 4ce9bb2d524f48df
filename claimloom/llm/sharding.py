"""Partition documents into size-bounded shards by extendible hashing (Fagin et al., 1979).

A shard holds the documents whose id hashes share a prefix. All start in one bucket, and only a
bucket over the limit splits on its next bit. Adding documents or lowering the limit therefore never
moves rows between shards that still fit, and skew in source or text cannot overload a shard.

The directory maps hash prefixes to shards and is stored as a series of DataFrames, or pages. The
first page has a few slots per shard, and a slot that is still too large overflows to a deeper page.
One huge document therefore adds a few slots instead of doubling the whole directory.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from claimloom.llm.frames import unique_column_name, text_or_empty, with_struct_fields
from claimloom.llm.sieve import join_annotations, bloom_join
from claimloom.session import MaterializedFrame, new_work_dir, store
from claimloom.sources.scratch import ScratchSpace

MAX_SHARD_BYTES = 64 * 1024 * 1024
HASH_BITS = 62
# Extra prefix bits per page, beyond what an even split of its largest bucket would need.
SPARE_BITS = 4
# Shard-level statistics, which are not written to the shard files.
SHARD_STATS_COLUMNS = ("shard_depth", "shard_bytes", "shard_rows", "oversized")


class DirectoryPage(NamedTuple):
    """The `(slot, shard)` entries for hash prefixes of length `bits`. Empty slots are omitted."""

    bits: int
    slots: MaterializedFrame


def assign_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Add `shard_id`, `shard_depth`, `shard_bytes`, `shard_rows` and `oversized` to `docs`.

    A document's size is the UTF-8 byte length of its text, or 0 if null. In binary, a shard id is a
    1 followed by its `shard_depth` hash bits. Rows with the same id, or a null id, are co-located.
    If they alone exceed `max_bytes` they get their own shard, marked `oversized`. Existing columns
    with these names are overwritten.
    """
    page_cols = []
    for page in build_shard_directory(docs, max_bytes, seed):
        page_col = unique_column_name(docs, "page")
        slots = page.slots.frame.select(struct("*").alias(page_col))
        slots = broadcast(slots) if page.slots.may_broadcast() else slots
        docs = docs.join(
            slots,
            _hash_prefix(_shard_hash(seed), page.bits) == col(page_col)["slot"],
            "left",
        )
        page_cols.append(page_col)
    return with_struct_fields(
        docs, coalesce(*(col(page_col)["shard"] for page_col in page_cols))
    ).drop(*page_cols)


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> None:
    """Write one Parquet file per shard to a new `path`, with rows in pseudo-random hash order."""
    assigned = assign_shards(docs, max_bytes, seed)
    rows = assigned.drop(*SHARD_STATS_COLUMNS)
    ordered = rows.repartition("shard_id").sortWithinPartitions(
        "shard_id", _shard_hash(seed)
    )
    ordered.write.partitionBy("shard_id").parquet(path)


def materialise_shards(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> DataFrame:
    """Write shards to the shared work directory and read back the same rows as `assign_shards`.

    Shard statistics are recomputed from the written files, which Spark does not clean up.
    """
    path = new_work_dir(docs.sparkSession, "shards")
    write_shards(docs, path, max_bytes, seed)
    schema = (
        docs.drop("shard_id", *SHARD_STATS_COLUMNS)
        .withColumn("shard_id", lit(0).cast("long"))
        .schema
    )
    rows = docs.sparkSession.read.schema(schema).parquet(path)
    shard_bytes = F.sum(octet_length(text_or_empty()))
    shard_stats = rows.groupBy("shard_id").agg(
        (length(F.bin("shard_id")) - 1).alias("shard_depth"),
        shard_bytes.alias("shard_bytes"),
        count("*").alias("shard_rows"),
        (shard_bytes > max_bytes).alias("oversized"),
    )
    annotated, stats_col = join_annotations(rows, col("shard_id"), store(shard_stats))
    return with_struct_fields(annotated, col(stats_col)).drop(stats_col)


def build_shard_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, seed: int = 0
) -> list[DirectoryPage]:
    """Build the directory pages. Each document's hash matches a slot on exactly one page."""
    if max_bytes < 1:
        raise ValueError("A shard must be able to hold at least one byte.")
    doc_sizes = docs.select(
        _shard_hash(seed).alias("hash"), octet_length(text_or_empty()).alias("bytes")
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        unassigned = scratch.keep(doc_sizes).frame
        pages, depth, largest_bucket_bytes = (
            [],
            0,
            unassigned.agg(F.sum("bytes")).first()[0] or 1,
        )
        while largest_bucket_bytes:
            required_bits = max(
                math.ceil(math.log2(largest_bucket_bytes / max_bytes)), 0
            )
            bits = min(depth + required_bits + SPARE_BITS, HASH_BITS)
            unassigned = unassigned.withColumn("slot", _hash_prefix(col("hash"), bits))
            slots = unassigned.groupBy("slot").agg(
                F.sum("bytes").alias("bytes"),
                count("*").alias("rows"),
                F.min("hash").alias("lowest"),
                F.max("hash").alias("highest"),
            )
            slots = scratch.keep(slots).frame
            pages.append(
                DirectoryPage(bits, store(_build_page(slots, depth, bits, max_bytes)))
            )

            overflow_slots = scratch.keep(
                slots.filter(_must_split(max_bytes)).select("slot", "bytes")
            )
            unassigned = bloom_join(unassigned, overflow_slots, "semi")
            depth, largest_bucket_bytes = (
                bits,
                overflow_slots.frame.agg(F.max("bytes")).first()[0],
            )
        return pages


def _build_page(
    slots: DataFrame, min_depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each slot to its shallowest ancestor bucket that needs no split, if there is one."""
    depth = col("depth")
    ancestors = slots.withColumn("depth", explode(sequence(lit(min_depth), lit(bits))))
    slot_with_sentinel = col("slot").bitwiseOR(1 << bits)
    ancestors = ancestors.withColumn(
        "bucket", call_function("shiftright", slot_with_sentinel, bits - depth)
    )
    buckets = ancestors.groupBy("bucket", "depth").agg(
        F.sum("bytes").alias("bytes"),
        F.sum("rows").alias("rows"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    )
    shard = struct(
        col("bucket").alias("shard_id"),
        depth.alias("shard_depth"),
        col("bytes").alias("shard_bytes"),
        col("rows").alias("shard_rows"),
        (col("bytes") > max_bytes).alias("oversized"),
    )
    unsplit_buckets = buckets.filter(~_must_split(max_bytes)).select(
        "bucket", shard.alias("shard")
    )
    candidates = ancestors.select("slot", "bucket").join(unsplit_buckets, "bucket")
    return candidates.groupBy("slot").agg(F.min("shard").alias("shard"))


def _must_split(max_bytes: int) -> Column:
    return (col("bytes") > max_bytes) & (col("lowest") < col("highest"))


def _shard_hash(seed: int) -> Column:
    hashed = xxhash64(col("doc_id").cast("long"), lit(f"shard {seed}"))
    return shiftrightunsigned(hashed, 64 - HASH_BITS)


def _hash_prefix(hashes: Column, bits: int) -> Column:
    return shiftright(hashes, HASH_BITS - bits)
