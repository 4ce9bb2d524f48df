"""Tests for sharding against a reference implementation that splits buckets recursively."""

import random

import pytest

from claimloom.llm import sharding
from claimloom.llm.sharding import (
    HASH_BITS,
    assign_shards,
    materialise_shards,
    write_shards,
)
from tests.llm.support import collect_by_doc_id, documents
from tests.support import assert_rows_equal, to_tuples

LIMIT = 1_000
ROWS = [(doc_id, "é" * random.Random(doc_id).randrange(60)) for doc_id in range(400)]


def split(rows: list[tuple], bucket: int = 1, depth: int = 0) -> list[tuple]:
    size = sum(len((text or "").encode()) for _, text, _ in rows)
    if size <= LIMIT or len({shard_hash for *_, shard_hash in rows}) == 1:
        return [
            (doc_id, bucket, depth, size, len(rows), size > LIMIT)
            for doc_id, *_ in rows
        ]
    halves = (
        [row for row in rows if row[2] >> HASH_BITS - depth - 1 & 1 == bit]
        for bit in (0, 1)
    )
    return [
        row
        for bit, half in enumerate(halves)
        for row in split(half, 2 * bucket + bit, depth + 1)
    ]


@pytest.mark.parametrize("spare_bits", [1, sharding.SPARE_BITS])
def test_splits_only_oversized_buckets(spark, no_broadcast, monkeypatch, spare_bits):
    monkeypatch.setattr(sharding, "SPARE_BITS", spare_bits)
    edge_case_rows = [
        (-1, "x" * 5_000),
        (-2, "x" * LIMIT),
        (-3, None),
        (None, "a"),
        *[(-4, "again")] * 300,
    ]
    docs = documents(spark, ROWS + edge_case_rows).drop("source")
    expected = split(to_tuples(docs.withColumn("hash", sharding._shard_hash(0))))
    assert {doc_id for doc_id, *_, oversized in expected if oversized} == {-1, -4}
    assert_rows_equal(assign_shards(docs, LIMIT).drop("text"), expected)


def test_adding_documents_only_splits_existing_shards(spark):
    before = collect_by_doc_id(
        assign_shards(documents(spark, ROWS[:300]), LIMIT), "shard_id"
    )
    after = collect_by_doc_id(assign_shards(documents(spark, ROWS), LIMIT), "shard_id")
    assert all(
        bin(after[doc_id]).startswith(bin(shard_id))
        for doc_id, shard_id in before.items()
    )
    assert (
        0 < sum(after[doc_id] == shard_id for doc_id, shard_id in before.items()) < 300
    )


def test_materialised_shards_preserve_assignments(spark, no_broadcast):
    docs = documents(
        spark, [*ROWS[:60], (-1, "x" * 2_000), (-2, None), (None, "a")]
    ).drop("source")
    expected = split(to_tuples(docs.withColumn("hash", sharding._shard_hash(0))))
    assert_rows_equal(materialise_shards(docs, LIMIT).drop("text"), expected)


def test_writes_one_file_per_shard_and_preserves_all_rows(spark, tmp_path):
    write_shards(documents(spark, ROWS), f"{tmp_path}/shards", 4 * LIMIT)
    shard_dirs = list(tmp_path.glob("shards/shard_id=*"))
    assert len(shard_dirs) > 5 and all(
        len(list(path.glob("*.parquet"))) == 1 for path in shard_dirs
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "text"), ROWS
    )
