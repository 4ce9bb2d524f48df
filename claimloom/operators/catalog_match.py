"""Exhaustive top-k similarity matching against a catalog, without materializing a cross join.

Each task scores its texts against the whole catalog and emits only the top matches. A catalog
within the size limit is broadcast. A larger one is sharded and the texts are split into tiles;
each (tile, shard) cell is scored separately, and the per-shard matches are then re-ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
)
from pyspark.sql.types import StructType

from claimloom.functions.similarity import LcsScorer
from claimloom.session import (
    MaterializedFrame,
    materialize_concurrently,
    get_task_count,
)

CATALOG_SHARD_BYTES = 1024**2
TILE_BYTES = 1024**2
COMPARISONS_PER_TASK = 200_000
OUTPUT_BATCH_ROWS = 100_000
MATCHES_PER_CELL = 1_000_000
NO_MATCH_INDEX = -1


@dataclass(frozen=True)
class MatchRule:
    """Configuration for which columns to compare and which matches to keep.

    `text` is compared with the catalog's `name`. Ties are broken by the lowest `entry_id`, which
    must be unique. Each text gets its top `keep` entries (all if None) scoring at least `min_score`.
    With `keep_unmatched`, unmatched texts are retained with a null entry and similarity 0. `block`
    is an optional blocking key present on both sides: only entries with the same non-null value
    are candidates. Null and empty texts never match.
    """

    text: str
    name: str
    entry_id: str
    keep: int | None = 1
    min_score: int = 1
    keep_unmatched: bool = True
    block: str | None = None
    scorer: type[LcsScorer] = LcsScorer


def match_catalog(
    texts: DataFrame | MaterializedFrame,
    catalog: DataFrame | MaterializedFrame,
    rule: MatchRule,
    shard_bytes: int = CATALOG_SHARD_BYTES,
) -> DataFrame:
    """Join `texts` to their best catalog matches, adding ``similarity`` and ``match_rank``.

    The rows of `texts` must be distinct. Deduplicating them first also minimises comparisons.
    """
    texts, catalog = materialize_concurrently(texts, catalog)
    entry_fields = [field for field in catalog.frame.schema if field.name != rule.block]
    schema = StructType([*texts.frame.schema, *entry_fields])
    schema = (
        schema.add("similarity", "integer").add("match_rank", "integer").toNullable()
    )
    num_shards = math.ceil(catalog.bytes / shard_bytes)
    if num_shards <= 1:
        return _match_broadcast(texts, catalog, rule, schema)
    return _match_sharded(texts, catalog, num_shards, rule, schema)


def _match_broadcast(
    texts: MaterializedFrame,
    catalog: MaterializedFrame,
    rule: MatchRule,
    schema: StructType,
) -> DataFrame:
    spark = texts.frame.sparkSession
    broadcast_catalog = spark.sparkContext.broadcast(catalog.frame.toArrow())

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _CatalogIndex(broadcast_catalog.value, rule)
        for batch in batches:
            for offset in range(0, batch.num_rows, index.texts_per_batch):
                chunk = pa.table(batch.slice(offset, index.texts_per_batch))
                yield from index.match(chunk).to_batches()

    # Distinct texts are small but expensive to score, so size partitions by comparison count.
    num_partitions = get_task_count(
        spark, texts.rows * catalog.rows / COMPARISONS_PER_TASK
    )
    return texts.frame.repartition(num_partitions).mapInArrow(match_partition, schema)


def _match_sharded(
    texts: MaterializedFrame,
    catalog: MaterializedFrame,
    num_shards: int,
    rule: MatchRule,
    schema: StructType,
) -> DataFrame:
    # The texts and matches of each (tile, shard) cell must both fit in memory.
    matches_per_shard = texts.rows * (rule.keep or catalog.rows / num_shards)
    num_tiles = math.ceil(
        max(texts.bytes / TILE_BYTES, matches_per_shard / MATCHES_PER_CELL, 1)
    )
    cell_keys = ["_tile", "_shard"]
    tiled = texts.frame.withColumn(
        "_tile", pmod(F.hash(*texts.frame.columns), num_tiles)
    )
    tiled = tiled.withColumn("_shard", _explode_range(num_shards))
    sharded = catalog.frame.withColumn(
        "_shard", pmod(F.hash(rule.entry_id), num_shards)
    )
    sharded = sharded.withColumn("_tile", _explode_range(num_tiles))

    def match_cell(tile: pa.Table, shard: pa.Table) -> pa.Table:
        return _CatalogIndex(shard.drop_columns(cell_keys), rule).match(
            tile.drop_columns(cell_keys)
        )

    num_partitions = get_task_count(texts.frame.sparkSession, num_tiles * num_shards)
    shard_matches = (
        tiled.repartition(num_partitions, *cell_keys)
        .groupBy(*cell_keys)
        .cogroup(sharded.repartition(num_partitions, *cell_keys).groupBy(*cell_keys))
        .applyInArrow(match_cell, schema)
    )
    rank_window = Window.partitionBy(*texts.frame.columns).orderBy(
        desc("similarity"), asc_nulls_last(rule.entry_id)
    )
    ranked = shard_matches.withColumn("match_rank", row_number().over(rank_window))
    if rule.keep:
        ranked = ranked.filter(col("match_rank") <= rule.keep)
    return ranked.filter(isnotnull(rule.entry_id) | (col("match_rank") == 1))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


class _CatalogIndex:
    """In-memory index of a catalog or catalog shard, used for scoring within a task."""

    def __init__(self, entries: pa.Table, rule: MatchRule):
        entries = entries.sort_by(rule.entry_id)
        self._rule = rule
        self._entries = entries.drop_columns([rule.block] if rule.block else [])
        self.texts_per_batch = max(
            OUTPUT_BATCH_ROWS // (rule.keep or entries.num_rows or 1), 1
        )
        names_by_block: dict[object, dict[int, str]] = {}
        for row_index, (block, name) in enumerate(
            self._blocks_with(entries, rule.name)
        ):
            if name and block is not None:
                names_by_block.setdefault(block, {})[row_index] = name
        self._scorers = {
            block: (np.array(list(names)), rule.scorer(list(names.values())))
            for block, names in names_by_block.items()
        }

    def match(self, texts: pa.Table) -> pa.Table:
        keys = self._blocks_with(texts, self._rule.text)
        matches_by_key = {key: self._winners(*key) for key in set(keys)}
        row_matches = [matches_by_key[key] for key in keys]
        row_indices, scores, ranks = np.hstack(
            [np.empty((3, 0), np.int32), *row_matches]
        ).astype(np.int32)
        match_counts = np.array([matches.shape[1] for matches in row_matches], np.int64)
        left = texts.take(np.repeat(np.arange(len(keys)), match_counts))
        right = self._entries.take(
            pa.array(row_indices, mask=row_indices == NO_MATCH_INDEX)
        )
        return pa.table(
            [*left.columns, *right.columns, scores, ranks],
            [*left.column_names, *right.column_names, "similarity", "match_rank"],
        )

    def _winners(self, block: object, text: str | None) -> np.ndarray:
        """Return a text's top matches as a (3, n) array of catalog row indices, scores and ranks."""
        rule, row_indices, scores = self._rule, [], []
        if text and block in self._scorers:
            candidates, scorer = self._scorers[block]
            top_indices, scores = scorer.rank(text, rule.keep, rule.min_score)
            row_indices = candidates[top_indices]
        if rule.keep_unmatched and len(row_indices) == 0:
            row_indices, scores = [NO_MATCH_INDEX], [0]
        return np.array(
            [row_indices, scores, np.arange(1, len(row_indices) + 1)], np.int32
        )

    def _blocks_with(
        self, table: pa.Table, column: str
    ) -> list[tuple[object, str | None]]:
        values = table[column].to_pylist()
        blocks = (
            table[self._rule.block].to_pylist()
            if self._rule.block
            else [""] * len(values)
        )
        return list(zip(blocks, values))
