"""Connected components and one-to-one assignment.

Both algorithms shrink the graph in distributed iterations, each checkpointed to shared storage,
until the measured size of the remaining graph is small enough to finish in a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import melt, explode_rows
from claimloom.session import MaterializedFrame, store

SINGLE_TASK_MAX_BYTES = 4 * 1024**2


def build_shared_value_edges(
    df: DataFrame, node_col: str, columns: Sequence[str]
) -> DataFrame:
    """Build edges connecting all nodes that share a non-null value in any one of `columns`.

    Each node is linked only to the minimum node with the same value, so the edge count is linear
    rather than quadratic, even for a value shared by millions of nodes.
    """
    join_keys = ["column_name", "value"]
    node_values = melt(df, columns, "string", keep=[node_col]).dropna()
    shared_values = (
        node_values.groupBy(*join_keys)
        .agg(F.min(node_col).alias("lowest"), F.max(node_col).alias("highest"))
        .filter(col("lowest") < col("highest"))
    )
    edges = skew_join(node_values, shared_values, join_keys).select(node_col, "lowest")
    return edges.filter(col(node_col) != col("lowest"))


def connected_components(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    single_task_max_bytes: int = SINGLE_TASK_MAX_BYTES,
) -> DataFrame:
    """Add a ``component`` column to `nodes` with a representative node of each connected component.

    `edges` must have two non-null columns of the same type as `node_col`. Uses randomised
    contraction (Bögeholz, Brand and Todor, 2020): each iteration rehashes the nodes and merges each
    one into its lowest-hash neighbour. The graph shrinks by a constant factor per iteration, so even
    a path graph takes a logarithmic number of iterations.
    """
    remaining = store(_normalise_edges(edges))
    leader_maps: list[MaterializedFrame] = []
    while remaining.bytes > single_task_max_bytes:
        leader_maps.append(
            store(_select_leaders(remaining.frame, seed=len(leader_maps)))
        )
        contracted = _replace_with_leaders(
            _replace_with_leaders(remaining.frame, "a", leader_maps[-1]),
            "b",
            leader_maps[-1],
        )
        remaining = store(_normalise_edges(contracted))

    schema = remaining.frame.toDF("node", "leader").schema
    leaders = store(remaining.frame.coalesce(1).mapInArrow(_union_find, schema))
    for leader_map in reversed(leader_maps):
        leaders = store(_replace_with_leaders(leader_map.frame, "leader", leaders))
    return _replace_with_leaders(
        nodes.withColumn("component", nodes[node_col]), "component", leaders
    )


def greedy_assignment(
    candidates: DataFrame,
    left_col: str,
    right_col: str,
    score_col: str,
    single_task_max_bytes: int = SINGLE_TASK_MAX_BYTES,
) -> DataFrame:
    """Greedily match pairs by score, using each `left_col` and `right_col` value at most once.

    Pairs are ordered by `score_col` descending, then by `right_col`, then by `left_col`. A pair that
    ranks first for both of its values is always selected, so each iteration accepts all mutual best
    matches and drops the pairs that conflict with them. The result is identical to that of the
    sequential greedy algorithm.
    """
    sort_key = struct((-col(score_col)).alias("cost"), right_col, left_col)
    remaining = store(candidates.select(left_col, right_col, score_col))
    matched_dfs = []
    while remaining.bytes > single_task_max_bytes:
        best_per_left, best_per_right = (
            remaining.frame.groupBy(side)
            .agg(F.min(sort_key).alias("pair"))
            .select("pair.*")
            for side in (left_col, right_col)
        )
        mutual_best = best_per_left.join(best_per_right, [left_col, right_col], "semi")
        matches = store(
            mutual_best.select(left_col, right_col, (-col("cost")).alias(score_col))
        )
        matched_dfs.append(matches.frame)
        unmatched_left = skew_join(remaining.frame, matches, [left_col], "anti")
        remaining = store(skew_join(unmatched_left, matches, [right_col], "anti"))

    sorted_pairs = remaining.frame.coalesce(1).sortWithinPartitions(sort_key)
    result = sorted_pairs.mapInArrow(_assign_greedily, remaining.frame.schema)
    for matches in matched_dfs:
        result = result.union(matches)
    return result


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Order endpoints so that ``a < b``, drop self-loops and deduplicate the edges."""
    ordered_edges = edges.select(
        least(*edges.columns).alias("a"), greatest(*edges.columns).alias("b")
    )
    return ordered_edges.filter(col("a") != col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the lowest-hash node among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(lit(seed), endpoint) for endpoint in ("a", "b"))
    candidates = edges.select(
        explode_rows(["node"], [[edges.a], [edges.b]]),
        when(hash_a <= hash_b, edges.a).otherwise(edges.b).alias("leader"),
        least(hash_a, hash_b).alias("hash"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _replace_with_leaders(
    df: DataFrame, column: str, leaders: MaterializedFrame
) -> DataFrame:
    """Replace each node in `column` with its leader, leaving nodes without one unchanged."""
    lookup = leaders.view(lambda frame: frame.toDF(column, "_leader"))
    joined = skew_join(df, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        node_type = batch["a"].type
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parents[find_root(a)] = find_root(b)
    if parents:
        columns = list(parents), [find_root(node) for node in parents]
        yield pa.record_batch(
            [pa.array(values, node_type) for values in columns], ["node", "leader"]
        )


def _assign_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    used_left, used_right = set(), set()
    for batch in batches:
        keep_mask = []
        for left, right in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            keep_mask.append(left not in used_left and right not in used_right)
            if keep_mask[-1]:
                used_left.add(left)
                used_right.add(right)
        yield batch.filter(pa.array(keep_mask, pa.bool_()))
