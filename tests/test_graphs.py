"""Tests for graph operators, using small single-task thresholds to exercise distributed passes."""

import random
from collections import defaultdict

import pytest

from claimloom.operators.graphs import (
    SINGLE_TASK_MAX_BYTES,
    connected_components,
    greedy_assignment,
    build_shared_value_edges,
)
from claimloom.operators.literals import literal_table
from tests.support import assert_rows_equal, to_tuples

parametrize_remainder_bytes = pytest.mark.parametrize(
    "remainder_bytes", [0, 2_000, SINGLE_TASK_MAX_BYTES]
)


@parametrize_remainder_bytes
def test_connected_components_of_chain_star_and_isolated_nodes(spark, remainder_bytes):
    chain = random.Random(1).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((leaf, 350) for leaf in range(300, 400))]
    edges += [(400, 401), (401, 400), (402, 402)]
    components_df = connected_components(
        spark.range(404),
        "id",
        literal_table(spark, edges, "a bigint, b bigint"),
        remainder_bytes,
    )
    nodes_by_component = defaultdict(set)
    for node, component in to_tuples(components_df):
        nodes_by_component[component].add(node)
    expected = [set(range(300)), set(range(300, 400)), {400, 401}, {402}, {403}]
    assert sorted(nodes_by_component.values(), key=min) == expected
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_shared_value_edges_link_each_node_to_smallest_id(spark):
    rows = [
        (1, "x", None),
        (2, "x", None),
        (3, "x", "y"),
        (4, "y", "x"),
        (5, None, "y"),
    ]
    df = literal_table(spark, rows, "id int, mail string, phone string")
    assert_rows_equal(
        build_shared_value_edges(df, "id", ["mail", "phone"]), [(2, 1), (3, 1), (5, 3)]
    )


@parametrize_remainder_bytes
def test_greedy_assignment_matches_sequential_algorithm(spark, remainder_bytes):
    rng = random.Random(2)
    pairs = {(f"n{rng.randrange(40)}", rng.randrange(15)) for _ in range(200)}
    candidates = [(left, right, rng.randint(60, 64)) for left, right in sorted(pairs)]
    expected = []
    for left, right, score in sorted(
        candidates, key=lambda row: (-row[2], row[1], row[0])
    ):
        if all(left != assigned[0] and right != assigned[1] for assigned in expected):
            expected.append((left, right, score))
    candidates_df = literal_table(
        spark, candidates, "name string, id bigint, score int"
    )
    assert_rows_equal(
        greedy_assignment(candidates_df, "name", "id", "score", remainder_bytes),
        expected,
    )
