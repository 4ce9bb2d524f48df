"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations, pairwise

import pytest

from claimloom.llm.components import connected_components
from claimloom.llm.minhash import MinHash
from claimloom.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from claimloom.operators.literals import literal_table
from claimloom.sources.scratch import ScratchSpace
from tests.llm.support import documents, brute_force_components, random_text, words
from tests.support import assert_rows_equal


def shingles(text: str | None) -> set[tuple]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def brute_force_near_dedup(rows: list[tuple]) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    roots = brute_force_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id], doc_id == roots[doc_id])
        for doc_id in shingle_sets
    ]


def replace_random_words(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    positions = rng.sample(range(len(original)), num_edits)
    return [
        random_text(rng, 1) if i in positions else word
        for i, word in enumerate(original)
    ]


def assign_random_ids(rng: random.Random, texts: list) -> list[tuple]:
    return list(zip(rng.sample(range(-5_000, 5_000), len(texts)), texts))


@pytest.fixture
def compared_pairs(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step verifies against their full shingle sets."""
    counts, original_confirmed = [], MinHash.confirmed

    def confirmed_spy(minhash, pairs):
        counts.append(pairs.count())
        return original_confirmed(minhash, pairs)

    monkeypatch.setattr(MinHash, "confirmed", confirmed_spy)
    return counts


def test_matches_brute_force_on_loose_clusters_chains_and_edge_cases(
    spark, no_broadcast
):
    rng = random.Random(1)
    cluster_base = words(rng, 120)
    chain = [words(rng, 60)]
    boundary_words = words(rng, 104)
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], 1))
    # The loose cluster omits its base text, and most of its pairs are near the similarity threshold.
    texts = [replace_random_words(rng, cluster_base, 2 + i % 3) for i in range(250)]
    texts += [
        *chain,
        boundary_words,
        boundary_words[:79],
        boundary_words[26:],
        ["go"] * 3,
        ["go"] * 5,
        ["go"] * 5_000,
    ]
    texts = [" ".join(text) for text in texts]
    texts += [None, "", " \n", "a B", "A\tb ", "a\xa0b", "É", "é", "a b c", *texts[:20]]
    rows = assign_random_ids(rng, texts)
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)), brute_force_near_dedup(rows)
    )


def test_comparisons_scale_linearly_with_large_clusters_and_shared_boilerplate(
    spark, compared_pairs
):
    rng = random.Random(2)
    original = words(rng, 100)
    boilerplate = random_text(rng, 80)
    comparison_counts = []
    for size in (150, 600):
        texts = [
            " ".join(replace_random_words(rng, original, i % 5)) for i in range(size)
        ]
        texts += [f"{boilerplate} {random_text(rng, 16 + i % 20)}" for i in range(size)]
        rows = assign_random_ids(rng, texts)
        assert_rows_equal(
            near_duplicate_groups(documents(spark, rows)), brute_force_near_dedup(rows)
        )
        comparison_counts.append(sum(compared_pairs) - sum(comparison_counts))
    # With 4x the documents, an all-pairs comparison would do 16x the work.
    assert comparison_counts[1] < 6 * comparison_counts[0]


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (2, "c"),
        (None, "a b"),
        (4, None),
        (5, None),
    ]
    deduped_df = drop_near_duplicates(documents(spark, rows)).drop("source")
    assert_rows_equal(
        deduped_df, [(1, "A b"), (2, "c"), (None, "a b"), (4, None), (5, None)]
    )


def test_connected_components_handles_chains_stars_self_loops_and_nulls(
    spark, no_broadcast
):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((900, leaf) for leaf in range(400, 700)),
        (1000, 1001),
    ] * 2
    roots = brute_force_components({node for edge in edges for node in edge}, edges)
    edges_df = literal_table(
        spark, [*edges, (7, 7), (2000, 2000), (5, None)], "a long, b long"
    )
    with ScratchSpace(spark) as scratch:
        components_df = connected_components(edges_df, scratch).frame
        assert_rows_equal(
            components_df,
            [(node, root) for node, root in roots.items() if node != root],
        )


def test_rejects_out_of_range_similarity_threshold():
    with pytest.raises(ValueError, match="percentage"):
        MinHash(percent=101)
