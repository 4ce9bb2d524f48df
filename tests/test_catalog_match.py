"""Tests for broadcast and sharded catalog matching against brute-force pairwise scoring."""

import random
from dataclasses import replace

import pytest

from claimloom.functions.similarity import RatcliffObershelpScorer
from claimloom.operators import catalog_match
from claimloom.operators.catalog_match import (
    CATALOG_SHARD_BYTES,
    MatchRule,
    match_catalog,
)
from claimloom.operators.literals import literal_table
from claimloom.plans import matching
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.brute_force import block_similarity, subsequence_similarity
from tests.support import assert_rows_equal

BEST_MATCH_RULE = MatchRule("text", "name", "id")


def random_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcñ", k=rng.randint(1, 9))) for _ in range(count)]
    words += [None, "", "ab" * 200, str(seed), words[0]]
    rng.shuffle(words)
    return [
        (row_id, word, rng.choice(["x", "y", None]))
        for row_id, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "shard_bytes", [CATALOG_SHARD_BYTES, 100], ids=["broadcast", "sharded"]
)
@pytest.mark.parametrize(
    "rule",
    [
        BEST_MATCH_RULE,
        replace(BEST_MATCH_RULE, keep=3, min_score=70),
        replace(BEST_MATCH_RULE, keep=None, min_score=0, keep_unmatched=False),
        replace(BEST_MATCH_RULE, block="block"),
        replace(BEST_MATCH_RULE, scorer=RatcliffObershelpScorer, keep=2),
    ],
    ids=["best", "three_strong", "all", "blocked", "by_blocks"],
)
def test_match_catalog_matches_brute_force(spark, monkeypatch, rule, shard_bytes):
    monkeypatch.setattr(catalog_match, "TILE_BYTES", 500)
    input_rows = random_rows(1, 40)
    catalog_rows = random_rows(2, 25)
    score_fn = (
        block_similarity
        if rule.scorer is RatcliffObershelpScorer
        else subsequence_similarity
    )
    expected = []
    for row_id, text, block in input_rows:
        ranked = sorted(
            (-score_fn(text, name), catalog_id)
            for catalog_id, name, catalog_block in catalog_rows
            if text and name and (not rule.block or (block and block == catalog_block))
        )
        top_matches = [
            (catalog_id, -neg_score)
            for neg_score, catalog_id in ranked
            if -neg_score >= rule.min_score
        ][: rule.keep]
        if rule.keep_unmatched and not top_matches:
            top_matches = [(None, 0)]
        expected += [
            (row_id, *match, rank) for rank, match in enumerate(top_matches, 1)
        ]

    catalog_df = literal_table(
        spark, catalog_rows[::-1], "id bigint, name string, block string"
    )
    matched_df = match_catalog(
        literal_table(spark, input_rows, "number int, text string, block string"),
        catalog_df if rule.block else catalog_df.drop("block"),
        rule,
        shard_bytes,
    )
    assert_rows_equal(
        matched_df.select("number", "id", "similarity", "match_rank"), expected
    )


def test_find_best_block_matches_agrees_with_difflib(spark, awkward_data):
    expected = []
    for diagnosis in {row.get("diagnosis") for row in EDGE_CASE_ROWS["claims"]} - {
        None,
        "",
    }:
        neg_score, catalog_id = min(
            (-block_similarity(diagnosis, row["name"]), row["id"])
            for row in EDGE_CASE_ROWS["pathologies"]
        )
        expected.append((diagnosis, catalog_id if neg_score else None, -neg_score))
    assert_rows_equal(matching.find_best_block_matches(spark, awkward_data), expected)
