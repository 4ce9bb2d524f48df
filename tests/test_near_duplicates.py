"""Tests that the signature join finds exactly the same pairs as a brute-force comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from claimloom.functions.similarity import lcs_similarity_scores
from claimloom.operators import near_duplicates, signatures
from claimloom.operators.literals import literal_table
from claimloom.operators.near_duplicates import (
    cluster_similar_texts,
    find_similar_pairs,
)
from tests.brute_force import add_typos
from tests.support import assert_rows_equal, to_tuples

ALPHABET = "ABCDEFGHIJKLMNÑ ]\\^-😀\x00"


def families(seed: int, min_score: int) -> set[str]:
    """Generate texts of many lengths, each with variants scoring above and below `min_score`."""
    rng = random.Random(seed)
    texts = {"A" * length for length in range(1, 25)}
    for length in [*range(1, 100, 3), 150, 400]:
        original = "".join(rng.choices(ALPHABET, k=length))
        max_edits = length * (101 - min_score) // 45 + 1
        texts |= {
            original,
            original[:-1],
            original + "Z" * (max_edits - 1),
            original[max_edits - 1 :],
        }
        texts |= {
            add_typos(rng, original, max_edits - offset, ALPHABET)
            for offset in (0, 1, 1, 2)
        }
    return texts - {""}


def brute_force_similar_pairs(texts: set[str], min_score: int) -> list[tuple]:
    pairs = list(combinations(sorted(texts), 2))
    scores = lcs_similarity_scores(
        [a for a, _ in pairs], [b for _, b in pairs]
    ).tolist()
    return [(*pair, score) for pair, score in zip(pairs, scores) if score >= min_score]


@pytest.mark.parametrize("min_score", [75, 90, 95, 100])
def test_similar_pairs_match_brute_force(spark, min_score):
    texts = families(min_score, min_score)
    df = literal_table(
        spark, [(text,) for text in [*texts, *texts, None, ""]], "name string"
    )
    expected = brute_force_similar_pairs(texts, min_score)
    assert expected
    assert_rows_equal(find_similar_pairs(df, "name", min_score), expected)


@pytest.mark.parametrize("kept", signatures.KEPT_GROUPS)
def test_large_and_small_blocks_with_split_buckets(
    spark, no_broadcast, monkeypatch, kept
):
    monkeypatch.setattr(near_duplicates, "FAN_OUT_SLICE_ROWS", 5)
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", 32)
    monkeypatch.setattr(signatures, "KEPT_GROUPS", [kept])
    monkeypatch.setattr(signatures, "ALPHABET_SIZE", 12)
    blocks = {
        "large": families(1, 90),
        "small": {"A" * 10, "A" * 11, "B"},
        "single": {"A" * 10},
    }
    rows = [(block, text) for block, texts in blocks.items() for text in texts]
    rows += [(None, "A" * 10), (None, "A" * 11)]
    expected = [
        (key, *pair)
        for key in blocks
        for pair in brute_force_similar_pairs(blocks[key], 90)
    ]
    df = literal_table(spark, rows, "city string, name string")
    assert_rows_equal(find_similar_pairs(df, "name", 90, ["city"]), expected)


@pytest.mark.parametrize("small_bucket", [2, 20, near_duplicates.SMALL_BUCKET])
def test_clusters_match_transitive_closure_of_similar_pairs(
    spark, monkeypatch, small_bucket
):
    monkeypatch.setattr(near_duplicates, "SMALL_BUCKET", small_bucket)
    rng = random.Random(3)
    base_text = "".join(rng.choices(ALPHABET, k=30))
    texts = families(3, 95) | {
        add_typos(rng, base_text, n % 6, ALPHABET) for n in range(300)
    }
    expected = {text: frozenset([text]) for text in texts}
    for a, b, _ in brute_force_similar_pairs(texts, 95):
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    clusters = defaultdict(set)
    df = literal_table(spark, [(text,) for text in sorted(texts)], "name string")
    for text, component in to_tuples(cluster_similar_texts(df, "name", 95)):
        clusters[component].add(text)
    assert set(map(frozenset, clusters.values())) == set(expected.values())


@pytest.mark.parametrize("length", [7, 11])
def test_unrelated_long_names_yield_fewer_candidate_pairs_than_rows(
    spark, monkeypatch, length
):
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("AAEEIOORRNLSDMCTG", k=6)) for _ in range(150)]
    names = [(" ".join(rng.choices(vocabulary, k=length)),) for _ in range(2_000)]
    candidate_counts = []
    original_with_texts = near_duplicates._with_texts

    def with_texts_spy(candidates_df, *args):
        candidate_counts.append(
            candidates_df.select("short_no", "long_no").distinct().count()
        )
        return original_with_texts(candidates_df, *args)

    monkeypatch.setattr(near_duplicates, "_with_texts", with_texts_spy)
    find_similar_pairs(literal_table(spark, names, "name string"), "name", 90)
    assert sum(candidate_counts) < len(names)


def test_min_score_too_low_for_signatures_raises(spark):
    with pytest.raises(ValueError, match="min_score"):
        find_similar_pairs(literal_table(spark, [("a",)], "name string"), "name", 50)
