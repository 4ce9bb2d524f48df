"""Tests for the bit-parallel scorers against dynamic programming and difflib references."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from claimloom.functions.similarity import (
    RatcliffObershelpScorer,
    LcsScorer,
    lcs_similarity_scores,
)
from tests.brute_force import block_similarity, subsequence_similarity

texts = st.text("abcñ \x00😀", min_size=1, max_size=80)


@pytest.mark.parametrize(
    ("left", "right", "score"),
    [
        ("kitten", "sitting", 62),
        ("ASMA", "asma", 0),
        ("RIÑON", "RINON", 80),
        ("ABCDEFGH", "AZZZZZZZ", 12),
        ("A" * 23 + "B" * 17, "A" * 23 + "C" * 17, 57),
        ("tide", "diet", 50),
        ("", "", 0),
        (None, "a", 0),
    ],
)
def test_lcs_scores_match_known_values(left, right, score):
    assert lcs_similarity_scores([left, right], [right, left]).tolist() == [
        score,
        score,
    ]


@given(st.lists(st.tuples(texts | st.none(), texts | st.just(""))))
def test_lcs_scores_match_reference_for_mixed_length_batch(pairs):
    scores = lcs_similarity_scores(
        [left for left, _ in pairs], [right for _, right in pairs]
    )
    assert scores.tolist() == [subsequence_similarity(*pair) for pair in pairs]


@pytest.mark.parametrize(
    ("scorer", "score"),
    [(LcsScorer, subsequence_similarity), (RatcliffObershelpScorer, block_similarity)],
)
@given(
    text=texts,
    names=st.lists(texts, min_size=1, max_size=12),
    keep=st.sampled_from([1, 3, None]),
    min_score=st.sampled_from([0, 1, 50]),
)
def test_ranking_matches_reference(scorer, score, text, names, keep, min_score):
    scores = [(index, score(text, name)) for index, name in enumerate(names)]
    eligible = [pair for pair in scores if pair[1] >= min_score]
    expected = sorted(eligible, key=lambda pair: -pair[1])[:keep]
    assert list(zip(*scorer(names).rank(text, keep, min_score))) == expected
