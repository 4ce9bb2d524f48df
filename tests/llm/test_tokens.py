"""Tests for vectorised hashing and tokenisation against plain Python equivalents."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from claimloom.llm.hashing import (
    HashIndex,
    distinct_per_row,
    hash_spans,
    lengths_to_offsets,
)
from claimloom.llm.tokens import (
    ALL_CAPITALS,
    CAPITALISED,
    DIGIT,
    IDEOGRAPH,
    LETTER,
    SIGN,
    split_words,
    tokenize,
)


@given(st.lists(st.text("ab\x00", max_size=30).map(str.encode)))
def test_span_hashes_are_equal_iff_spans_are_equal(spans):
    spans = [
        *spans,
        *spans,
        b"a" * 8 + b"b" * 8 + b"c" * 8,
        b"a" * 8 + b"c" * 8 + b"b" * 8,
    ]
    offsets = lengths_to_offsets([len(span) for span in spans])
    hashes = hash_spans(b"".join(spans), offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(spans, hashes)))


@given(st.lists(st.text("aé \t\n\x0b\x0c\r\x08\x0e\x1c\x85\xa0").map(str.encode)))
def test_splits_words_only_on_ascii_whitespace(texts):
    word_spans = split_words(texts)
    words = [
        word_spans.data[start:end]
        for start, end in zip(word_spans.starts, word_spans.ends)
    ]
    assert words == [word for text in texts for word in text.split()]


def test_tokenize_returns_code_point_spans_and_shapes():
    texts = ["😀Éan, 5km", "", "ÉAN 漢字"]
    tokens = tokenize(texts)
    token_texts = [texts[row][start:end] for row, start, end in zip(*tokens[:3])]
    assert token_texts == ["😀", "Éan", ",", "5", "km", "ÉAN", "漢", "字"]
    shapes = [
        SIGN,
        CAPITALISED,
        SIGN,
        DIGIT,
        LETTER,
        ALL_CAPITALS,
        IDEOGRAPH,
        IDEOGRAPH,
    ]
    assert tokens.shapes.tolist() == shapes
    assert tokens.hashes[1] == tokens.hashes[5] and len(set(tokens.hashes)) == 7


@given(st.lists(st.text("aAbé", min_size=1, max_size=7)), st.integers(1, 6))
def test_prefix_hashes_are_equal_iff_lowercase_prefixes_are_equal(words, prefix_length):
    prefix_hashes = tokenize(words, prefix_length).initials.tolist()
    prefixes = [word.lower()[:prefix_length] for word in words]
    assert (
        len(set(prefix_hashes))
        == len(set(prefixes))
        == len(set(zip(prefixes, prefix_hashes)))
    )


@given(st.lists(st.lists(st.integers(0, 5))))
def test_distinct_per_row_returns_sorted_unique_values(rows):
    counts = np.array([len(row) for row in rows], int)
    values, sizes = distinct_per_row(np.array(sum(rows, []), int), counts)
    assert values.tolist() == [value for row in rows for value in sorted(set(row))]
    assert sizes.tolist() == [len(set(row)) for row in rows]


@given(st.lists(st.integers(0, 20), unique=True), st.lists(st.integers(0, 30)))
def test_hash_index_finds_exactly_the_indexed_keys(keys, queries):
    query_indices, key_indices = HashIndex(np.array(keys, np.uint64)).find(
        np.array(queries, np.uint64)
    )
    expected = [
        (i, keys.index(value)) for i, value in enumerate(queries) if value in keys
    ]
    assert list(zip(query_indices, key_indices)) == expected
