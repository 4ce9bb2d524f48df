"""Tests for exact deduplication, including texts that only the final comparison distinguishes."""

import pytest

from claimloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.support import documents
from tests.support import assert_rows_equal

LONG_TEXT = "é" * 200_000
ROWS = [
    *((1, LONG_TEXT + "a"), (2, LONG_TEXT + "b"), (3, LONG_TEXT + "a")),
    *((4, "abc"), (5, "abC"), (6, "abc "), (7, None), (8, "")),
    *((9, "twice"), (9, "twice"), (None, "twice"), (None, "nameless")),
]


@pytest.mark.parametrize("prefix", [1, 256])
def test_only_identical_texts_are_grouped(spark, no_broadcast, prefix):
    expected = [
        *((1, 3, 2, False), (2, 2, 1, True), (3, 3, 2, True)),
        *(
            (4, 4, 1, True),
            (5, 5, 1, True),
            (6, 6, 1, True),
            (7, 8, 2, False),
            (8, 8, 2, True),
        ),
        *((9, 9, 3, True), (9, 9, 3, True), (None, 9, 3, False), (None, None, 1, True)),
    ]
    assert_rows_equal(exact_duplicate_groups(documents(spark, ROWS), prefix), expected)


def test_deduplicates_by_text_and_keeps_rows_with_null_id(spark):
    deduplicated_df = drop_exact_duplicates(documents(spark, ROWS)).select("doc_id")
    assert_rows_equal(
        deduplicated_df, [(doc_id,) for doc_id in (2, 3, 4, 5, 6, 8, 9, None, None)]
    )
