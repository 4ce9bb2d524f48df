"""Tests for line deduplication against a brute-force lookup of every run of lines."""

import random

import pytest

from claimloom.llm.line_dedup import RunThreshold, drop_repeated_runs
from tests.llm.support import documents, random_text
from tests.support import assert_rows_equal, to_tuples


def brute_force_line_dedup(
    rows: list[tuple], threshold: RunThreshold
) -> dict[int, tuple]:
    first_seen, results = {}, {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [(i, line.strip()) for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                indices, run = zip(*non_blank[start:end])
                is_long = (
                    len(run) >= threshold.lines
                    or len(" ".join(run).split()) >= threshold.words
                )
                if is_long and first_seen.setdefault(run, (doc_id, indices[-1])) < (
                    doc_id,
                    indices[0],
                ):
                    removed.update(indices)
        results[doc_id] = sorted(removed), [
            line for i, line in non_blank if i not in removed
        ]
    return results


@pytest.mark.parametrize(
    "rule", [RunThreshold(), RunThreshold(lines=1), RunThreshold(lines=6, words=31)]
)
def test_removes_only_later_occurrences_of_long_runs(spark, no_broadcast, rule):
    rng = random.Random(1)
    line_pool = [
        random_text(rng, word_count)
        for word_count in (1, 1, 2, 3, 5, 8, 20, 25, 30, 49, 50, 80)
    ]
    line_pool += ["", " ", f" {line_pool[0]}\r"]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randrange(16))))
        for doc_id in rng.sample(range(-500, 500), 150)
    ]
    actual = {}
    for doc_id, text, _, removed in to_tuples(
        drop_repeated_runs(documents(spark, rows), rule)
    ):
        lines = dict(rows)[doc_id].split("\n")
        assert text == "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        remaining = [line.strip() for line in text.split("\n") if line.strip()]
        actual[doc_id] = [i for i in removed if lines[i].strip()], remaining
    assert actual == brute_force_line_dedup(rows, rule)


def test_matches_hand_computed_examples(spark):
    passage = random_text(random.Random(2), 51)
    cases = [
        (1, "menu\nx\ny", "menu\nx\ny"),
        (2, f"a\nmenu\nb\n{passage}", f"a\nmenu\nb\n{passage}"),
        (2, f"a\nmenu\nb\n{passage}", f"a\nmenu\nb\n{passage}"),
        (3, "new\na\n\nmenu\r\nb\n\nend", "new\n\nend"),
        (4, f"menu\nb\nown\n{passage}", "menu\nb\nown"),
        (5, "\n".join("zzzzzzz"), "z\nz\nz"),
        (6, None, None),
        (None, "menu\nx\ny", ""),
    ]
    deduped_df = drop_repeated_runs(documents(spark, [case[:2] for case in cases]))
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(doc_id, expected) for doc_id, _, expected in cases],
    )
