"""Tests for copied, reparameterised and merely similar benchmark items. Questions are synthetic."""

import random

import pytest

from claimloom.llm.decontamination import contamination_report, decontaminate
from claimloom.operators.literals import literal_table
from tests.llm.support import collect_by_doc_id, documents, random_text, words
from tests.support import assert_rows_equal, to_tuples

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market every morning, and {3} walks {4} {2} to the harbour. If {0} "
    "meets {3} at the fountain on {5} way home, how many {2} more has {0} walked than {3}?"
)
QUESTION = QUESTION_TEMPLATE.format("Nora", 3, "miles", "Ivan", 12, "her")
SHORT_QUESTION = "which river runs through the oldest quarter of town"
# Same template, but a different name in every slot makes it a different question.
INCONSISTENT_VARIANT = (
    "Ada walks 3 miles to the market every morning, and Bo walks 12 miles to the harbour. If Cy "
    "meets Di at the fountain on her way home, how many miles more has Ed walked than Flo?"
)
CASES = {
    "copied": (f"Homework for today.\n{QUESTION} Good luck!", 7, False),
    "shouted": (QUESTION.upper().replace(" ", "  ").replace(",", ""), 7, False),
    "half copied": (QUESTION[:85], 7, False),
    "refilled": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "1,250.5", "km", "Émile", "twenty-one", "his"
        ),
        7,
        True,
    ),
    "equal numbers": (
        QUESTION_TEMPLATE.format("Omar", 4, "yards", "Lena", 4, "his"),
        7,
        True,
    ),
    "one person for two": (
        QUESTION_TEMPLATE.format("Omar", 4, "km", "Omar", 9, "his"),
        None,
        None,
    ),
    "muddled": (
        INCONSISTENT_VARIANT.replace("3", "5").replace("12", "6").replace("her", "his"),
        None,
        None,
    ),
    "short item": (f"We asked: {SHORT_QUESTION}?", 9, False),
    "stock phrase": (
        "She goes to the market every morning, and Ivan walks with her.",
        None,
        None,
    ),
    "tiny item": ("yes or no", 10, False),
    "empty": ("", None, None),
    "null": (None, None, None),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (8, QUESTION),
        (7, QUESTION),
        (9, SHORT_QUESTION),
        (10, "yes or no"),
        (11, None),
        (None, ""),
    ]
    return literal_table(spark, items, "item_id long, text string")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(CASES.values())]
    )


@pytest.fixture(scope="module")
def verdicts(docs, benchmark):
    report = contamination_report(docs, benchmark).orderBy("doc_id")
    return dict(
        zip(
            CASES,
            to_tuples(report.select("contaminated", "item_id", "reparameterised")),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_report_classifies_contamination(verdicts, case):
    _, item_id, reparameterised = CASES[case]
    assert verdicts[case] == (item_id is not None, item_id, reparameterised)


def test_decontaminate_keeps_only_clean_documents(docs, benchmark, no_broadcast):
    clean_rows = [(text,) for text, item_id, _ in CASES.values() if item_id is None]
    assert_rows_equal(decontaminate(docs, benchmark).select("text"), clean_rows)
    assert decontaminate(docs, benchmark.limit(0)).count() == len(CASES)


def test_items_shorter_than_ngram_size_require_full_match(spark):
    items = [
        (1, "Who wrote the novel Pride and Prejudice?"),
        # Nine word and number tokens, but only six terms once normalized to a template.
        (2, "Mary Ann paid 1,250.50 for the boat"),
        (3, "xylophone"),
    ]
    cases = [
        ("A quiz: who wrote the novel Pride and Prejudice? Tell us.", 1, 1.0, False),
        ("Who wrote the novel War and Peace?", 1, 1.0, True),
        ("Who wrote the novel Pride and", None, None, None),
        ("Prejudice", None, None, None),
        ("They say Omar paid 90 for the boat.", 2, 1.0, True),
        ("She plays the XYLOPHONE.", 3, 1.0, False),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    report = contamination_report(
        docs, literal_table(spark, items, "item_id long, text string")
    )
    expected = [
        (doc_id, *expected_match) for doc_id, (_, *expected_match) in enumerate(cases)
    ]
    assert_rows_equal(
        report.select("doc_id", "item_id", "coverage", "reparameterised"), expected
    )


def test_detects_overlap_of_at_least_13_words_at_any_offset(spark):
    rng = random.Random(1)
    item_words = words(rng, 40)
    rows = [
        (
            length,
            " ".join([random_text(rng, 1_000 * length), *item_words[3 : 3 + length]]),
        )
        for length in range(20)
    ]
    benchmark = literal_table(
        spark, [(1, " ".join(item_words))], "item_id long, text string"
    )
    coverage = collect_by_doc_id(
        contamination_report(documents(spark, rows), benchmark), "coverage"
    )
    assert coverage == {
        length: length / 40 if length >= 13 else None for length in range(20)
    }
