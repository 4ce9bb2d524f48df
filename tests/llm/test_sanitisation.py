"""Tests for PII detection against reference regexes, and term redaction against hand-computed disclosures.

All names, addresses and numbers here are synthetic.
"""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import jobs
from claimloom.llm.identifiers import SPAN_KINDS, find_identifiers
from claimloom.llm.sanitisation import SanitisationPolicy, sanitise
from tests.llm.support import collect_by_doc_id, documents
from tests.support import assert_rows_equal


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_values = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        12 <= len(luhn_values) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_values) % 10 == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"a_@@..-- +()é٣\n01",
    "256",
    "0000",
    "1.2.",
    "a.b",
    "+1 ",
    "4111 1111",
    "555",
]


@settings(max_examples=1_500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=10, max_size=80).map("".join))
def test_identifiers_match_reference_regexes(text):
    expected = sorted(
        (match.start(), SPAN_KINDS.index(kind), match.end())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )
    assert [(*span.order(), span.end) for span in find_identifiers(text)] == expected


@pytest.mark.parametrize("unit", ["a", "1", "a@", "1.", "1 ", "+1(", "@a.b"])
def test_scans_repetitive_text_in_linear_time(unit):
    start_time = time.process_time()
    find_identifiers(unit * 200_000 + ".1.1.1")
    assert time.process_time() - start_time < 3


def build_corpus() -> list[tuple]:
    texts = [
        "The baker Quillon of Zembla: q@mail.example. Ask QUILLON." for _ in range(3)
    ]
    texts += ["The rare word xylo stands only twice beside 10.0.0.1"] * 2
    texts += ["The baker of the quiet quay will ask for nothing."] * 200
    return list(enumerate([*texts, "Zembla is lovely."]))


def test_generalises_or_removes_identifying_terms(spark, no_broadcast):
    texts = collect_by_doc_id(sanitise(documents(spark, build_corpus())), "text")
    # The prefix "qu" is common. Only four documents have the prefix "ze", so its disclosure is still 0.90.
    assert texts[0] == "The baker Qu* of [REMOVED]: [EMAIL]. Ask QU*."
    assert texts[3] == f"The {'[REMOVED] ' * 7}[IP]"
    assert all(texts[doc_id] == text for doc_id, text in build_corpus()[5:])


@pytest.mark.parametrize(
    ("policy", "expected"),
    [
        (
            SanitisationPolicy(max_disclosure=0.95),
            "The baker Qu* of Zembla: [EMAIL]. Ask QU*.",
        ),
        (
            SanitisationPolicy(taxonomy={"Zembla": "somewhere", "quay": "somewhere"}),
            "The baker Qu* of somewhere: [EMAIL]. Ask QU*.",
        ),
    ],
)
def test_policy_controls_threshold_and_generalisations(spark, policy, expected):
    assert (
        collect_by_doc_id(sanitise(documents(spark, build_corpus()), policy), "text")[0]
        == expected
    )


@pytest.mark.parametrize("mentions", [1, 2])
def test_sanitises_surname_cooccurring_with_rare_email(spark, mentions):
    texts = ["Ask Quillon at q@mail.example"] * mentions + ["Ask at the quay"] * 100
    expected = ["Ask Qu* at [EMAIL]"] * mentions + texts[mentions:]
    assert collect_by_doc_id(
        sanitise(documents(spark, enumerate(texts))), "text"
    ) == dict(enumerate(expected))


def test_counts_cooccurrence_regardless_of_distance_from_entity(spark):
    body = "the quay " * 50
    far_template = f"{{}} {body}{{}}"
    near_template = f"{body}{{}} {{}}"
    # Each duplicate row counts once, so only three of Zembla's nine documents have the email: too few to redact.
    templates = [(-1, f"{far_template} Zembla")] * 3 + [
        (-2, far_template),
        (-3, near_template),
    ]
    background_rows = list(enumerate([body] * 100 + ["Zembla"] * 6))
    raw_rows = [
        (doc_id, template.format("Quillon", "q@mail.example"))
        for doc_id, template in templates
    ]
    sanitised_rows = [
        (doc_id, template.format("Qu*", "[EMAIL]")) for doc_id, template in templates
    ]
    result = sanitise(documents(spark, raw_rows + background_rows))
    assert_rows_equal(result.select("doc_id", "text"), sanitised_rows + background_rows)


def test_sanitises_every_entry_in_long_email_list(spark, no_broadcast):
    email_list = "\n".join(
        f"{number}: m{number}@mail.example" for number in range(10_000, 30_000)
    )
    docs = documents(spark, enumerate([email_list, *["the quay"] * 100]))
    assert (
        collect_by_doc_id(sanitise(docs), "text")[0].split("\n")
        == ["[REMOVED]: [EMAIL]"] * 20_000
    )


def test_keeps_terms_when_entity_appears_in_every_document(spark):
    docs = documents(spark, [(doc_id, "Write to a@b.example") for doc_id in range(4)])
    assert_rows_equal(sanitise(docs).select("text"), [("Write to [EMAIL]",)] * 4)


def test_report_lists_overlapping_spans_with_code_point_offsets(spark, tmp_path):
    texts = ["😀 1.2.3.4@a.example +4111 1111 1117, 1.2.3.256", None]
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": texts}), tmp_path / "documents.parquet"
    )
    spans = "email:2:19,ip:2:9,phone:20:35,card:21:35"
    spans_digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans, "")
    )
    expected = [
        (1, 1, 1, 1, 1, spans_digest, spans, 0, "😀 [EMAIL] [PHONE], 1.2.3.256"),
        (2, 0, 0, 0, 0, empty_digest, "", 0, ""),
    ]
    assert_rows_equal(jobs.personal_data(spark, str(tmp_path)), expected)
