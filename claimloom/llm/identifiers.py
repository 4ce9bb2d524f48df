"""Detect PII by pattern matching and validation: emails, IP addresses, card and phone numbers.

Matches are leftmost and do not overlap within a kind. A match that fails validation is discarded,
and its substrings are not retried. Each search runs in time linear in the text length.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

# Tie-break order for spans with the same start. A "term" is a word that reveals another span.
SPAN_KINDS = ("email", "ip", "card", "phone", "term")

LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Every IP address, card and phone number lies within such a run, except for a leading plus sign.
NUMERIC_RUN_PATTERN = re.compile(r"[0-9][ ().0-9-]{6,}+")
IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NON_DIGIT_PATTERN = re.compile("[^0-9]")
# Maps a digit to the digit sum of its double, as the Luhn checksum does for every second digit.
LUHN_DOUBLING_TABLE = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A text span with code point offsets (end exclusive) and its normalised value."""

    kind: str
    start: int
    end: int
    value: str

    def order(self) -> tuple[int, int]:
        return self.start, SPAN_KINDS.index(self.kind)


def find_identifiers(text: str) -> list[Span]:
    """Return all identifiers in `text`, sorted by position. Different kinds may overlap."""
    spans = list(_find_emails(text))
    for numeric_run in NUMERIC_RUN_PATTERN.finditer(text):
        spans.extend(_numbers(text, *numeric_run.span()))
    return sorted(spans, key=Span.order)


def _find_emails(text: str) -> Iterator[Span]:
    """Scan outwards from each `@`; matching a local part at every position would be quadratic."""
    min_start = 0
    for domain in DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end(), text[start : domain.end()].lower())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    for match in IP_PATTERN.finditer(text, start, end):
        octets = [octet.lstrip("0") or "0" for octet in match[0].split(".")]
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets):
            yield Span("ip", *match.span(), ".".join(octets))
    for match in CARD_PATTERN.finditer(text, start, end):
        digits = NON_DIGIT_PATTERN.sub("", match[0])
        if 12 <= len(digits) <= 19 and _passes_luhn(digits):
            yield Span("card", *match.span(), digits)
    for match in PHONE_PATTERN.finditer(text, max(start - 1, 0), end):
        digits = NON_DIGIT_PATTERN.sub("", match[0])
        if 9 <= len(digits) <= 15:
            yield Span("phone", *match.span(), digits)


def _passes_luhn(digits: str) -> bool:
    return (
        sum(map(int, digits[-1::-2] + digits[-2::-2].translate(LUHN_DOUBLING_TABLE)))
        % 10
        == 0
    )
