"""Normalise texts into templates by replacing numbers, names and units with typed slots."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from claimloom.llm.hashing import GOLDEN_GAMMA, HashIndex, mix, ranges
from claimloom.llm.tokens import CAPITALISED, DIGIT, SIGN, Tokens, tokenize

PLAIN, NUMBER, NAME, UNIT, PRONOUN = range(5)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half twice
"""
# Units of money, length, mass, volume, time and speed. Plurals ending in "s" also match.
UNIT_WORDS = """
    dollar cent euro pound rupee peso millimeter centimeter meter kilometer millimetre centimetre
    metre kilometre yard mile acre hectare milligram gram kilogram kilo ounce ton tonne lb
    milliliter liter millilitre litre gallon quart pint cup second minute hour day week month year
    degree
"""
UNIT_SYMBOLS = "$ € £ ¥ % ° yen percent mm cm m km inch inches foot feet ft mg g kg oz ml l mph kph"
# Gendered pronouns, which can change when a name is substituted.
PRONOUNS = "he she him her his hers himself herself"
# Common sentence-initial words, which are not treated as names when capitalised.
SENTENCE_STARTERS = """
    a after all an and are as assume at before but by calculate can compute consider determine did
    do does during each every find for from given how i if in is it its last let next now of on
    since so solve suppose that the their then there these they this to today we what when where
    which while who why with yesterday you
"""

# Vocabulary entries as (word, slot type, canonical form).
_SLOT_ENTRIES = [
    *((word, NUMBER, word) for word in NUMBER_WORDS.split()),
    *(
        (word + suffix, UNIT, word)
        for word in UNIT_WORDS.split()
        for suffix in ("", "s")
    ),
    *((word, UNIT, word) for word in UNIT_SYMBOLS.split()),
    *((word, PRONOUN, word) for word in PRONOUNS.split()),
    *((word, PLAIN, word) for word in SENTENCE_STARTERS.split()),
]
SLOT_WORD_INDEX = HashIndex(tokenize([word for word, _, _ in _SLOT_ENTRIES]).hashes)
SLOT_WORD_TYPES = np.array([slot_type for _, slot_type, _ in _SLOT_ENTRIES], np.uint8)
SLOT_VALUE_HASHES = tokenize([value for _, _, value in _SLOT_ENTRIES]).hashes


class TermSequences(NamedTuple):
    """Texts as term sequences: each term's row index, its hash, and whether it is a plain word.

    `values` holds the hash of each slot's value (odd for names, even for other types), or 0 for
    plain words and pronouns.
    """

    rows: np.ndarray
    terms: np.ndarray
    is_plain: np.ndarray
    values: np.ndarray


def literal_reading(tokens: Tokens) -> TermSequences:
    """Return the words and numbers as literal terms, ignoring case and punctuation."""
    word_idx = np.flatnonzero(tokens.shapes != SIGN)
    terms = tokens.hashes[word_idx]
    return TermSequences(
        tokens.rows[word_idx], terms, np.ones(len(word_idx), bool), np.zeros_like(terms)
    )


def template_reading(tokens: Tokens) -> TermSequences:
    """Return terms like `literal_reading`, but with each slot's value replaced by its type.

    A name is any capitalised word outside the vocabulary. Adjacent tokens of the same type are
    merged into one slot, such as `1,250.50`, `twenty-one` or `Mary Ann`.
    """
    types = np.zeros(len(tokens.rows), np.uint8)
    types[tokens.shapes == DIGIT] = NUMBER
    types[tokens.shapes == CAPITALISED] = NAME
    hashes = tokens.hashes.copy()
    matches, vocab_idx = SLOT_WORD_INDEX.find(hashes)
    types[matches], hashes[matches] = (
        SLOT_WORD_TYPES[vocab_idx],
        SLOT_VALUE_HASHES[vocab_idx],
    )

    typed_idx = np.flatnonzero(types)
    previous_idx = np.roll(typed_idx, 1)
    is_continuation = (
        (typed_idx > previous_idx)
        & (types[typed_idx] == types[previous_idx])
        & (tokens.rows[typed_idx] == tokens.rows[previous_idx])
        & (tokens.starts[typed_idx] <= tokens.ends[previous_idx] + 1)
    )
    slot_starts = np.flatnonzero(~is_continuation)
    position_in_slot = ranges(0, np.diff(slot_starts, append=len(typed_idx))).view(
        np.uint64
    )
    value_hashes = np.add.reduceat(
        mix(hashes[typed_idx] + position_in_slot * GOLDEN_GAMMA), slot_starts
    )

    slot_idx = typed_idx[slot_starts]
    values = np.zeros_like(hashes)
    values[slot_idx] = (value_hashes << 1 | (types[slot_idx] == NAME)) * (
        types[slot_idx] != PRONOUN
    )
    hashes[slot_idx] = types[slot_idx] * GOLDEN_GAMMA
    is_term = (tokens.shapes != SIGN) & (types == PLAIN)
    is_term[slot_idx] = True
    term_idx = np.flatnonzero(is_term)
    return TermSequences(
        tokens.rows[term_idx],
        hashes[term_idx],
        types[term_idx] == PLAIN,
        values[term_idx],
    )
