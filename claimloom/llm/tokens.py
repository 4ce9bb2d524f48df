"""Batch tokenizers: ASCII whitespace splitting and Unicode-aware tokenization."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.hashing import GOLDEN_GAMMA, hash_spans, lengths_to_offsets

# Character classes. Characters of class IDEOGRAPH or higher form single-character tokens.
SPACE, LETTER, DIGIT, IDEOGRAPH, SIGN = range(5)
# A token's shape is its character class, or one of these if it starts with an uppercase letter.
CAPITALISED, ALL_CAPITALS = 5, 6
NUM_SHAPES = 7


def _classify_char(char: str) -> int:
    category = unicodedata.category(char)[0]
    if category in "LM":
        return IDEOGRAPH if unicodedata.east_asian_width(char) == "W" else LETTER
    return DIGIT if category == "N" else SPACE if char.isspace() else SIGN


CHAR_CLASS_TABLE = np.array(
    [_classify_char(chr(code_point)) for code_point in range(1 << 16)], np.uint8
)
LOWER_CASE_TABLE = np.array(
    [ord(chr(code_point).lower()[0]) for code_point in range(1 << 16)], np.uint16
)


class WordSpans(NamedTuple):
    """Concatenated, newline-terminated UTF-8 texts and the byte spans of their words."""

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Tokens(NamedTuple):
    """Parallel arrays of each token's text index, code point span in that text, hash and shape.

    `initials` holds a hash of the token's prefix. Both hashes are case-insensitive.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    shapes: np.ndarray
    initials: np.ndarray

    def at(self, positions: np.ndarray) -> Tokens:
        return Tokens(*(values[positions] for values in self))


def encode_texts(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts as UTF-8, substituting the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in encode_texts(texts)]


def split_words(texts: Sequence[bytes]) -> WordSpans:
    """Return the byte spans of words delimited by ASCII whitespace (0x09-0x0D and 0x20)."""
    data = b"\n".join([*texts, b""])
    byte_values = np.frombuffer(data, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return WordSpans(
        data,
        lengths_to_offsets([len(text) + 1 for text in texts]),
        boundaries[::2],
        boundaries[1::2],
    )


def tokenize(texts: Sequence[str], prefix_length: int = 2) -> Tokens:
    """Split texts into runs of letters, runs of digits, single ideographs and single symbols."""
    code_points = np.frombuffer(
        "\n".join([*texts, ""]).encode("utf-32-le"), "<u4"
    ).astype(np.intp)
    # Map code points outside the BMP into the surrogate range, which classifies them as SIGN.
    non_bmp = np.flatnonzero(code_points > 0xFFFF)
    code_points[non_bmp] = 0xD800 + code_points[non_bmp] % 0x800
    char_classes = CHAR_CLASS_TABLE.take(code_points)
    lowered = LOWER_CASE_TABLE.take(code_points)

    boundaries = np.flatnonzero(
        (np.diff(char_classes, prepend=np.uint8(SPACE)) != 0)
        | (char_classes >= IDEOGRAPH)
    )
    non_space = np.flatnonzero(char_classes.take(boundaries) != SPACE)
    starts = boundaries.take(non_space)
    ends = boundaries.take(non_space + 1)
    hashes = hash_spans(lowered.tobytes(), 2 * starts, 2 * ends)
    prefix_hashes = lowered.take(starts).astype(np.uint64)
    for offset in range(1, prefix_length):
        prefix_hashes *= GOLDEN_GAMMA
        prefix_hashes += lowered.take(starts + offset, mode="clip") * (
            starts + offset < ends
        )

    shapes = char_classes.take(starts)
    capitalised = np.flatnonzero(lowered.take(starts) != code_points.take(starts))
    last_indices = ends[capitalised] - 1
    shapes[capitalised] = np.where(
        lowered[last_indices] != code_points[last_indices], ALL_CAPITALS, CAPITALISED
    )

    text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    rows = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_offsets))
    )
    text_starts = text_offsets.take(rows)
    return Tokens(
        rows, starts - text_starts, ends - text_starts, hashes, shapes, prefix_hashes
    )
