"""Name similarity from 0 to 100: twice the matched characters as a percentage of the total length.

Spark has no longest common subsequence (LCS) function, so it is computed on executors with the
bit-parallel recurrence of Crochemore et al. (2001) and Hyyrö (2004). A list of names is packed into
one wide integer, so a string can be compared with all of them in a single pass.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def percent(match_length: int, total_length: int) -> int:
    """Convert a match length to a 0-100 score. Divides before scaling and rounds half to even."""
    return round(100 * (2 * match_length / total_length))


def lcs_similarity_scores(
    left: Sequence[str | None], right: Sequence[str | None]
) -> np.ndarray:
    """Return the LCS similarity of each pair of strings, or 0 if either is missing.

    The left strings are packed into one bit vector, and each step consumes one character of every
    right string. Pairs are sorted by descending right length, so active pairs always form a prefix.
    """
    order = sorted(range(len(left)), key=lambda i: -len(right[i] or ""))
    (left_points, left_lengths), (right_points, right_lengths) = (
        _to_code_points([side[i] or "" for i in order]) for side in (left, right)
    )
    lanes, byte_widths = _pack_texts(left_points, left_lengths)
    lanes = lanes.reshape(-1, 8)
    byte_ends = np.cumsum(byte_widths)
    right_offsets = np.cumsum(right_lengths) - right_lengths

    state = valid_mask = _bits_to_int(lanes >= 0)
    steps = np.arange(right_lengths.max(initial=0))
    for step, num_active in enumerate(np.searchsorted(-right_lengths, -steps)):
        chars = right_points[right_offsets[:num_active] + step].repeat(
            byte_widths[:num_active]
        )
        matches = state & _bits_to_int(lanes[: len(chars)] == chars[:, None])
        state = ((state + matches) | (state ^ matches)) & valid_mask

    lcs_lengths = _count_set_bits(
        state ^ valid_mask, len(lanes), byte_ends - byte_widths
    )
    scores = np.empty(len(order), np.int32)
    scores[order] = np.rint(
        100 * (2 * lcs_lengths / np.maximum(left_lengths + right_lengths, 1))
    )
    return scores


def similarity(left: Column | str, right: Column | str) -> Column:
    """Apply `lcs_similarity_scores` to two columns as a vectorized Arrow UDF."""

    def score(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        return pa.array(
            lcs_similarity_scores(left_batch.to_pylist(), right_batch.to_pylist())
        )

    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    return arrow_udf(score, "int").asNondeterministic()(left, right)


class LcsScorer:
    """Ranks a list of names by LCS similarity to a query string."""

    def __init__(self, names: Sequence[str]):
        self.names = names
        code_points, self._lengths = _to_code_points(names)
        lanes, byte_widths = _pack_texts(code_points, self._lengths)
        self._first_bytes = np.cumsum(byte_widths) - byte_widths
        self._size = int(byte_widths.sum())
        self._used = _bits_to_int(lanes >= 0)
        self._positions = {
            char: _bits_to_int(lanes == ord(char)) for char in set("".join(names))
        }

    def rank(
        self, text: str, top_k: int | None, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the `top_k` best names, breaking ties by lower index."""
        lcs_bits = _bit_parallel_lcs(self._positions, self._used, text)
        lcs_lengths = _count_set_bits(lcs_bits, self._size, self._first_bytes)
        scores = np.rint(100 * (2 * lcs_lengths / (self._lengths + len(text)))).astype(
            np.int32
        )
        candidates = np.flatnonzero(scores >= min_score)
        top_indices = candidates[np.argsort(-scores[candidates], kind="stable")[:top_k]]
        return top_indices, scores[top_indices]


class RatcliffObershelpScorer(LcsScorer):
    """Ranks names by Ratcliff-Obershelp similarity, like ``difflib`` without junk heuristics.

    The matching blocks form a common subsequence, so the LCS score is an upper bound. Names are
    scored in descending order of that bound, stopping once no remaining name can reach the top k.
    """

    def rank(
        self, text: str, top_k: int | None, min_score: int
    ) -> tuple[np.ndarray, np.ndarray]:
        indices, upper_bounds = super().rank(text, None, min_score)
        ranked: list[tuple[int, int]] = []
        for index, upper_bound in zip(indices.tolist(), upper_bounds.tolist()):
            if (
                top_k
                and len(ranked) >= top_k
                and (-upper_bound, index) > ranked[top_k - 1]
            ):
                break
            name = self.names[index]
            score = percent(_matching_blocks_length(text, name), len(text) + len(name))
            if score >= min_score:
                insort(ranked, (-score, index))
        top_matches = np.array(ranked[:top_k], np.int32).reshape(-1, 2)
        return top_matches[:, 1], -top_matches[:, 0]


def _bit_parallel_lcs(char_masks: Mapping[str, int], valid_mask: int, text: str) -> int:
    """Return a bit vector within `valid_mask` whose popcount per name is that name's LCS length."""
    state = valid_mask
    for char in text:
        matches = state & char_masks.get(char, 0)
        if matches:
            state = ((state + matches) | (state ^ matches)) & valid_mask
    return state ^ valid_mask


def _to_code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings and the length of each string."""
    lengths = np.array([len(text) for text in texts], np.int64)
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<i4"), lengths


def _pack_texts(
    code_points: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code point at each bit position (-1 for padding) and each string's byte width.

    Strings are byte-aligned with at least one padding bit, which stops carries between them.
    """
    byte_widths = lengths // 8 + 1
    pad_bits = 8 * byte_widths - lengths
    lanes = np.full(8 * byte_widths.sum(), -1, np.int32)
    lanes[
        np.arange(len(code_points)) + np.repeat(np.cumsum(pad_bits) - pad_bits, lengths)
    ] = code_points
    return lanes, byte_widths


def _count_set_bits(bits: int, num_bytes: int, byte_offsets: np.ndarray) -> np.ndarray:
    popcounts = np.bitwise_count(
        np.frombuffer(bits.to_bytes(num_bytes, "little"), np.uint8)
    )
    return np.add.reduceat(popcounts, byte_offsets, dtype=np.int64)


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _matching_blocks_length(text: str, name: str) -> int:
    """Sum the lengths of the longest common substring and, recursively, those on either side."""
    total, stack = 0, [(text, name)]
    while stack:
        left, right = stack.pop()
        start = size = 0
        for offset in range(len(left)):
            while (
                offset + size < len(left) and left[offset : offset + size + 1] in right
            ):
                start, size = offset, size + 1
        if size:
            right_start = right.index(left[start : start + size])
            remainders = (left[:start], right[:right_start]), (
                left[start + size :],
                right[right_start + size :],
            )
            stack += [pair for pair in remainders if all(pair)]
            total += size
    return total
