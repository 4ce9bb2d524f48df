"""Vectorised 64-bit hashing of words, lines and sliding windows over batches of texts."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the full contents of each span of `data`, eight bytes at a time."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix(chunks[starts] & BYTE_MASKS.take(lengths, mode="clip"))
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) >> 3
    byte_offsets = ranges(1, tail_counts) << 3
    tail_chunks = chunks[np.repeat(starts[long_spans], tail_counts) + byte_offsets]
    tail_chunks &= BYTE_MASKS.take(
        np.repeat(lengths[long_spans], tail_counts) - byte_offsets, mode="clip"
    )
    tail_chunks += byte_offsets.view(np.uint64) * GOLDEN_GAMMA
    hashes[long_spans] += np.diff(
        np.cumsum(mix(tail_chunks))[lengths_to_offsets(tail_counts)[1:] - 1],
        prepend=np.uint64(0),
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of `size` consecutive hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, size):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + num_windows]
    return mix(windows)


def distinct_per_row(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate consecutive rows of `counts` values; return the values and new sizes."""
    values = values.copy()
    offsets = lengths_to_offsets(counts)
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = values != np.roll(values, 1)
    is_first[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first)
    return values[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix of hashes to an Arrow array with one list of int64 values per row."""
    num_rows, num_columns = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1) * num_columns, matrix.ravel().view(np.int64)
    )


class HashIndex:
    """An immutable index of distinct hashes for bulk lookups."""

    SHIFT = 46

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._used_prefixes = np.zeros(1 << 64 - self.SHIFT, bool)
        self._used_prefixes[hashes >> self.SHIFT] = True

    def __len__(self) -> int:
        return len(self._sorted)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match in `hashes` and in the originally indexed array."""
        positions = np.flatnonzero(
            self._used_prefixes.take((hashes >> self.SHIFT).view(np.int64))
        )
        sorted_indices = np.searchsorted(self._sorted, hashes[positions])
        is_match = self._sorted.take(sorted_indices, mode="clip") == hashes[positions]
        return positions[is_match], self._order[sorted_indices[is_match]]
