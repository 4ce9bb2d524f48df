"""Shingling, MinHash sketches, and the size, signature and exact checks for candidate pairs."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, explode, lit, shiftrightunsigned

from claimloom.llm.frames import map_text_chunks
from claimloom.llm.hashing import (
    to_list_array,
    distinct_per_row,
    hash_spans,
    hash_windows,
    mix,
    lengths_to_offsets,
    ranges,
)
from claimloom.llm.tokens import encode_texts, split_words

# b-bit MinHash: signatures store four bits per minimum, sixteen per long (Li and König, 2010).
HASHES_PER_LONG = 16
# Probability that signature verification rejects a pair exactly at the similarity threshold.
VERIFICATION_ERROR_PROBABILITY = 1e-7

SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, digest_high long, digest_low long, "
    "buckets array<long>, signature array<long>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH that links documents with a shingle Jaccard similarity of at least `percent`.

    A pair with similarity s shares no bucket with probability `(1 - s ** band_size) ** bands`. With
    the defaults, that is one in a million at the threshold and six in a billion at 80 percent.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 36
    band_size: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and the percentage at most 100: {self}"
            )

    @property
    def minima(self) -> int:
        return self.bands * self.band_size

    def sketches(self, texts: DataFrame) -> DataFrame:
        """Compute each document's shingle count, set digest, per-band buckets and signature."""
        return map_text_chunks(texts, self._sketch, SKETCH_SCHEMA)

    def shingles(self, texts: DataFrame) -> DataFrame:
        """Return one `(doc_id, component, shingle)` row per distinct shingle of each document."""

        def compute_shingles(batch: pa.RecordBatch) -> dict:
            hashes, sizes = self._hashed_sets(batch["text"])
            shingle_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), hashes.view(np.int64)
            )
            return {
                "doc_id": batch["doc_id"],
                "component": batch["component"],
                "shingles": shingle_lists,
            }

        shingle_sets = map_text_chunks(
            texts, compute_shingles, "doc_id long, component long, shingles array<long>"
        )
        return shingle_sets.select(
            "doc_id", "component", explode("shingles").alias("shingle")
        )

    def is_enough[T: (int, Column)](
        self, overlap: T, size: T, other_size: T
    ) -> bool | Column:
        """Check whether sets of these sizes sharing `overlap` elements meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures match in enough positions to remain a candidate pair."""
        mismatches = lit(0)
        for index in range(math.ceil(self.minima / HASHES_PER_LONG)):
            bits = left[index].bitwiseXOR(right[index])
            bits = bits.bitwiseOR(shiftrightunsigned(bits, 2))
            bits = bits.bitwiseOR(shiftrightunsigned(bits, 1))
            mismatches += bit_count(bits.bitwiseAND(0x1111111111111111))
        return mismatches <= self._tolerated_differences()

    def confirmed(self, pairs: DataFrame) -> DataFrame:
        """Return the `(doc_id, other_id)` pairs that meet the exact Jaccard threshold.

        Similarity is computed on the unhashed shingles of `text` and `other_text`.
        """

        def verify_pairs(batch: pa.RecordBatch) -> dict:
            is_match = []
            cached_text = None
            other_shingles = set()
            for text, other_text in zip(
                encode_texts(batch["text"]), encode_texts(batch["other_text"])
            ):
                if other_text != cached_text:
                    cached_text = other_text
                    other_shingles = self._full_set(other_text)
                shingles = self._full_set(text)
                overlap = len(shingles & other_shingles)
                is_match.append(
                    overlap > 0
                    and self.is_enough(overlap, len(shingles), len(other_shingles))
                )
            return {
                name: batch[name].filter(is_match) for name in ("doc_id", "other_id")
            }

        return map_text_chunks(pairs, verify_pairs, "doc_id long, other_id long")

    def _full_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words = split_words([text.lower() for text in encode_texts(texts)])
        word_counts = np.diff(np.searchsorted(words.starts, words.text_offsets))
        # Zero-pad short texts so that their single shingle is hashed like any other window.
        offsets = lengths_to_offsets(np.maximum(word_counts, self.shingle_words))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[ranges(offsets[:-1], word_counts)] = hash_spans(
            words.data, words.starts, words.ends
        )
        window_counts = np.where(
            word_counts > 0, np.maximum(word_counts - self.shingle_words + 1, 1), 0
        )
        hashes = hash_windows(padded, self.shingle_words)[
            ranges(offsets[:-1], window_counts)
        ]
        return distinct_per_row(hashes, window_counts)

    def _sketch(self, batch: pa.RecordBatch) -> dict:
        hashes, sizes = self._hashed_sets(batch["text"])
        non_empty = np.flatnonzero(sizes)
        starts = lengths_to_offsets(sizes)[non_empty]
        digests = np.zeros((2, len(sizes)), np.uint64)
        digests[:, non_empty] = [
            np.add.reduceat(part, starts) for part in (hashes, mix(hashes))
        ]

        # Multiply-add hashing: with a random odd multiplier, the high bits form a universal family.
        hash_params = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (self.minima, 2), np.uint32
        )
        keys = hashes.astype(np.uint32)
        permuted = np.empty_like(keys)
        min_hashes = np.zeros((self.minima, len(sizes)), np.uint64)
        for row, (multiplier, increment) in zip(min_hashes, hash_params):
            np.add(
                np.multiply(keys, multiplier | 1, out=permuted), increment, out=permuted
            )
            row[non_empty] = np.minimum.reduceat(permuted, starts)

        salted_hashes = mix(
            min_hashes + (np.arange(self.minima, dtype=np.uint64) << 32)[:, None]
        ).T
        bit_offsets = 4 * (np.arange(self.minima, dtype=np.uint64) % HASHES_PER_LONG)
        nibbles = (salted_hashes & 15) << bit_offsets
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest_high": digests[0].view(np.int64),
            "digest_low": digests[1].view(np.int64),
            "buckets": to_list_array(self._sums_of(self.band_size, salted_hashes)),
            "signature": to_list_array(self._sums_of(HASHES_PER_LONG, nibbles)),
        }

    def _sums_of(self, width: int, matrix: np.ndarray) -> np.ndarray:
        return np.add.reduceat(matrix, np.arange(0, self.minima, width), axis=1)

    def _tolerated_differences(self) -> int:
        """Return the binomial quantile of signature mismatches for a pair at the threshold."""
        mismatch_prob = (1 - self.percent / 100) * 15 / 16
        pmf = np.ones(1)
        for _ in range(self.minima):
            pmf = np.convolve(pmf, [1 - mismatch_prob, mismatch_prob])
        return int(np.searchsorted(np.cumsum(pmf), 1 - VERIFICATION_ERROR_PROBABILITY))
