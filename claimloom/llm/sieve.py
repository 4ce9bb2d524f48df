"""A size-bounded Bloom filter, and joins that use it to avoid shuffling most documents.

The filter is only an optimisation: it has no false negatives, and an exact join follows it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from claimloom.llm.frames import unique_column_name
from claimloom.session import MaterializedFrame

# Maximum filter size in 64-bit words (8 MB), regardless of the number of keys.
MAX_WORDS = 1 << 20
# Above this many keys, the false positive rate is too high for filtering to be worth a scan.
USEFUL_KEYS = 16 * MAX_WORDS
# Each key sets three bits in one word, selected by the six-bit hash fields at these offsets.
BIT_FIELD_OFFSETS = (0, 6, 12)


class BloomFilter:
    """A broadcast Bloom filter over a column of 64-bit hashes, for use inside Arrow tasks."""

    def __init__(self, table: MaterializedFrame, hash_col: str):
        words = np.zeros(_filter_word_count(table), np.int64)
        nonzero_words = _build_filter_words(table, col(hash_col)).toArrow()
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        self._words = table.frame.sparkSession.sparkContext.broadcast(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the table."""
        words = self._words.value
        hashes = hashes.view(np.int64)
        probed_words = words.take((hashes >> 32) & (len(words) - 1))
        indices = np.flatnonzero(probed_words != 0)
        for offset in BIT_FIELD_OFFSETS:
            bit = (hashes[indices] >> offset) & 63
            indices = indices[(probed_words[indices] >> bit) & 1 == 1]
        return indices


def with_bloom_flag(
    rows: DataFrame, key: Column, table: MaterializedFrame
) -> tuple[DataFrame, str]:
    """Flag rows whose `key` may be in `table`'s first column; return the result and flag name."""
    flag_col = unique_column_name(rows, "passes")
    words = _build_filter_words(table, xxhash64(table.frame[0].cast("long")))
    word_index, mask = _word_index_and_mask(
        xxhash64(key.cast("long")), _filter_word_count(table)
    )
    word_structs = broadcast(words.select(struct("*").alias(flag_col)))
    joined = rows.join(word_structs, word_index == col(flag_col)["word"], "left")
    return (
        joined.withColumn(
            flag_col, col(flag_col)["bits"].bitwiseAND(mask).eqNullSafe(mask)
        ),
        flag_col,
    )


def bloom_join(
    rows: DataFrame, table: MaterializedFrame, how: str = "inner"
) -> DataFrame:
    """Inner or semi join `rows` on the first column of `table`, optimised for few matches.

    Most non-matching rows are filtered out before the shuffle.
    """
    key = table.frame.columns[0]
    if table.may_broadcast():
        return rows.join(broadcast(table.frame), key, how)
    if table.rows <= USEFUL_KEYS:
        rows, flag_col = with_bloom_flag(rows, col(key), table)
        rows = rows.filter(flag_col).drop(flag_col)
    return rows.join(table.frame.hint("merge"), key, how)


def join_annotations(
    docs: DataFrame, key: Column, annotations: MaterializedFrame
) -> tuple[DataFrame, str]:
    """Left join `annotations` to `docs` as a struct column; return the result and column name.

    The first column of `annotations` is its unique join key. Unmatched documents get a null
    struct, and most of them skip the shuffle.
    """
    annotation_col = unique_column_name(docs, "note")
    structs = annotations.frame.select(struct("*").alias(annotation_col))
    join_condition = key == col(annotation_col)[annotations.frame.columns[0]]
    if annotations.may_broadcast() or not annotations.rows:
        return docs.join(broadcast(structs), join_condition, "left"), annotation_col
    if annotations.rows > USEFUL_KEYS:
        return docs.join(structs.hint("merge"), join_condition, "left"), annotation_col
    flagged, flag_col = with_bloom_flag(docs, key, annotations)
    joined = (
        flagged.filter(flag_col)
        .drop(flag_col)
        .join(structs.hint("merge"), join_condition, "left")
    )
    unmatched = (
        flagged.filter(~col(flag_col))
        .drop(flag_col)
        .withColumn(annotation_col, lit(None))
    )
    return joined.union(unmatched), annotation_col


def _build_filter_words(table: MaterializedFrame, hashes: Column) -> DataFrame:
    word_index, mask = _word_index_and_mask(hashes, _filter_word_count(table))
    return table.frame.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))


def _filter_word_count(table: MaterializedFrame) -> int:
    return min(MAX_WORDS, max(1 << 16, 1 << (table.rows // 8).bit_length()))


def _word_index_and_mask(hashes: Column, words: int) -> tuple[Column, Column]:
    mask = lit(0).cast("long")
    for offset in BIT_FIELD_OFFSETS:
        bit = shiftright(hashes, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))
    return shiftright(hashes, 32).bitwiseAND(words - 1), mask
