"""Deduplicate runs of consecutive lines across the corpus using winnowing.

In each window of lines, the line with the minimum hash is a fingerprint (Schleimer et al., 2003).
A window is a minimal run that meets the removal threshold, so two copies of such a run are
guaranteed to share a fingerprint. Only occurrences of duplicate fingerprints are joined and then
extended, in both directions, to the boundaries of the surrounding windows. Overlapping matches
combine into complete runs.

Occurrences are grouped and compared with the group's earliest one, never pairwise. A line that
appears in a third of all documents therefore costs linear work, and runs containing it are still
detected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from claimloom.llm.frames import (
    map_text_chunks,
    row_key,
    aggregate_for_join,
    select_texts,
    unique_column_name,
)
from claimloom.llm.hashing import to_list_array, hash_spans
from claimloom.llm.sieve import join_annotations, bloom_join
from claimloom.llm.tokens import encode_texts, split_words
from claimloom.session import store
from claimloom.sources.scratch import ScratchSpace

FINGERPRINT_SCHEMA = (
    "fingerprint long, doc_id long, row_key long, surroundings array<long>, "
    "windows array<struct<up: int, down: int, first: int, last: int>>"
)


@dataclass(frozen=True)
class RunThreshold:
    """Minimum size for removing a duplicate run: at least `lines` lines or `words` words."""

    lines: int = 3
    words: int = 50

    def __post_init__(self) -> None:
        if min(self.lines, self.words) < 1:
            raise ValueError(f"A run has at least one line and one word: {self}")

    def fingerprints(self, batch: pa.RecordBatch) -> dict:
        """Return each fingerprint with its surrounding line hashes and the windows that chose it."""
        rows, line_numbers, word_counts, hashes = _lines(batch["text"])
        starts, ends = self._windows(rows, word_counts)
        min_idx = starts.copy()
        for step in range(1, self.lines):
            candidate_idx = np.minimum(starts + step, ends)
            min_idx = np.where(
                hashes[candidate_idx] <= hashes[min_idx], candidate_idx, min_idx
            )

        order = np.argsort(min_idx, kind="stable")
        min_idx = min_idx[order]
        starts = starts[order]
        ends = ends[order]
        positions, offsets = np.unique(min_idx, return_index=True)
        bounds = [
            min_idx - starts,
            ends - min_idx,
            line_numbers[starts],
            line_numbers[ends],
        ]
        windows = pa.StructArray.from_arrays(bounds, ["up", "down", "first", "last"])
        context_idx = positions[:, None] + np.arange(1 - self.lines, self.lines)
        return {
            "fingerprint": hashes[positions].view(np.int64),
            "doc_id": batch["doc_id"].take(rows[positions]),
            "row_key": batch["row_key"].take(rows[positions]),
            "surroundings": to_list_array(hashes.take(context_idx, mode="clip")),
            "windows": pa.ListArray.from_arrays(
                np.append(offsets, len(min_idx)), windows
            ),
        }

    def _windows(
        self, rows: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return inclusive bounds of the shortest qualifying runs starting or ending at each line.

        Together, these windows cover any run that meets the threshold.
        """
        line_idx = np.arange(len(rows))
        cum_words = np.cumsum(word_counts)
        word_offsets = cum_words - word_counts
        forward_ends = np.minimum(
            line_idx + self.lines - 1,
            np.searchsorted(cum_words, word_offsets + self.words),
        )
        backward_starts = (
            np.searchsorted(word_offsets, cum_words - self.words, "right") - 1
        )
        backward_starts = np.maximum(line_idx - self.lines + 1, backward_starts)
        is_new = (backward_starts >= 0) & (
            forward_ends.take(backward_starts, mode="clip") != line_idx
        )
        starts = np.append(line_idx, backward_starts[is_new])
        ends = np.append(forward_ends, line_idx[is_new])
        within_doc = (ends < len(rows)) & (rows[starts] == rows.take(ends, mode="clip"))
        return starts[within_doc], ends[within_doc]


def drop_repeated_runs(
    docs: DataFrame, threshold: RunThreshold = RunThreshold()
) -> DataFrame:
    """Remove later copies of runs that meet `threshold`, adding zero-based `removed_lines`.

    Documents are ordered by id, nulls last. A run is also removed if it follows its first
    occurrence in the same document without overlapping it. Lines are split on line feeds and
    compared without leading or trailing whitespace. Blank lines are ignored when matching and are
    removed only from inside a run.

    No rows are dropped, although a text may become empty. Texts without duplicates, including
    nulls, are unchanged. Duplicate rows are treated as one document and get the same result. An
    existing `removed_lines` column is replaced.
    """
    texts = select_texts(docs, col("doc_id").cast("long"), row_key().alias("row_key"))
    with ScratchSpace(docs.sparkSession) as scratch:
        fingerprints = scratch.keep(
            map_text_chunks(texts, threshold.fingerprints, FINGERPRINT_SCHEMA)
        ).frame
        duplicates = (
            fingerprints.groupBy("fingerprint").count().filter(col("count") > 1)
        )
        occurrences = bloom_join(
            fingerprints, scratch.keep(duplicates.select("fingerprint")), "semi"
        )
        runs = scratch.keep(_extend_runs(occurrences, threshold)).frame
        lines = _find_later_copies(runs).select(
            "row_key", explode(sequence("first", "last")).alias("line")
        )
        removed_lines = sort_array(collect_set("line")).alias("lines")
        deletions = store(lines.groupBy("row_key").agg(removed_lines))

    annotated, annotation_col = join_annotations(docs, row_key(), deletions)
    lines_col = unique_column_name(annotated, "lines")
    removed_lines = col(annotation_col)["lines"]
    annotated = annotated.withColumn(
        lines_col, when(removed_lines.isNotNull(), split("text", "\n"))
    )
    remaining_lines = array_except(sequence(lit(0), size(lines_col) - 1), removed_lines)
    deduped_text = array_join(
        transform(remaining_lines, lambda line: col(lines_col)[line]), "\n"
    )
    output_columns = {
        "text": when(removed_lines.isNotNull(), deduped_text).otherwise(col("text")),
        "removed_lines": coalesce(removed_lines, array()),
    }
    return annotated.withColumns(output_columns).drop(annotation_col, lines_col)


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, line number, word count and hash of each non-blank line."""
    words = split_words(encode_texts(texts))
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == 0x0A)
    cum_words = np.searchsorted(words.starts, newlines)
    word_counts = np.diff(cum_words, prepend=0)
    non_blank = np.flatnonzero(word_counts)
    starts = words.starts[cum_words[non_blank] - word_counts[non_blank]]
    ends = words.ends[cum_words[non_blank] - 1]
    rows = np.searchsorted(words.text_offsets, starts, "right") - 1
    line_numbers = non_blank - np.searchsorted(newlines, words.text_offsets)[rows]
    return (
        rows,
        line_numbers,
        word_counts[non_blank],
        hash_spans(words.data, starts, ends),
    )


def _extend_runs(occurrences: DataFrame, threshold: RunThreshold) -> DataFrame:
    """Expand each occurrence to its windows; identical windows get the same `run` hash."""
    windows = occurrences.select("doc_id", "row_key", "surroundings", inline("windows"))
    lines_before = col("up")
    lines_after = col("down")
    run_hash = xxhash64(
        F.slice(
            "surroundings",
            threshold.lines - lines_before,
            lines_before + 1 + lines_after,
        )
    )
    return windows.select(run_hash.alias("run"), "doc_id", "row_key", "first", "last")


def _find_later_copies(runs: DataFrame) -> DataFrame:
    """Return the runs that start after their earliest occurrence ends."""
    doc_order = col("doc_id").isNull().alias("has_no_id"), "doc_id", "row_key"
    start, end = (
        struct(*doc_order, col(name).alias("line")) for name in ("first", "last")
    )
    earliest = aggregate_for_join(
        runs, ["run"], F.min(end).alias("earliest"), count("*").alias("copies")
    )
    return runs.join(earliest.filter(col("copies") > 1), "run").filter(
        start > col("earliest")
    )
