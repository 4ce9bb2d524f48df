"""Detect documents that contain benchmark items, even with different numbers, names and units.

Items and documents are parsed into templates with typed slots, and their n-gram windows are joined
by hash. A match counts only if slot substitutions are consistent: each value in the item maps to
one value in the document, and distinct names stay distinct. Both sides are also matched literally,
so verbatim copies are detected regardless of case.

Documents are never shuffled for the search: a size-bounded Bloom filter drops nearly all their
windows map-side. Each remaining window is joined to every distinct item that contains it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_set,
    count_distinct,
    element_at,
    exists,
    flatten,
    least,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from claimloom.llm.frames import map_text_chunks, row_key, select_texts, text_or_empty
from claimloom.llm.hashing import to_list_array, hash_windows, lengths_to_offsets
from claimloom.llm.sieve import BloomFilter, join_annotations
from claimloom.llm.templates import literal_reading, template_reading
from claimloom.llm.tokens import decode_texts, tokenize
from claimloom.session import MaterializedFrame, store
from claimloom.sources.scratch import ScratchSpace

WINDOW_SCHEMA = "window long, owner long, is_template boolean, position int, terms int, slots array<long>"


@dataclass(frozen=True)
class OverlapRule:
    """Thresholds for deciding whether a document contains a benchmark item.

    Shared windows of `window` terms must cover at least `min_terms` terms of the item, or all of a
    shorter item. A template match is weaker evidence than a literal one, so it must also cover
    `template_share` of the item, using windows with at least `plain_words` non-slot words, and its
    fraction of non-conflicting slots must be at least `consistency`. An item shorter than `window`
    is treated as a single window of its own length.
    """

    window: int = 8
    min_terms: int = 13
    template_share: float = 0.5
    plain_words: int = 3
    consistency: float = 0.85

    def __post_init__(self) -> None:
        if not 0 < self.plain_words <= self.window <= self.min_terms:
            raise ValueError(
                f"Plain words, window and least terms must ascend from 1: {self}"
            )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best-covered item for each document.

    The item is described by `item_id`, `coverage` (the fraction of its terms matched) and
    `reparameterised` (whether any slot value differs); these are null for a clean document. If
    items tie or have identical text, the smallest id is reported. `benchmark` must have `item_id`
    and `text` columns. Items and documents with null text or no terms never match. Each row's
    result depends only on its text.
    """
    keys = docs.select("doc_id", row_key().alias("row_key"))
    annotated, match_col = join_annotations(
        keys, col("row_key"), _find_contaminated_docs(docs, benchmark, rule)
    )
    return annotated.select(
        "doc_id",
        col(match_col).isNotNull().alias("contaminated"),
        coalesce(col(match_col)["n_items"], lit(0)).alias("n_items"),
        *(f"{match_col}.{name}" for name in ("item_id", "coverage", "reparameterised")),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of `docs` that `contamination_report` flags as contaminated."""
    annotated, match_col = join_annotations(
        docs, row_key(), _find_contaminated_docs(docs, benchmark, rule)
    )
    return annotated.filter(col(match_col).isNull()).drop(match_col)


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> MaterializedFrame:
    """Return one row per contaminated document."""
    with ScratchSpace(docs.sparkSession) as scratch:
        items = benchmark.groupBy(text_or_empty().alias("text")).agg(
            F.min("item_id").alias("item_id")
        )
        items = scratch.keep(items.withColumn("owner", xxhash64("text"))).frame
        item_windows = map_text_chunks(
            items, partial(_windows, rule, range(1, rule.window), None), WINDOW_SCHEMA
        )
        item_windows = scratch.keep(
            item_windows.join(items.select("owner", "item_id"), "owner")
        )
        lengths_df = (
            item_windows.frame.select("terms")
            .filter(col("terms") < rule.window)
            .distinct()
        )
        short_lengths = [length for (length,) in lengths_df.collect()]

        texts = select_texts(docs, row_key().alias("owner"))
        doc_windows = map_text_chunks(
            texts,
            partial(_windows, rule, short_lengths, BloomFilter(item_windows, "window")),
            WINDOW_SCHEMA,
        )
        doc_windows = doc_windows.select(
            "window", struct("owner", "position", "slots").alias("doc")
        )
        matched_items = _find_matched_items(
            _group_alignments(doc_windows.join(item_windows.frame, "window")), rule
        )

        sort_key = struct(-col("coverage"), "reparameterised", "item_id")
        best_match = min_by(
            struct("item_id", "coverage", "reparameterised"), sort_key
        ).alias("best")
        contaminated = matched_items.groupBy("row_key").agg(
            count_distinct("owner").alias("n_items"), best_match
        )
        return store(contaminated.select("row_key", "n_items", "best.*"))


def _windows(
    rule: OverlapRule,
    short: Sequence[int],
    sieve: BloomFilter | None,
    piece: pa.RecordBatch,
) -> dict:
    """Extract literal and template windows, of full and `short` sizes, with their slot values.

    For documents, only windows that pass the Bloom filter `sieve` are returned. For benchmark
    items, `sieve` is None and a short window is returned only if it spans the whole item.
    """
    tokens = tokenize(decode_texts(piece["text"]))
    results = []
    for is_template, parse in ((False, literal_reading), (True, template_reading)):
        parsed = parse(tokens)
        lengths = np.bincount(parsed.rows, minlength=len(piece))
        for size in (*short, rule.window):
            windows = hash_windows(parsed.terms, size) ^ np.uint64(
                2 * size + is_template
            )
            starts = (
                np.arange(len(windows)) if sieve is None else sieve.passing(windows)
            )
            if sieve is None and size < rule.window:
                starts = starts[lengths[parsed.rows[starts]] == size]
            spans = starts[:, None] + np.arange(size)
            is_valid = parsed.rows[starts] == parsed.rows[spans[:, -1]]
            if is_template:
                is_valid &= parsed.is_plain[spans].sum(axis=1) >= rule.plain_words
            starts, spans = starts[is_valid], spans[is_valid]
            rows = parsed.rows[starts]
            positions = starts - lengths_to_offsets(lengths)[rows]
            template_flags = np.full(len(rows), is_template)
            slots = np.pad(parsed.values[spans], ((0, 0), (0, rule.window - size)))
            results.append(
                (windows[starts], rows, template_flags, positions, lengths[rows], slots)
            )

    windows, rows, template_flags, positions, term_counts, slots = map(
        np.concatenate, zip(*results)
    )
    return {
        "window": windows.view(np.int64),
        "owner": piece["owner"].take(rows),
        "is_template": template_flags,
        "position": positions,
        "terms": term_counts,
        "slots": to_list_array(slots),
    }


def _group_alignments(matches: DataFrame) -> DataFrame:
    """Group the matched windows that align an item at the same offset in a document.

    Each group has at most one window and one slot substitution per term of the item.
    """
    substitutions = transform(
        "slots",
        lambda value, index: struct(
            (col("position") + index).alias("position"),
            value.alias("was"),
            col("doc.slots")[index].alias("now"),
        ),
    )
    aligned = matches.select(
        col("doc.owner").alias("row_key"),
        (col("doc.position") - col("position")).alias("offset"),
        F.filter(substitutions, lambda filling: filling["was"] != 0).alias("fillings"),
        *("owner", "item_id", "is_template", "terms", "position"),
    )
    return aligned.groupBy(
        "row_key", "owner", "item_id", "is_template", "terms", "offset"
    ).agg(
        collect_set("position").alias("starts"),
        _collect_sorted_union("fillings").alias("fillings"),
    )


def _find_matched_items(alignments: DataFrame, rule: OverlapRule) -> DataFrame:
    """Aggregate consistent alignments per document and item, and keep those that meet `rule`."""
    substitutions = col("fillings")
    with_values = alignments.withColumns(
        {"old_values": substitutions["was"], "new_values": substitutions["now"]}
    )
    num_conflicts = F.size(F.filter(substitutions, _has_slot_conflict))
    consistent = with_values.filter(
        num_conflicts <= (1 - rule.consistency) * F.size(substitutions)
    )

    window_size = least("terms", lit(rule.window))
    covered_positions = flatten(
        transform("starts", lambda start: sequence(start, start + window_size - 1))
    )
    has_changed_slot = exists(
        substitutions, lambda filling: filling["was"] != filling["now"]
    )
    totals = consistent.groupBy(
        "row_key", "owner", "item_id", "is_template", "terms"
    ).agg(
        F.size(_collect_sorted_union(array_distinct(covered_positions))).alias(
            "covered"
        ),
        F.max(has_changed_slot).alias("reparameterised"),
    )
    totals = totals.withColumn("coverage", col("covered") / col("terms"))
    return totals.filter(
        (col("covered") >= least("terms", lit(rule.min_terms)))
        & (~col("is_template") | (col("coverage") >= rule.template_share))
    )


def _has_slot_conflict(filling: Column) -> Column:
    """Check for a conflict with the first mapping from the old value or, for names, to the new."""
    old_values = col("old_values")
    new_values = col("new_values")
    expected_new = element_at(
        new_values, array_position(old_values, filling["was"]).cast("int")
    )
    expected_old = element_at(
        old_values, array_position(new_values, filling["now"]).cast("int")
    )
    is_name = filling["was"].bitwiseAND(1) == 1
    return (filling["now"] != expected_new) | (
        is_name & (filling["was"] != expected_old)
    )


def _collect_sorted_union(array_col: Column | str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(array_col))))
