"""Signatures for similarity joins: near-duplicate texts are guaranteed to share at least one.

A minimum score bounds the number of character insertions and deletions between two texts. This
*edit budget* is derived from the length of the shorter text.

* Short texts use deletion signatures. The alphabet is partitioned into a few more groups than the
  budget. Each edit affects one group, so some groups are unaffected, and both texts are identical
  once the other groups' characters are deleted. The remaining subsequences draw on every word, so a
  common surname does not produce a large bucket.
* Long texts use segment signatures, because the alphabet is too small for their budgets. Of
  budget + 1 disjoint segments of the shorter text, at least one is unedited and appears at nearly
  the same position in the longer text.

Signatures become less selective as the budget grows. For budgets of `WIDE_BUDGET` or more, they also
carry a bitmap (``tally``) of the text's characters and bigrams, and two texts become a candidate
pair only if their bitmaps are also within the budget.

Selectivity drops with the minimum score; the signatures are designed for scores of about 90 and up.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_position,
    bit_count,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimloom.operators.columns import pushdown_barrier
from claimloom.operators.literals import literal_table
from claimloom.session import MaterializedFrame, get_task_count

MIN_SUPPORTED_SCORE = 75
# Edit budgets for which deletion signatures are generated; budgets in between are rounded up.
SHORT_EDIT_BUDGETS = (*range(10), 11, 13)
MAX_SHORT_EDIT_BUDGET = SHORT_EDIT_BUDGETS[-1]
# From this budget on, two kept groups cannot distinguish names and four yield too many signatures.
WIDE_BUDGET, WIDE_KEPT_GROUPS = 10, 3
LETTER_LONGS, PAIR_LONGS = 4, 8
ALPHABET_SIZE = 128
KEPT_GROUPS = (2, 3, 4)
# Measured on personal names: each kept character reduces the bucket size by about this factor.
SELECTIVITY = 5
TEXTS_PER_BUNDLE = 64
TEXTS_PER_TASK = 2_000


class EditTolerance:
    """Bounds on the insertions and deletions allowed by a minimum similarity score."""

    def __init__(self, min_score: int):
        if not MIN_SUPPORTED_SCORE <= min_score <= 100:
            raise ValueError(
                f"min_score must lie between {MIN_SUPPORTED_SCORE} and 100."
            )
        self.min_score = min_score
        # Edits per 200 characters of combined length; a score 0.5 below the minimum may round up to it.
        self._slack = 201 - 2 * min_score
        self.chars_per_edit = (200 - self._slack) / (2 * self._slack)

    def edits(self, total_length: Column) -> Column:
        """Return the maximum edits allowed between two texts with this combined length."""
        return floor(total_length * self._slack / 200)

    def budget(self, length: Column) -> Column:
        """Return the maximum edits allowed between a text and any match of equal or greater length."""
        return floor(length * (2 * self._slack) / (200 - self._slack))

    def shortest_partner(self, length: Column) -> Column:
        return ceil(length * (200 - self._slack) / (200 + self._slack))


def generate_signatures(
    texts_with_ids: MaterializedFrame, block: Sequence[str], tolerance: EditTolerance
) -> DataFrame:
    """Generate rows of ``bucket``, ``no``, ``length``, ``place``, ``tally`` and ``as_shorter``.

    `texts_with_ids` must have the columns ``text``, ``no`` (the text ID) and `block`. A text joins
    with shorter matches in any of its buckets, and with longer ones only where ``as_shorter`` is true.
    """
    char_counts = _get_char_frequencies(texts_with_ids.frame) or {" ": 1}
    kept = _choose_kept_group_count(
        max(texts_with_ids.rows, 1), sum(char_counts.values()), tolerance
    )
    texts = texts_with_ids.frame.select(
        "no",
        "text",
        F.length("text").cast("long").alias("length"),
        xxhash64(lit(0), *block).alias("block"),
    )
    texts = _add_char_bitmap(texts, tolerance.budget(col("length")) >= WIDE_BUDGET)
    num_tasks = get_task_count(texts.sparkSession, texts_with_ids.rows / TEXTS_PER_TASK)
    return _build_deletion_signatures(
        texts, char_counts, kept, tolerance, num_tasks
    ).union(_build_segment_signatures(texts, tolerance))


def bitmaps_within_distance(bitmap: Column, other: Column, max_edits: Column) -> Column:
    """Check whether two bitmaps are consistent with at most `max_edits` insertions and deletions.

    An edit flips one character bit and at most three bigram bits. True if either bitmap is null.
    """
    bit_diffs = [
        bit_count(bitmap[i].bitwiseXOR(other[i]))
        for i in range(LETTER_LONGS + PAIR_LONGS)
    ]
    char_distance = sum(bit_diffs[:LETTER_LONGS])
    bigram_distance = sum(bit_diffs[LETTER_LONGS:])
    return (
        bitmap.isNull()
        | other.isNull()
        | ((char_distance <= max_edits) & (bigram_distance <= 3 * max_edits))
    )


def _get_char_frequencies(texts: DataFrame) -> dict[str, int]:
    """Count the most frequent characters. The counts affect bucket sizes but never the result."""
    counts = (
        texts.select(explode(split("text", "")).alias("char")).groupBy("char").count()
    )
    return dict(counts.orderBy(desc("count"), "char").limit(ALPHABET_SIZE).collect())


def _choose_kept_group_count(
    text_count: int, char_count: int, tolerance: EditTolerance
) -> int:
    """Return the fewest character groups a signature must keep to distinguish `text_count` texts."""
    avg_length = char_count / text_count
    budget = avg_length / tolerance.chars_per_edit
    required_chars = math.log(text_count, SELECTIVITY)
    sufficient_counts = (
        kept
        for kept in KEPT_GROUPS
        if avg_length * kept / (budget + kept) >= required_chars
    )
    return next(sufficient_counts, KEPT_GROUPS[-1])


def _build_deletion_signatures(
    texts: DataFrame,
    char_counts: dict[str, int],
    kept: int,
    tolerance: EditTolerance,
    num_tasks: int,
) -> DataFrame:
    """Build signatures for pairs whose shorter text has a budget up to `MAX_SHORT_EDIT_BUDGET`."""
    deletions = []
    for budget in SHORT_EDIT_BUDGETS:
        groups = _partition_alphabet(
            char_counts, budget + (kept if budget < WIDE_BUDGET else WIDE_KEPT_GROUPS)
        )
        deletions += [
            (budget, "".join(deleted_groups))
            for deleted_groups in combinations(groups, budget)
        ]
    deletions_df = literal_table(
        texts.sparkSession, deletions, "budget int, left_out string"
    )
    max_budget = _round_up_budget(tolerance.budget(col("length")))
    min_budget = tolerance.budget(tolerance.shortest_partner(col("length")))
    budgets = F.filter(
        lit(list(SHORT_EDIT_BUDGETS)),
        lambda budget: budget.between(min_budget, max_budget),
    )
    # Removing rare characters from both texts cannot increase their edit distance.
    rare_char_pattern = (
        "[^" + "".join(rf"\x{{{ord(char):x}}}" for char in char_counts) + "]"
    )
    # `translate` rebuilds its lookup table whenever `left_out` changes, so process texts in batches.
    batches = (
        texts.filter(min_budget <= MAX_SHORT_EDIT_BUDGET)
        .withColumn("text", regexp_replace("text", rare_char_pattern, ""))
        .withColumn("bundle", floor(col("no") / TEXTS_PER_BUNDLE))
        .withColumn("budget", explode(budgets))
        .repartition(num_tasks, "budget", "bundle")
        .groupBy("budget", "bundle")
        .agg(collect_list(struct(*texts.columns)).alias("texts"))
    )
    exploded = batches.join(broadcast(deletions_df), "budget").select(
        "budget", "left_out", inline("texts")
    )
    subsequence = call_function("translate", col("text"), col("left_out"), lit(""))
    bucket = xxhash64("block", "budget", "left_out", subsequence)
    return _select_signature_columns(
        exploded, bucket, place=lit(0), as_shorter=col("budget") == max_budget
    )


def _round_up_budget(budget: Column) -> Column:
    """Round `budget` up to the nearest of `SHORT_EDIT_BUDGETS`, leaving larger budgets unchanged."""
    rounded_budgets = [
        min(b for b in SHORT_EDIT_BUDGETS if b >= n)
        for n in range(MAX_SHORT_EDIT_BUDGET + 1)
    ]
    return coalesce(get(lit(rounded_budgets), budget.cast("int")), budget)


def _partition_alphabet(char_counts: dict[str, int], group_count: int) -> list[str]:
    """Partition the alphabet into groups of roughly equal total frequency."""
    groups = [""] * group_count
    weights = [0] * group_count
    for char, count in char_counts.items():
        min_index = weights.index(min(weights))
        groups[min_index] += char
        weights[min_index] += count
    return groups


def _build_segment_signatures(texts: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Build signatures for pairs whose shorter text has a budget above `MAX_SHORT_EDIT_BUDGET`."""
    # Sized so that even the shortest eligible text contains budget + 1 disjoint segments.
    segment_length = int(
        tolerance.chars_per_edit
        * (MAX_SHORT_EDIT_BUDGET + 1)
        / (MAX_SHORT_EDIT_BUDGET + 2)
    )
    budget = tolerance.budget(col("length"))
    position = col("place")
    ngrams = regexp_extract_all("text", lit(f"(?s)(?=(.{{{segment_length}}}))."))
    segments = texts.filter(budget > MAX_SHORT_EDIT_BUDGET).select(
        "no", "length", "block", "tally", posexplode(ngrams).alias("place", "piece")
    )
    is_disjoint_segment = (position % segment_length == 0) & (
        position <= budget * segment_length
    )
    return _select_signature_columns(
        segments, xxhash64("block", "piece"), position, as_shorter=is_disjoint_segment
    )


def _add_char_bitmap(texts: DataFrame, condition: Column) -> DataFrame:
    """Add the ``tally`` bitmap where `condition` holds: character bits followed by bigram bits.

    Characters map to classes of one byte each, and the nth occurrence of a class toggles bit
    n modulo 8. Each bigram sets one bit, chosen by its hash.
    """
    code_points = when(condition, transform(split("text", ""), F.ascii))
    char_classes = sort_array(
        transform("points", lambda code_point: code_point % (8 * LETTER_LONGS))
    )
    char_bits = transform(
        "classes",
        lambda char_class, i: 8 * char_class
        + (i + 1 - array_position("classes", char_class)) % 8,
    )
    bigram_hashes = zip_with(
        "points", F.slice("points", 2, size("points")), lambda a, b: F.hash(a, b)
    )
    bigram_bits = transform(
        bigram_hashes,
        lambda bigram_hash: 64 * LETTER_LONGS + pmod(bigram_hash, 64 * PAIR_LONGS),
    )

    def pack_word(word_index: Column) -> Column:
        word_bits = F.filter("bits", lambda bit: floor(bit / 64) == word_index)
        zero, one = (lit(value).cast("long") for value in (0, 1))
        offsets = transform(word_bits, lambda bit: (bit % 64).cast("int"))
        masks = transform(
            offsets, lambda offset: call_function("shiftleft", one, offset)
        )
        return aggregate(masks, zero, lambda acc, mask: acc.bitwiseXOR(mask))

    word_indices = lit(list(range(LETTER_LONGS + PAIR_LONGS)))
    return (
        texts.withColumn("points", code_points)
        .withColumn("classes", char_classes)
        .withColumn(
            "bits", pushdown_barrier(concat(char_bits, array_distinct(bigram_bits)))
        )
        .select(
            *texts.columns,
            when(condition, transform(word_indices, pack_word)).alias("tally"),
        )
    )


def _select_signature_columns(
    texts: DataFrame, bucket: Column, place: Column, as_shorter: Column
) -> DataFrame:
    columns = {"bucket": bucket, "place": place, "as_shorter": as_shorter}
    return texts.withColumns(columns).select("no", "length", "tally", *columns)
