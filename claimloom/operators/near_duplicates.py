"""Find nearly equal texts in one table without comparing all pairs, and without losing any.

Only texts that share a signature are scored; see `claimloom.operators.signatures`. Just the texts'
numbers go through that large join, and crowded buckets are split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
)

from claimloom.functions.similarity import similarity
from claimloom.operators.balancing import FAN_OUT_SLICE_ROWS, skew_join
from claimloom.operators.columns import pushdown_barrier
from claimloom.operators.graphs import connected_components
from claimloom.operators.signatures import (
    TEXTS_PER_TASK,
    EditTolerance,
    generate_signatures,
    bitmaps_within_distance,
)
from claimloom.session import MaterializedFrame, store, get_task_count

# Up to this many texts are cheaper to compare with each other than to treat in a cleverer way.
SMALL_BUCKET = 256
PAIRS_PER_TASK = 20_000
# Beyond this many allowed edits, scoring a pair is quicker than testing it first.
PREFILTER_MAX_EDITS = 64


def find_similar_pairs(
    df: DataFrame, column: str, min_score: int, block: Sequence[str] = ()
) -> DataFrame:
    """Every two different values of `column` within one `block` that score `min_score` or more.

    Returns the block columns, ``text_a`` below ``text_b``, and ``similarity``. Rows with an empty
    text or a null in the text or block take no part.
    """
    tolerance = EditTolerance(min_score)
    texts = _distinct_texts(df, column, block)
    if not block:
        return _score_and_filter_pairs(
            _signature_candidates(texts, block, tolerance), tolerance
        )

    sizes = texts.groupBy(*block).agg(count("*").alias("_size")).filter("_size > 1")
    sized = store(skew_join(texts, sizes, block))
    is_small = col("_size") <= SMALL_BUCKET
    small = sized.view(lambda rows: rows.filter(is_small).drop("_size"))
    large = sized.frame.filter(~is_small).drop("_size")
    pairs = _small_block_candidates(small, block, tolerance)
    if not large.isEmpty():
        pairs = pairs.unionByName(_signature_candidates(large, block, tolerance))
    return _score_and_filter_pairs(pairs, tolerance)


def cluster_similar_texts(df: DataFrame, column: str, min_score: int) -> DataFrame:
    """Add ``component``: one text that stands for all that chains of near matches connect.

    The countless variants of one common text are nearly all alike, and connecting them needs none
    of those pairs. In a crowded bucket every text is first compared with one lead; the texts
    which that connects are then no longer compared with each other.
    """
    tolerance = EditTolerance(min_score)
    numbered = _assign_ids(_distinct_texts(df, column, ()))
    signatures = store(generate_signatures(numbered, (), tolerance))
    buckets = signatures.frame.groupBy("bucket").agg(
        F.min("no").alias("no"), count("*").alias("size")
    )
    leads = store(buckets.filter(col("size") > SMALL_BUCKET).drop("size"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _score_and_filter_pairs(
            _with_texts(pairs, numbered, (), tolerance), tolerance
        )

    if leads.rows == 0:
        links = confirmed(_join_buckets(signatures.frame, signatures, tolerance))
    else:
        lead_numbers = leads.view(lambda rows: rows.toDF("bucket", "short_no"))
        spokes = skew_join(
            _prefix_columns(signatures.frame, "long"), lead_numbers, ["bucket"]
        )
        links = store(confirmed(spokes)).frame
        edges = links.select("short_no", "long_no")
        groups = store(connected_components(numbered.frame.select("no"), "no", edges))
        links = links.union(
            confirmed(_cross_group_candidates(signatures, leads, groups, tolerance))
        )
    return connected_components(df, column, links.select("text_a", "text_b"))


def _distinct_texts(df: DataFrame, column: str, block: Sequence[str]) -> DataFrame:
    texts = df.select(*block, pushdown_barrier(df[column]).alias("text"))
    return texts.dropna().filter("text != ''").distinct()


def _assign_ids(texts: DataFrame) -> MaterializedFrame:
    return store(texts.withColumn("no", monotonically_increasing_id()))


def _small_block_candidates(
    texts: MaterializedFrame, block: Sequence[str], tolerance: EditTolerance
) -> DataFrame:
    tasks = get_task_count(texts.frame.sparkSession, texts.rows / TEXTS_PER_TASK)
    spread = texts.frame.repartition(tasks, *block)
    first = spread.toDF(*block, "text_a")
    second = spread.toDF(*block, "text_b")
    mates = first.join(second.hint("merge"), [*block]).filter("text_a < text_b")
    return mates.filter(_passes_prefilter(tolerance))


def _signature_candidates(
    texts: DataFrame, block: Sequence[str], tolerance: EditTolerance
) -> DataFrame:
    numbered = _assign_ids(texts)
    signatures = store(generate_signatures(numbered, block, tolerance))
    mates = _join_buckets(signatures.frame, signatures, tolerance)
    return _with_texts(mates, numbered, block, tolerance).drop("short_no", "long_no")


def _prefix_columns(signatures: DataFrame, side: str) -> DataFrame:
    names = [
        name for name in signatures.columns if name not in ("bucket", "as_shorter")
    ]
    return signatures.select(
        "bucket", *(col(name).alias(f"{side}_{name}") for name in names)
    )


def _join_buckets(
    longer: DataFrame, shorter: MaterializedFrame, tolerance: EditTolerance
) -> DataFrame:
    """Pairs of signatures in one bucket whose lengths, places and tallies fit the allowed edits."""
    shorter = shorter.view(
        lambda rows: _prefix_columns(rows.filter("as_shorter"), "short")
    )
    met = skew_join(
        _prefix_columns(longer, "long"),
        shorter,
        ["bucket"],
        slice_rows=FAN_OUT_SLICE_ROWS,
    )
    allowed = tolerance.edits(col("short_length") + col("long_length"))
    growth = col("long_length") - col("short_length")
    shift = col("long_place") - col("short_place")
    in_order = (growth > 0) | ((growth == 0) & (col("short_no") < col("long_no")))
    in_place = F.abs(shift) + F.abs(growth - shift) <= allowed
    alike = bitmaps_within_distance(col("short_tally"), col("long_tally"), allowed)
    return met.filter(in_order & in_place & alike)


def _cross_group_candidates(
    signatures: MaterializedFrame,
    leads: MaterializedFrame,
    groups: MaterializedFrame,
    tolerance: EditTolerance,
) -> DataFrame:
    """The bucket mates from different `groups`. Two of the lead's own group never even meet."""
    followed = skew_join(leads.frame, groups, ["no"], "left")
    followed = followed.select("bucket", "component", lit(True).alias("follows"))
    grouped = skew_join(signatures.frame, groups, ["no"], "left")
    marked = store(skew_join(grouped, followed, ["bucket", "component"], "left"))
    others = marked.view(lambda rows: rows.filter(isnull("follows")))
    mates = _join_buckets(others.frame, marked, tolerance).union(
        _join_buckets(marked.frame.filter("follows"), others, tolerance)
    )
    return mates.filter("short_component != long_component")


def _with_texts(
    mates: DataFrame,
    numbered: MaterializedFrame,
    block: Sequence[str],
    tolerance: EditTolerance,
) -> DataFrame:
    """The distinct pairs of numbers with their texts, unless those are plainly too far apart."""
    numbers = store(mates.select("short_no", "long_no").distinct())
    pairs = numbers.frame
    if numbers.rows > PAIRS_PER_TASK:
        pairs = pairs.repartition(
            get_task_count(pairs.sparkSession, numbers.rows / PAIRS_PER_TASK)
        )
    longer = numbered.view(lambda rows: rows.toDF(*block, "long", "long_no"))
    shorter = numbered.view(lambda rows: rows.toDF(*block, "short", "short_no"))
    pairs = skew_join(
        skew_join(pairs, longer, ["long_no"]), shorter, ["short_no", *block]
    )
    texts = least("short", "long").alias("text_a"), greatest("short", "long").alias(
        "text_b"
    )
    return pairs.select(*block, "short_no", "long_no", *texts).filter(
        _passes_prefilter(tolerance)
    )


def _passes_prefilter(tolerance: EditTolerance) -> Column:
    """A native pre-test: the edit distance never exceeds the insertions and deletions."""
    allowed = tolerance.edits(length("text_a").cast("long") + length("text_b")).cast(
        "int"
    )
    distance = call_function("levenshtein", col("text_a"), col("text_b"), allowed)
    return (allowed > PREFILTER_MAX_EDITS) | (distance >= 0)


def _score_and_filter_pairs(pairs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    scored = pairs.withColumn("similarity", similarity("text_a", "text_b"))
    return scored.filter(col("similarity") >= tolerance.min_score)
