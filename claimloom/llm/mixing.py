"""Resample sources to target weights by capped water-filling, using only Spark expressions.

The word budget is allocated by weight. A source that would be repeated more than `max_epochs` times
is clamped to that limit and its excess is redistributed proportionally, until no source exceeds it.
A source at 2.4 epochs contributes every document twice, plus a seeded sample of 40 percent of its
words. The sample takes documents in order of their random draw, substituting shorter ones for a
document that exceeds the remaining budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    nanvl,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from claimloom.llm.frames import unique_column_name, text_or_empty
from claimloom.session import MaterializedFrame, store

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A document's random draw has 63 bits. Shifting out this many low bits gives one of 1,024 bands.
BAND_SHIFT = 53
MAX_DRAW = 2**63 - 1


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The word budget is `share` times the corpus size, subject to `max_epochs`."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                f"The share must not be negative and the epochs positive: {self}"
            )

    def draw(self) -> Column:
        hashed = xxhash64(col("doc_id").cast("long"), lit(f"mix {self.seed}"))
        return shiftrightunsigned(hashed, 1)


def mix_report(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per document.

    `weights` has the columns `source` and `weight`. A source that is missing from it, or has a null
    or negative weight, is excluded from the mix. Weights of a source listed twice are summed. Null
    is treated as a regular source.

    Sizes are word counts. Documents are never split, and a source's total differs from its `target`
    by at most half a document. Empty documents are repeated like any other, unless their source has
    no words at all. Duplicate rows are all counted and get the same `copies`. Rows with a null id
    share one random draw.
    """
    sizes = _compute_doc_sizes(docs)
    joined, plan_col = _join_plan(sizes, _build_sampling_plan(sizes, weights, config))
    copies = _copy_count(col(plan_col), config.draw(), col("size"))
    return joined.select(
        "doc_id",
        "size",
        f"{plan_col}.source_size",
        f"{plan_col}.target",
        (col("size") * copies).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, with each row of `docs` repeated per its `copies` in `mix_report`."""
    joined, plan_col = _join_plan(
        docs, _build_sampling_plan(_compute_doc_sizes(docs), weights, config)
    )
    repeats = explode(
        array_repeat(lit(0), _copy_count(col(plan_col), config.draw(), _words()))
    )
    return joined.withColumn(plan_col, repeats).drop(plan_col)


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign `weight_cycle` round-robin to the sources, in code point order with nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed = sources.withColumns(
        {"part": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    indexed = store(indexed).frame
    partition_stats = indexed.groupBy("part").agg(
        count("*").alias("rows"), F.min("serial").alias("first")
    )
    # This global window processes only one row per partition, regardless of the number of sources.
    partition_offset = F.sum("rows").over(Window.orderBy("part")) - col("rows")
    with_offsets = indexed.join(
        partition_stats.withColumn("before", partition_offset), "part"
    )
    rank = col("before") + col("serial") - col("first")
    weight = lit([float(weight) for weight in weight_cycle])[
        (rank % len(weight_cycle)).cast("int")
    ]
    return with_offsets.select("source", weight.alias("weight"))


def water_fill(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's `target` to a materialised DataFrame of `source_size` and `weight`.

    Each target is the source's weight times a common level, capped at its capacity. Every iteration
    raises the level to redistribute the excess from the sources clamped so far, and costs one
    aggregation over the sources.
    """
    capacity = col("source_size") * config.max_epochs
    weight = col("weight")
    level, prev_clamped_count = 0.0, None
    while True:
        is_clamped = capacity <= weight * level
        total_words, clamped_count, clamped_words, unclamped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_clamped),
            F.sum(when(is_clamped, capacity)),
            F.sum(when(~is_clamped, weight)),
        ).first()
        if clamped_count == prev_clamped_count or not unclamped_weight:
            return sources.withColumn("target", least(capacity, weight * level))
        level = max(
            level,
            (config.share * total_words - (clamped_words or 0)) / unclamped_weight,
        )
        prev_clamped_count = clamped_count


def _words() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return store(docs.select("doc_id", "source", _words().alias("size"))).frame


def _build_sampling_plan(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> MaterializedFrame:
    """Compute each source's size, target, full epochs and draw cutoffs for the fractional epoch."""
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    doc_draws = sizes.select(join_key, "size", config.draw().alias("draw"))
    clean_weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    source_weights = weights.groupBy(join_key).agg(F.sum(clean_weight).alias("weight"))
    sources = doc_draws.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = store(
        sources.join(source_weights, "key", "left").fillna({"weight": 0.0})
    ).frame

    targets = water_fill(sources, config)
    epochs = coalesce(try_divide("target", "source_size"), lit(0))
    targets = targets.withColumn("epochs", floor(epochs).cast("int"))
    remainder = col("target") - col("epochs") * col("source_size")
    cutoffs = _plan_fractional_epochs(
        doc_draws,
        targets.filter(remainder > 0).select("key", remainder.alias("wanted")),
    )
    plan = targets.join(cutoffs, "key", "left")
    return store(plan.withColumn("source", col("key.source")).drop("key"))


def _plan_fractional_epochs(doc_draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute the draw cutoffs that select documents to fill each source's word budget.

    Documents with a draw below `stop` fit the budget and leave a `gap`. Later documents no larger
    than the gap fill it, up to the draw `fill_stop`. If the document at `stop` gets closer to the
    budget, it is selected instead and `overshoots` is true.
    """
    cutoffs = store(_find_cutoffs(doc_draws, budgets)).frame
    fits_gap = (col("draw") > col("stop")) & (col("size") <= col("gap"))
    fill_candidates = (
        doc_draws.join(cutoffs, "key").filter(fits_gap).select(*doc_draws.columns)
    )
    # Append a sentinel document larger than the gap so that every source has a cutoff.
    sentinels = cutoffs.select("key", floor("gap") + 1, lit(MAX_DRAW))
    fill_cutoffs = _find_cutoffs(
        store(fill_candidates.union(sentinels)).frame, cutoffs.select("key", "gap")
    )
    joined = cutoffs.join(
        fill_cutoffs.toDF("key", "fill_stop", "unfilled", "unused"), "key"
    )
    overshoots = (col("excess") < col("unfilled")).alias("overshoots")
    return joined.select("key", "stop", "gap", "fill_stop", overshoots)


def _find_cutoffs(doc_draws: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the draw `stop` that exceeds each source's budget, the `gap` before it and the `excess`.

    Running totals over a source's bands locate the band containing the cutoff. Only that band's
    documents, about a thousandth of the source, then need to be sorted.
    """

    def find_cutoff_rows(df: DataFrame, order_col: str) -> DataFrame:
        running_total = F.sum("size").over(Window.partitionBy("key").orderBy(order_col))
        with_gap = df.withColumn("gap", col("gap") - (running_total - col("size")))
        return with_gap.filter((col("gap") >= 0) & (col("gap") < col("size")))

    total_size = F.sum("size").alias("size")
    doc_draws = doc_draws.withColumn("band", shiftright("draw", BAND_SHIFT))
    band_sizes = (
        doc_draws.groupBy("key", "band")
        .agg(total_size)
        .join(budgets.toDF("key", "gap"), "key")
    )
    cutoff_bands = store(find_cutoff_rows(band_sizes, "band").drop("size")).frame
    draw_sizes = (
        doc_draws.join(cutoff_bands, ["key", "band"])
        .groupBy("key", "gap", "draw")
        .agg(total_size)
    )
    excess = (col("size") - col("gap")).alias("excess")
    return find_cutoff_rows(draw_sizes, "draw").select(
        "key", col("draw").alias("stop"), "gap", excess
    )


def _join_plan(df: DataFrame, plan: MaterializedFrame) -> tuple[DataFrame, str]:
    """Join each row to its source's plan, returning the result and the plan column's name.

    If the join needs a shuffle, Spark splits the partitions of skewed sources.
    """
    plan_col = unique_column_name(df, "plan")
    plan_df = plan.frame.select(struct("*").alias(plan_col))
    plan_df = broadcast(plan_df) if plan.may_broadcast() else plan_df.hint("merge")
    return (
        df.join(plan_df, col("source").eqNullSafe(col(plan_col)["source"]), "left"),
        plan_col,
    )


def _copy_count(plan: Column, draw: Column, size: Column) -> Column:
    has_extra_copy = (
        when(draw < plan["stop"], True)
        .when(plan["overshoots"], draw == plan["stop"])
        .when((draw > plan["stop"]) & (draw < plan["fill_stop"]), size <= plan["gap"])
        .otherwise(False)
    )
    return plan["epochs"] + has_extra_copy.cast("int")
