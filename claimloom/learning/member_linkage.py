"""Estimate match probabilities for likely duplicate certificates with unsupervised record linkage.

Implements the Fellegi-Sunter (1969) model. Field agreement rates among non-matches
(u-probabilities) are estimated from random pairs. Rates among matches (m-probabilities) are fitted
by expectation maximisation over agreement pattern counts. There are at most 135 patterns,
regardless of table size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, map_from_arrays, pmod, when, xxhash64

from claimloom.functions.similarity import similarity
from claimloom.functions.text import fold
from claimloom.operators.balancing import skew_join
from claimloom.operators.columns import melt, union_all
from claimloom.plans.identity import (
    NAME_SIMILARITY_THRESHOLD,
    normalize_email,
    clean_birth_date,
    find_name_match_pairs,
)
from claimloom.session import MaterializedFrame, run_concurrently, store
from claimloom.sources.exports import CERTIFICATES

LOOSE_NAME_THRESHOLD = 75
AGREEMENT_COLUMNS = (
    "name_agreement",
    "email_agreement",
    "birth_date_agreement",
    "city_agreement",
)
MISSING = "missing"
SHUFFLE_GROUP_ROWS = 1_000
# EM has converged when no pattern's match probability changes by more than this.
CONVERGENCE_TOLERANCE = 1e-8
PSEUDO_COUNT = 0.5

PatternCounts = Mapping[tuple[str, ...], float]


def link_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every pair of member ids that satisfies a two-field blocking rule.

    The rules are: similar name with the same birth date or email, same name and city, or same
    email and birth date. ``match_weight`` is the log2 likelihood ratio.
    """
    members = store(_load_members(spark, data_dir))
    pairs_df = union_all(
        [
            _generate_candidate_pairs(members.frame).withColumn(
                "is_candidate", lit(True)
            ),
            _sample_random_pairs(members).withColumn("is_candidate", lit(False)),
        ]
    )
    compared_df = store(_compare_pairs(store(pairs_df).frame, members)).frame
    pattern_counts: dict[bool, dict] = {True: {}, False: {}}
    counts_df = compared_df.groupBy("is_candidate", *AGREEMENT_COLUMNS).count()
    for is_candidate, *pattern, count in counts_df.collect():
        pattern_counts[is_candidate][tuple(pattern)] = count
    prior, weights = fit_match_weights(
        pattern_counts[True], pattern_counts[False], math.comb(members.rows, 2)
    )

    match_weight = sum(
        map_from_arrays(lit(list(level_weights)), lit(list(level_weights.values())))[
            col(name)
        ]
        for name, level_weights in zip(AGREEMENT_COLUMNS, weights)
    )
    return (
        compared_df.filter("is_candidate")
        .drop("is_candidate")
        .withColumn("match_weight", match_weight)
        .withColumn("match_probability", 1 / (1 + F.pow(2.0, -(match_weight + prior))))
    )


def fit_match_weights(
    candidate_counts: PatternCounts, random_counts: PatternCounts, total_pairs: int
) -> tuple[float, list[dict[str, float]]]:
    """Fit the prior log-odds of a match and each field's weight per agreement level, in bits.

    Non-candidate pairs are treated as non-matches. Missing fields get zero weight.
    """
    fields = range(len(AGREEMENT_COLUMNS))
    levels = [
        sorted({p[field] for p in (*candidate_counts, *random_counts)} - {MISSING})
        for field in fields
    ]

    def estimate_level_probs(
        pattern_counts: PatternCounts, field: int
    ) -> dict[str, float]:
        counts = Counter(dict.fromkeys(levels[field], PSEUDO_COUNT))
        for pattern, count in sorted(pattern_counts.items()):
            if pattern[field] != MISSING:
                counts[pattern[field]] += count
        return {level: count / counts.total() for level, count in counts.items()}

    u_probs = [estimate_level_probs(random_counts, field) for field in fields]
    match_counts = dict(sorted(candidate_counts.items()))
    while True:
        weights = [
            {MISSING: 0.0}
            | {
                level: math.log2(m_prob / u_probs[field][level])
                for level, m_prob in estimate_level_probs(match_counts, field).items()
            }
            for field in fields
        ]
        total_matches = sum(match_counts.values())
        prior = math.log2(
            (total_matches + PSEUDO_COUNT)
            / (total_pairs - total_matches + PSEUDO_COUNT)
        )
        prev_counts = dict(match_counts)
        for pattern in match_counts:
            log_odds = prior + sum(weights[field][pattern[field]] for field in fields)
            match_counts[pattern] = candidate_counts[pattern] / (1 + 2**-log_odds)
        if all(
            abs(match_counts[p] - prev_counts[p])
            <= CONVERGENCE_TOLERANCE * candidate_counts[p]
            for p in match_counts
        ):
            return prior, weights


def _load_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row of normalized fields per id, resolving conflicts with the maximum value."""
    certificates_df = CERTIFICATES.typed(
        spark, data_dir, "id", "nombre", "email", "fecha_nacimiento", "ciudad"
    )
    return certificates_df.groupBy("id").agg(
        F.max(fold(col("nombre"))).alias("name"),
        F.max(normalize_email(col("email"))).alias("email"),
        F.max(clean_birth_date()).alias("birth_date"),
        F.max(fold(col("ciudad"))).alias("city"),
    )


def _generate_candidate_pairs(members_df: DataFrame) -> DataFrame:
    def find_pairs(
        df: DataFrame, blocking_cols: list[str], min_score: int | None
    ) -> DataFrame:
        melted_df = melt(df, blocking_cols, "string", keep=["name", "id"])
        return find_name_match_pairs(
            melted_df, ["column_name", "value"], min_score
        ).select("id_a", "id_b")

    email_as_name_df = members_df.withColumn("name", col("email"))
    blocking_passes = (
        partial(
            find_pairs, members_df, ["birth_date", "email"], NAME_SIMILARITY_THRESHOLD
        ),
        partial(find_pairs, members_df, ["city"], None),
        partial(find_pairs, email_as_name_df, ["birth_date"], None),
    )
    return union_all(
        run_concurrently(members_df.sparkSession, *blocking_passes)
    ).distinct()


def _sample_random_pairs(members: MaterializedFrame) -> DataFrame:
    """Pair each id with the next one in hash order, within buckets of bounded size."""
    num_buckets = members.rows // SHUFFLE_GROUP_ROWS + 1
    window = Window.partitionBy(pmod(F.hash("id"), num_buckets)).orderBy(
        xxhash64("id"), "id"
    )
    return (
        members.frame.select("id", lead("id").over(window))
        .toDF("id_a", "id_b")
        .dropna()
    )


def _compare_pairs(pairs_df: DataFrame, members: MaterializedFrame) -> DataFrame:
    """Add the name similarity and each field's agreement level."""
    fields = members.frame.columns
    members_a = members.view(lambda df: df.toDF(*(f"{name}_a" for name in fields)))
    members_b = members.view(lambda df: df.toDF(*(f"{name}_b" for name in fields)))
    joined_df = skew_join(
        skew_join(pairs_df, members_a, ["id_a"], "left"), members_b, ["id_b"], "left"
    )

    def compare_field(field: str):
        is_equal = col(f"{field}_a") == col(f"{field}_b")
        return when(is_equal.isNull(), MISSING).when(is_equal, "equal")

    score = col("name_similarity")
    name_level = (
        compare_field("name")
        .when(score >= NAME_SIMILARITY_THRESHOLD, "near")
        .when(score >= LOOSE_NAME_THRESHOLD, "loose")
    )
    levels = [
        name_level,
        compare_field("email"),
        compare_field("birth_date"),
        compare_field("city"),
    ]
    return joined_df.withColumn(
        "name_similarity", similarity("name_a", "name_b")
    ).select(
        *pairs_df.columns,
        score,
        *(
            level.otherwise("different").alias(name)
            for name, level in zip(AGREEMENT_COLUMNS, levels)
        ),
    )
