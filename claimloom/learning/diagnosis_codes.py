"""Predict diagnosis codes from free-text names, to impute missing codes and flag incorrect ones.

A spelling seen in training gets its most frequent code, so the majority vote overrides label noise.
An unseen spelling gets the code with the best-matching character trigram profile. Profiles are
built from all labelled spellings and stay distributed as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    min_by,
    regexp_extract_all,
    sqrt,
    struct,
    when,
)

from claimloom.functions.text import fold, normal_code
from claimloom.operators.balancing import FAN_OUT_SLICE_ROWS, skew_join
from claimloom.session import store
from claimloom.sources.exports import CLAIMS

TRAIN_BEFORE_MONTH = 202501
# A trigram that occurs in this fraction of a code's claims gets a coverage weight of 0.5.
IDF_HALF_SATURATION = 0.02


def predict_codes(
    spark: SparkSession, data_dir: str, train_before: int = TRAIN_BEFORE_MONTH
) -> DataFrame:
    """Predict a code for each distinct diagnosis and count its uncoded claims.

    Trains only on claims booked before the month `train_before`.
    """
    code = normal_code(col("cie10"))
    counts_df = store(
        CLAIMS.raw(spark, data_dir, "diagnosis", "cie10", "cve_mes")
        .dropna(subset="diagnosis")
        .groupBy("diagnosis", when(col("cve_mes") < train_before, code).alias("label"))
        .agg(count("*").alias("rows"), count_if(code.isNull()).alias("uncoded_rows"))
        .withColumn("spelling", coalesce(fold(col("diagnosis")), "diagnosis"))
    ).frame
    labelled_df = counts_df.dropna(subset="label")
    votes_df = labelled_df.groupBy("spelling", "label").agg(
        F.sum("rows").alias("votes")
    )
    mode_row = (
        votes_df.groupBy("label")
        .sum("votes")
        .orderBy(desc("sum(votes)"), "label")
        .first()
    )

    diagnoses_df = counts_df.groupBy("diagnosis", "spelling").agg(
        F.sum("uncoded_rows").alias("uncoded_rows")
    )
    majority_label = min_by("label", struct(-col("votes"), "label")).alias("label")
    seen = store(
        votes_df.groupBy("spelling").agg(majority_label, F.max("votes").alias("votes"))
    )
    unseen_df = (
        counts_df.select("spelling").distinct().join(seen.frame, "spelling", "anti")
    )
    predictions_df = seen.frame.drop("votes").union(
        _find_best_labels(unseen_df, seen.frame)
    )
    predicted_code = coalesce("label", lit(mode_row["label"] if mode_row else None))
    return diagnoses_df.join(predictions_df, "spelling", "left").select(
        "diagnosis", predicted_code.alias("predicted_code"), "uncoded_rows"
    )


def _find_best_labels(unseen_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the best-scoring ``label`` for each unseen spelling that shares a trigram with one.

    The score is the weighted fraction of the spelling's trigrams covered by any of a code's
    synonyms, plus half the cosine similarity, which favors codes with few extra trigrams.
    """
    totals_df = seen_df.groupBy("label").agg(F.sum("votes").alias("claims"))
    counts_df = seen_df.select("label", "votes", explode(_trigrams()).alias("trigram"))
    counts_df = counts_df.groupBy("label", "trigram").agg(F.sum("votes").alias("votes"))
    freq = col("votes") / col("claims")
    profiles_df = counts_df.join(totals_df, "label").select(
        "trigram",
        "label",
        (freq / (freq + IDF_HALF_SATURATION)).alias("known"),
        (freq / sqrt(F.sum(freq**2).over(Window.partitionBy("label")))).alias(
            "direction"
        ),
    )
    with_size_df = unseen_df.withColumn("size", array_size(_trigrams()))
    trigrams_df = with_size_df.withColumn("trigram", explode(_trigrams()))
    joined_df = skew_join(
        trigrams_df, profiles_df, ["trigram"], slice_rows=FAN_OUT_SLICE_ROWS
    )
    trigram_score = col("known") / col("size") + col("direction") / sqrt("size") / 2
    scores_df = joined_df.groupBy("spelling", "label").agg(
        F.round(F.sum(trigram_score), 9).alias("fit")
    )
    return scores_df.groupBy("spelling").agg(
        min_by("label", struct(-col("fit"), "label"))
    )


def _trigrams() -> Column:
    padded = concat(lit(" "), "spelling", lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?s)(?=(...)).")))
