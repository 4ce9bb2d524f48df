"""Predict a consultation's specialty from the notes and diagnoses in its closure record.

Naive Bayes on hashed words trains in one pass, and model size depends only on the specialty count.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    flatten,
    get,
    lit,
    min_by,
    regexp_extract_all,
    struct,
    transform,
)

from claimloom.functions.text import fold
from claimloom.operators.literals import literal_table
from claimloom.operators.timelines import get_latest_versions
from claimloom.session import store
from claimloom.sources import closures

HOLDOUT_MODULUS = 5
NUM_WORD_FEATURES = 2**14
MAX_MODEL_BYTES = 512 * 1024**2
SMOOTHING = 0.1


def predict_specialties(
    spark: SparkSession, data_dir: str, model_bytes: int = MAX_MODEL_BYTES
) -> DataFrame:
    """Return the recorded and predicted specialty for the latest version of each visit.

    Visits whose id is divisible by five are held out for evaluation. Every specialty in the
    training set becomes a class; the job fails if the model would exceed `model_bytes`.
    """
    terms_df = closures.read_parsed_consultations(spark, data_dir).withColumn(
        "terms", _terms()
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_WORD_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        terms_df.select("id", "received_at", "specialty", "terms")
    )
    visits = store(
        get_latest_versions(features_df.drop("terms"), "id", "received_at")
    ).frame

    train_df = visits.dropna(subset="specialty").filter(
        col("id") % HOLDOUT_MODULUS != 0
    )
    train_df = train_df.withColumn(
        "kind", coalesce(fold(col("specialty")), "specialty")
    )
    classes = _classes(train_df, model_bytes // (8 * NUM_WORD_FEATURES))
    if not classes:
        null_specialty = lit(None).cast("string")
        return visits.select(
            "id", "specialty", null_specialty.alias("predicted_specialty")
        )
    labels = literal_table(spark, list(enumerate(classes)), "label int, kind string")
    model = NaiveBayes(smoothing=SMOOTHING, rawPredictionCol="", probabilityCol="").fit(
        train_df.join(broadcast(labels), "kind")
    )
    predicted = get(lit(list(classes.values())), col("prediction").cast("int"))
    return model.transform(visits).select(
        "id", "specialty", predicted.alias("predicted_specialty")
    )


def _terms() -> Column:
    """Extract note words and diagnoses, each in two forms to mitigate hash collisions."""
    notes = concat_ws(" ", *map(closures.field, closures.NOTE_FIELDS))
    words = regexp_extract_all(notes, lit(r"\p{L}[\p{L}\d]*"), 0)
    diagnoses = coalesce(closures.distinct_diagnoses().cast("array<string>"), array())
    terms = concat(words, diagnoses)
    return flatten(transform(terms, lambda term: array(term, concat(lit("#"), term))))


def _classes(train_df: DataFrame, max_classes: int) -> dict[str, str]:
    """Map each specialty, normalised for case and padding, to its most frequent spelling."""
    class_counts = (
        train_df.groupBy("kind", "specialty")
        .count()
        .groupBy("kind")
        .agg(
            min_by("specialty", struct(-col("count"), "specialty")).alias("spelling"),
            F.sum("count").alias("visits"),
        )
    )
    classes = dict(
        class_counts.orderBy(desc("visits"), "kind")
        .limit(max_classes + 1)
        .drop("visits")
        .collect()
    )
    if len(classes) > max_classes:
        raise ValueError(
            f"More than {max_classes} specialties do not fit the model; raise model_bytes."
        )
    return classes
