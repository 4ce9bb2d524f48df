"""Train a classifier on manual review labels to predict which fuzzy matches will be accepted.

Similarity alone is a weak predictor: one extra word can indicate a different disease, while a long
qualifier such as "en estudio" changes nothing. Words found in only one of the two names are
therefore also used as features.
"""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_except,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    exp,
    from_json,
    least,
    length,
    levenshtein,
    lit,
    log,
    log1p,
    pmod,
    replace,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimloom.functions.similarity import similarity
from claimloom.functions.text import fold
from claimloom.learning import CONVERGENCE_PARAMS
from claimloom.operators.catalog_match import match_catalog
from claimloom.operators.columns import union_all
from claimloom.plans.matching import (
    PATHOLOGY_MATCH_RULE,
    load_pathology_catalog,
    count_diagnosis_spellings,
)
from claimloom.session import run_concurrently, store, get_task_count
from claimloom.sources.exports import MATCH_REVIEWS

HOLDOUT_MODULUS = 5
# Shorter words must match exactly, as any edit changes their meaning (CON vs. SIN, A vs. B).
MIN_FUZZY_WORD_LENGTH = 4
MAX_TYPO_EDITS = 2
NUM_WORD_FEATURES = 2**10
# Candidate L2 strengths, as numbers of pseudo-observations that shrink each weight to zero.
RIDGE_STRENGTHS = (1.0, 5.0, 25.0)
VALIDATION_MODULUS = 4
LABELS_PER_TASK = 100_000


def score_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the acceptance probability of each reviewed pair and each proposed best match.

    Reviews whose id is divisible by five are held out for model evaluation.
    """
    proposed_df = match_catalog(
        count_diagnosis_spellings(spark, data_dir),
        load_pathology_catalog(spark, data_dir),
        PATHOLOGY_MATCH_RULE,
    ).select("cie_diagnosis", "pathology_name")
    pairs_df = union_all([MATCH_REVIEWS.raw(spark, data_dir), proposed_df.dropna()])
    label = when(col("review_id") % HOLDOUT_MODULUS != 0, col("accepted"))
    return predict_acceptance_probability(pairs_df.withColumn("accepted", label)).drop(
        "accepted"
    )


def predict_acceptance_probability(pairs_df: DataFrame) -> DataFrame:
    """Add ``probability`` to name pairs, training on the rows where ``accepted`` is not null.

    The L2 strength is tuned on a 25% validation split, then the model is refit on all labelled rows.
    """
    features_df = store(
        _add_features(pairs_df).withColumn("label", col("accepted").cast("double"))
    ).frame
    train_df = features_df.dropna(subset="label")
    is_validation = (
        pmod(xxhash64("cie_diagnosis", "pathology_name"), VALIDATION_MODULUS) == 0
    )

    def compute_validation_loss(l2_strength: float) -> tuple[float, float]:
        neg_margin = (1 - 2 * col("label")) * _fit_log_odds(
            train_df.filter(~is_validation), l2_strength
        )
        loss = (
            train_df.filter(is_validation).agg(F.sum(log1p(exp(neg_margin)))).first()[0]
        )
        return loss or 0.0, l2_strength

    trials = (
        partial(compute_validation_loss, l2_strength) for l2_strength in RIDGE_STRENGTHS
    )
    _, best_l2_strength = min(run_concurrently(pairs_df.sparkSession, *trials))
    probability = 1 / (1 + exp(-_fit_log_odds(train_df, best_l2_strength)))
    return features_df.select(*pairs_df.columns, probability.alias("probability"))


def _fit_log_odds(train_df: DataFrame, l2_strength: float) -> Column:
    """Fit an L2 logistic regression and return its log-odds as an expression over ``features``."""
    num_rows, num_accepted = train_df.agg(count("*"), count_if("accepted")).first()
    if num_accepted in (0, num_rows):
        return log(lit((num_accepted + 1) / (num_rows - num_accepted + 1)))
    reg_param = l2_strength / num_rows
    num_tasks = get_task_count(train_df.sparkSession, num_rows / LABELS_PER_TASK)
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, **CONVERGENCE_PARAMS
    )
    model = estimator.fit(train_df.coalesce(num_tasks))
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    terms = zip_with(
        vector_to_array("features"), weights, lambda value, weight: value * weight
    )
    return aggregate(terms, lit(model.intercept), lambda acc, term: acc + term)


def _add_features(pairs_df: DataFrame) -> DataFrame:
    """Add a ``features`` vector derived only from the two names."""
    normalized_df = pairs_df.withColumns(
        {
            "left": coalesce(fold(col("cie_diagnosis")), lit("")),
            "right": coalesce(fold(col("pathology_name")), lit("")),
        }
    )
    compared_df = normalized_df.withColumns(
        {
            "closeness": similarity("left", "right") / 10,
            "left_only": _unmatched_words("left", "right"),
            "right_only": _unmatched_words("right", "left"),
        }
    ).withColumn(
        "differences",
        concat(
            _unmatched_word_tokens("left_only"), _unmatched_word_tokens("right_only")
        ),
    )
    hashing_tf = HashingTF(
        inputCol="differences", outputCol="words", numFeatures=NUM_WORD_FEATURES
    )
    assembler = VectorAssembler(inputCols=["closeness", "words"], outputCol="features")
    return assembler.transform(hashing_tf.transform(compared_df)).select(
        *pairs_df.columns, "features"
    )


def _unmatched_words(source_col: str, other_col: str) -> Column:
    """Return the words in `source_col` missing from `other_col`, tolerating typos in long words."""
    other_words = split(other_col, " ")
    other_without_spaces = replace(other_col, lit(" "))

    def is_unmatched(word: Column) -> Column:
        has_fuzzy_match = exists(
            other_words, lambda other: levenshtein(word, other, MAX_TYPO_EDITS) >= 0
        )
        is_short = length(word) < MIN_FUZZY_WORD_LENGTH
        return is_short | (~other_without_spaces.contains(word) & ~has_fuzzy_match)

    return F.filter(array_except(split(source_col, " "), other_words), is_unmatched)


def _unmatched_word_tokens(words_col: str) -> Column:
    """Return the unmatched words and their capped count as tokens prefixed with the column name."""
    word_count = least(array_size(words_col), lit(3)).cast("string")
    tokens = array_append(words_col, word_count)
    return transform(tokens, lambda token: concat(lit(f"{words_col} "), token))
