"""Grade documents by ordinal regression on hashed text (McCullagh's cumulative-link model).

A single weight vector scores each text, and ordered thresholds map the score to a grade:

    P(grade >= k) = sigmoid(score - threshold k)

The model is fitted on a bounded sample of rated documents. Scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_list, explode

from claimloom.llm.fitting import SparseMatrix, minimise
from claimloom.llm.frames import (
    bounded_sample,
    apply_text_udf,
    map_text_chunks,
    text_or_empty,
    with_struct_fields,
)
from claimloom.llm.hashing import mix, lengths_to_offsets
from claimloom.llm.tokens import NUM_SHAPES, SIGN, decode_texts, tokenize

FEATURE_BITS = 20
# The lowest indices are reserved for token shape bigrams, then one for consecutive repeated words.
REPEATED_WORD_FEATURE = NUM_SHAPES * NUM_SHAPES
# Prefix length used for language-independent stemming.
STEM_CHARACTERS = 5
MAX_TRAINING_ROWS = 15_000
# Feature selection: a feature must occur in at least MIN_DOCUMENT_FREQUENCY rated documents, and
# the grades must explain over CHANCE_VARIANCE_FACTOR times the variance that random grades would.
MIN_DOCUMENT_FREQUENCY = 3
CHANCE_VARIANCE_FACTOR = 6
SCORES_SCHEMA = "expected_grade double, tail_probability double, kept boolean"


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: ascending `grades`, the `thresholds` between them, and feature `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def tails(self, texts: list[str]) -> np.ndarray:
        """Return the tail probability P(grade >= k) for each text and each grade k."""
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[self.features] = self.weights
        scores = extract_text_features(texts).times(weights)
        return _sigmoid(scores[:, None] - np.append(-np.inf, self.thresholds))


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    ridge: float = 1e-4,
) -> OrdinalModel:
    """Fit the model on at most `max_rows` rated documents, sampled by a hash of their ids.

    `ratings` has `doc_id` and a numeric `grade`, higher being better. Ratings with no grade or no
    matching document are ignored, and a document rated twice counts twice. If there are no ratings,
    the model has a single NaN grade that passes every threshold, so it rejects nothing.
    """
    valid_ratings = ratings.select("doc_id", col("grade").cast("double")).dropna()
    sample = bounded_sample(
        valid_ratings.join(docs.select("doc_id"), "doc_id", "semi"), max_rows
    )
    sample = sample.groupBy("doc_id").agg(collect_list("grade").alias("grades"))
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("doc_id", "grades").agg(F.max("text").alias("text"))
    texts = texts.select(
        col("doc_id").cast("long"), explode("grades").alias("grade"), "text"
    )
    schema = "doc_id long, grade double, columns array<int>, values array<float>"
    features, grades = _collect_training_data(
        map_text_chunks(texts, _featurise_examples, schema)
    )
    if not len(grades):
        return OrdinalModel(
            np.array([np.nan]), np.zeros(0), np.zeros(0, int), np.zeros(0)
        )
    return fit_ordinal(features, grades, ridge)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add or overwrite the `expected_grade`, `tail_probability` and `kept` columns of `docs`.

    `tail_probability` is P(grade >= `min_grade`), and `kept` is true if it is at least
    `min_probability`. Empty or null text scores 0, so its grade depends only on the thresholds.
    Each row is graded independently, using only its full text.
    """
    return with_struct_fields(docs, _score_column(model, min_grade, min_probability))


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows of `docs` that `grade_documents` would mark as `kept`."""
    return docs.filter(_score_column(model, min_grade, min_probability)["kept"])


def extract_text_features(texts: list[str]) -> SparseMatrix:
    """Return square-root relative frequencies of tokens, stems, shape bigrams and repeated words.

    Stem features let a word's learned weight generalise to its inflections and compounds.
    """
    tokens = tokenize(texts, STEM_CHARACTERS)
    words = tokens.at(np.flatnonzero(tokens.shapes != SIGN))
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        words.rows[1:] == words.rows[:-1]
    )
    previous_shapes = np.roll(tokens.shapes, 1) * (
        np.diff(tokens.rows, prepend=-1) == 0
    )
    stem_idx = np.flatnonzero(words.ends - words.starts >= STEM_CHARACTERS)
    flat_idx = [
        tokens.rows << FEATURE_BITS | _hash_to_feature_index(tokens.hashes),
        words.rows[stem_idx] << FEATURE_BITS
        | _hash_to_feature_index(mix(words.initials[stem_idx])),
        tokens.rows << FEATURE_BITS | previous_shapes * NUM_SHAPES + tokens.shapes,
        words.rows[1:][is_repeat] << FEATURE_BITS | REPEATED_WORD_FEATURE,
    ]
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    rows = flat_idx >> FEATURE_BITS
    lengths = np.bincount(tokens.rows, minlength=len(texts))
    values = np.sqrt(counts / lengths[rows])
    return SparseMatrix(len(texts), rows, flat_idx % (1 << FEATURE_BITS), values)


def fit_ordinal(
    features: SparseMatrix, ratings: np.ndarray, ridge: float
) -> OrdinalModel:
    """Fit by maximum likelihood, with a weaker ridge penalty on features that predict the grade."""
    grades, ranks = np.unique(ratings, return_inverse=True)
    scales = _compute_feature_scales(features, ranks)
    selected = np.flatnonzero(scales)
    column_map = np.cumsum(scales != 0) - 1
    blocks = [block.renumbered(column_map, scales) for block in features.blocks()]

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        raw_thresholds, weights = np.split(parameters, [len(grades) - 1])
        cutpoints = np.concatenate(
            [[-np.inf], _to_ordered_thresholds(raw_thresholds), [np.inf]]
        )
        scores = sum(block.times(weights) for block in blocks)
        logit_below = cutpoints[ranks] - scores
        logit_above = scores - cutpoints[ranks + 1]
        # P(grade) = sigmoid(-logit_below) * sigmoid(-logit_above) * (1 - exp(-interval width)).
        widths = np.diff(cutpoints)
        class_sizes = np.bincount(ranks)
        loss = np.logaddexp(0, logit_below).sum() + np.logaddexp(0, logit_above).sum()
        loss += ridge * weights @ weights / 2 - class_sizes @ np.log(-np.expm1(-widths))

        p_below = _sigmoid(logit_below)
        p_above = _sigmoid(logit_above)
        width_term = class_sizes / np.expm1(widths)
        grad_cutpoints = (np.bincount(ranks, p_below) + width_term)[1:]
        grad_cutpoints -= (np.bincount(ranks, p_above) + width_term)[:-1]
        grad_raw_thresholds = np.cumsum(grad_cutpoints[::-1])[::-1]
        grad_raw_thresholds[1:] *= _sigmoid(raw_thresholds[1:])
        grad_weights = sum(
            block.transposed_times(p_above - p_below, len(selected)) for block in blocks
        )
        return loss, np.concatenate(
            [grad_raw_thresholds, grad_weights + ridge * weights]
        )

    with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
        fitted = minimise(loss_and_gradient, np.zeros(len(grades) - 1 + len(selected)))
    raw_thresholds, weights = np.split(fitted, [len(grades) - 1])
    return OrdinalModel(
        grades,
        _to_ordered_thresholds(raw_thresholds),
        selected,
        weights * scales[selected],
    )


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(
        (hashes >> 64 - FEATURE_BITS).view(np.int64), REPEATED_WORD_FEATURE + 1
    )


def _compute_feature_scales(features: SparseMatrix, ranks: np.ndarray) -> np.ndarray:
    """Return a scale per feature that grows with the share of its variance explained by grade.

    Most words are uninformative about quality. Scaling them to zero prevents overfitting to
    incidental vocabulary when there are only a few hundred ratings.
    """
    num_features = 1 << FEATURE_BITS
    class_sizes = np.bincount(ranks)
    blocks = list(features.blocks())
    totals = np.zeros(num_features)
    between_ss = np.zeros(num_features)
    for rank, size in enumerate(class_sizes):
        class_sums = sum(
            block.transposed_times(ranks == rank, num_features) for block in blocks
        )
        totals += class_sums
        between_ss += class_sums**2 / size
    mean_correction = totals**2 / len(ranks)
    total_ss = (
        sum(
            np.bincount(block.columns, block.values**2, num_features)
            for block in blocks
        )
        - mean_correction
    )
    explained_ratio = (between_ss - mean_correction) / np.maximum(total_ss, 1e-9)
    excess_ratio = np.maximum(
        explained_ratio - CHANCE_VARIANCE_FACTOR * (len(class_sizes) - 1) / len(ranks),
        0,
    )
    doc_frequency = sum(
        np.bincount(block.columns, minlength=num_features) for block in blocks
    )
    return excess_ratio**0.25 * (doc_frequency >= MIN_DOCUMENT_FREQUENCY)


def _featurise_examples(piece: pa.RecordBatch) -> dict:
    features = extract_text_features(decode_texts(piece["text"]))
    offsets = lengths_to_offsets(np.bincount(features.rows, minlength=features.height))
    return {
        "doc_id": piece["doc_id"],
        "grade": piece["grade"],
        "columns": pa.ListArray.from_arrays(offsets, features.columns.astype(np.int32)),
        "values": pa.ListArray.from_arrays(offsets, features.values.astype(np.float32)),
    }


def _collect_training_data(examples: DataFrame) -> tuple[SparseMatrix, np.ndarray]:
    """Collect features and grades to the driver, sorted so that partitioning has no effect."""
    table = examples.toArrow().sort_by(
        [("doc_id", "ascending"), ("grade", "ascending")]
    )
    columns, values = (table[name].combine_chunks() for name in ("columns", "values"))
    pa.default_memory_pool().release_unused()
    rows = np.arange(len(table), dtype=np.int32).repeat(
        columns.value_lengths().to_numpy()
    )
    coo_arrays = rows, columns.flatten().to_numpy(), values.flatten().to_numpy()
    return SparseMatrix(len(table), *coo_arrays), table["grade"].to_numpy()


def _score_column(
    model: OrdinalModel, min_grade: float, min_probability: float
) -> Column:
    return apply_text_udf(
        partial(_score_chunk, model, min_grade, min_probability), SCORES_SCHEMA
    )


def _score_chunk(
    model: OrdinalModel, min_grade: float, min_probability: float, piece: pa.RecordBatch
) -> dict:
    tail_probs = np.pad(model.tails(decode_texts(piece["text"])), [(0, 0), (0, 1)])
    min_grade_prob = tail_probs[:, np.searchsorted(model.grades, min_grade)]
    return {
        "expected_grade": -np.diff(tail_probs) @ model.grades,
        "tail_probability": min_grade_prob,
        "kept": min_grade_prob >= min_probability,
    }


def _to_ordered_thresholds(raw_thresholds: np.ndarray) -> np.ndarray:
    """Map unconstrained parameters to ascending thresholds: the first value, then softplus gaps."""
    return np.cumsum(
        np.concatenate([raw_thresholds[:1], np.logaddexp(0, raw_thresholds[1:])])
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
