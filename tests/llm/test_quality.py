"""Tests for the ordinal quality model: parameter recovery and accuracy on held-out labels."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from claimloom.llm import fitting
from claimloom.llm.fitting import SparseMatrix
from claimloom.llm.frames import bounded_sample, read_table
from claimloom.llm.jobs import CLEAN, JUNK, TOXIC, ratings
from claimloom.llm.quality import (
    fit_quality_model,
    fit_ordinal,
    grade_documents,
    filter_by_quality,
    extract_text_features,
)
from claimloom.operators.literals import literal_table
from tests.llm.support import documents, random_text
from tests.support import assert_rows_equal, get_sample_data_dir, to_tuples


def test_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(20_000, 3))
    weights = [2, -1, 0.5]
    thresholds = [-2, 0, 1, 3]
    latent = matrix @ weights + rng.logistic(size=len(matrix))
    features = SparseMatrix(len(matrix), *np.nonzero(matrix), matrix.ravel())
    model = fit_ordinal(
        features, 10.0 * np.searchsorted(thresholds, latent), ridge=1e-4
    )
    assert model.grades.tolist() == [0, 10, 20, 30, 40]
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_fit_is_independent_of_block_size(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(500, 3))
    grades = np.searchsorted(
        [-1, 1], matrix @ [2, 0, -1] + rng.logistic(size=len(matrix))
    )
    features = SparseMatrix(len(matrix), *np.nonzero(matrix), matrix.ravel())
    baseline_model = fit_ordinal(features, grades, ridge=1e-4)
    monkeypatch.setattr(fitting, "BLOCK_CELLS", 400)
    small_block_model = fit_ordinal(features, grades, ridge=1e-4)
    assert (
        small_block_model.features.tolist()
        == baseline_model.features.tolist()
        == [0, 2]
    )
    assert small_block_model.weights == pytest.approx(baseline_model.weights)


def test_grades_unseen_word_forms_by_stem():
    rng = random.Random(1)

    # "Grumb" is a made-up toxic stem. Each document that uses it appends a different suffix.
    def make_text(grade: int) -> str:
        return random_text(rng, 30) + ("" if grade else f" Grumb{random_text(rng, 1)}")

    grades = np.arange(200) % 2
    model = fit_ordinal(
        extract_text_features([make_text(grade) for grade in grades]),
        grades,
        ridge=1e-4,
    )
    assert model.tails([make_text(0), make_text(1)])[:, 1] == pytest.approx(
        [0, 1], abs=0.05
    )


def test_predicted_grades_match_held_out_labels(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs = read_table(spark, data_dir, "documents")
    ratings_df = ratings(spark, data_dir)
    model = fit_quality_model(docs, ratings_df.filter("doc_id % 5 != 0"))
    held_out = grade_documents(
        docs.join(ratings_df.filter("doc_id % 5 = 0"), "doc_id"), model, CLEAN
    )
    means = held_out.groupBy("grade").agg(
        avg("expected_grade"), avg(col("kept").cast("int"))
    )
    keep_rates = {}
    for grade, mean_prediction, keep_rates[grade] in to_tuples(means):
        assert mean_prediction == pytest.approx(grade, abs=0.25)
    assert (
        keep_rates[JUNK] < 0.03
        and keep_rates[TOXIC] < 0.15
        and keep_rates[CLEAN] > 0.99
    )


@pytest.mark.parametrize(("grade", "kept"), [(5.0, True), (1.0, False), (None, True)])
def test_single_or_missing_training_grade_gives_constant_prediction(spark, grade, kept):
    docs = documents(spark, [(1, "text"), (1, "text"), (2, None), (None, "")])
    ratings_df = literal_table(
        spark, [(1, grade), (None, 3.0), (99, 4.0)], "doc_id long, grade double"
    )
    model = fit_quality_model(docs, ratings_df)
    for prediction, tail_prob in to_tuples(
        grade_documents(docs, model, 3).drop(*docs.columns, "kept")
    ):
        assert tail_prob == kept and (
            prediction == grade if grade else math.isnan(prediction)
        )
    assert_rows_equal(
        filter_by_quality(docs, model, 3), to_tuples(docs) if kept else []
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 9_000, 1, n).toDF("doc_id"), 100) for n in (1, 7)
    )
    assert single_partition_df.count() == 100
    assert_rows_equal(single_partition_df, to_tuples(multi_partition_df))
