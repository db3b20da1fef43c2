"""Tests for fitting high-dimensional models, using MLlib as the reference."""

import tracemalloc
from contextlib import ExitStack
from dataclasses import replace
from math import exp
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tests.checks import list_intermediate_tables
from tests.forum import make_comments_df, make_labels_df, make_separable_dataset
from threadtone.learning import fitting
from threadtone.learning.fitting import LabeledSet, TrainingSettings, fit_classifiers
from threadtone.learning.vocabulary import MAX_VOCABULARY_SIZE
from threadtone.runtime import materialize, session_setting

SIZE = MAX_VOCABULARY_SIZE + 1
FAST_SETTINGS = TrainingSettings(penalties=(0.1, 10.0), max_iterations=1, folds=2)


@pytest.fixture(scope="module")
def features(spark):
    """Examples with duplicate and conflicting labels, and empty, dense and outlier vectors."""
    rng, rows = Random(0), []
    for row_id in range(200):
        counts = {
            rng.randrange(40) * 1_000: rng.randint(1, 3) for _ in range(row_id % 9)
        }
        if row_id % 50 == 1:
            counts[SIZE - 1] = -70_000.5
        vector, n = Vectors.sparse(SIZE, counts), rng.randint(1, 3)
        n_pos = sum(rng.random() < (0.9 if 0 in counts else 0.3) for _ in range(n))
        rows.append(
            (row_id, n, n_pos, 0, Vectors.dense(vector) if row_id == 7 else vector)
        )
    columns = ["id", "n", "n_pos", "n_neg", "features"]
    return materialize(spark.createDataFrame(rows, columns).coalesce(2))


@pytest.fixture(scope="module")
def long_examples(spark):
    """One partition of 2,000 examples with 1,000 features each: 24 MB when serialized to Python."""
    examples_df = spark.range(2_000, numPartitions=1).selectExpr(
        "id", "1 AS n", "int(id % 4 = 3 OR id % 7 = 0) AS n_pos"
    )
    values = F.expr("array_repeat(double(id % 4 + 1), 1000)")
    return materialize(examples_df.withColumn("features", array_to_vector(values)))


@pytest.fixture(scope="module")
def forum(spark):
    comments, labels = make_separable_dataset(60)
    return make_comments_df(spark, *comments).coalesce(1), make_labels_df(
        spark, *labels
    ).coalesce(1)


def assert_same_without_mllib(monkeypatch, run_query):
    expected = run_query().collect()
    monkeypatch.setattr(fitting, "MAX_DRIVER_WEIGHTS", 0)
    monkeypatch.delattr(fitting, "LogisticRegression")
    assert expected
    for actual_row, expected_row in zip(
        sorted(run_query().collect()), sorted(expected), strict=True
    ):
        assert tuple(actual_row) == pytest.approx(tuple(expected_row), abs=1e-6)


def assert_matches_mllib_refit(search_result, features):
    expected = LabeledSet.of(features, "pos").fit(
        search_result.penalty, FAST_SETTINGS.max_iterations
    )
    actual = search_result.classifier
    assert (
        abs(actual.coefficients.toArray() - expected.coefficients.toArray()).max()
        < 1e-6
    )
    assert actual.intercept == pytest.approx(expected.intercept, abs=1e-6)


@pytest.mark.parametrize(
    ("penalties", "max_iterations"), [((0.01, 10.0), 5), ((3.0, 3.0), 200)]
)
def test_high_dimensional_fit_matches_mllib_without_its_driver_side_optimizer(
    spark, features, monkeypatch, penalties, max_iterations
):
    splits = LabeledSet.split(features, "pos", F.col("id") % 2 == 1)
    fit_specs = list(zip(splits, penalties))
    expected_models = [
        split.fit(penalty, max_iterations) for split, penalty in fit_specs
    ]

    monkeypatch.delattr(fitting, "LogisticRegression")
    tables_before = list_intermediate_tables(spark)
    single_class_model, *models = fit_classifiers(
        [(LabeledSet.of(features, "neg"), 1.0), *fit_specs], max_iterations
    )
    assert (
        single_class_model is None and list_intermediate_tables(spark) == tables_before
    )
    for actual, expected in zip(models, expected_models, strict=True):
        assert (
            abs(actual.coefficients.toArray() - expected.coefficients.toArray()).max()
            < 1e-6
        )
        assert actual.intercept == pytest.approx(expected.intercept, abs=1e-6)

    def predict_probabilities(classifier):
        return [
            row[0][1]
            for row in classifier.transform(features).select("probability").collect()
        ]

    assert predict_probabilities(models[0]) == pytest.approx(
        predict_probabilities(expected_models[0]), abs=1e-6
    )
    assert splits[1].auc(models[0]) == pytest.approx(splits[1].auc(expected_models[0]))


def test_session_setting_is_restored_after_last_overlapping_context_exits(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(key)
    with ExitStack() as first_stack, ExitStack() as second_stack:
        first_stack.enter_context(session_setting(spark, key, "1m"))
        second_stack.enter_context(session_setting(spark, key, "1m"))
        first_stack.close()
        assert spark.conf.get(key) == "1m"
    assert spark.conf.get(key) == original_value
