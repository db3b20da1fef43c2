"""Tests for fitted models against exact solvers and on held-out rows."""

import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    LabeledRows,
    fit_newton,
    objective,
    pairwise_auc,
)
from tests.checks import assert_rows, sql_rows
from tests.forum import comment, make_comments_df, make_labels_df
from threadtone.functions.draws import assign_fold
from threadtone.learning.fitting import describe_weights, prepare_examples, train_model
from threadtone.learning.topics import TopicSettings, story_topics
from threadtone.learning.vocabulary import fit_vocabulary, select_vocabulary
from threadtone.operators.stories import comments_with_stories
from threadtone.plans import breakdowns
from threadtone.plans.comments import labeled_comments, train_test_split
from threadtone.plans.scoring import SCORED_ROWS_SQL


@pytest.fixture(scope="module", params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def labeled(folder):
    return LabeledRows.of(folder)


def get_fold_assignments(spark, folder, labeled):
    fold_by_id = dict(
        labeled_comments(spark, folder).select("id", assign_fold("id", 5)).collect()
    )
    return np.array([fold_by_id[id] for id in labeled.ids])


def held_out_auc(labeled, polarity, train_mask, penalty=1.0):
    targets = labeled.targets[polarity]
    weights, _ = fit_newton(labeled.counts[train_mask], targets[train_mask], penalty)
    return pairwise_auc(labeled.counts[~train_mask] @ weights, targets[~train_mask])


def test_min_support_uses_document_frequency_not_term_count(spark):
    comments = make_comments_df(spark, comment("a", "ten"), comment("b", "nine " * 20))
    labels = make_labels_df(spark, *[("a", "x")] * 10, *[("b", "1")] * 9)
    assert_rows(fit_vocabulary(prepare_examples(comments, labels)), [("ten", 10, 20)])


def test_capped_vocabulary_ranks_by_term_count_then_alphabetically(spark):
    rows = [
        ("z", 10, 99),
        ("c", 50, 50),
        ("b", 10, 50),
        ("a", 40, 40),
        ("rare", 9, 500),
    ]
    term_stats = spark.createDataFrame(rows, ["term", "doc_freq", "term_count"])
    assert_rows(select_vocabulary(term_stats, capacity=2), [rows[0], rows[2]])


def test_training_with_empty_vocabulary_and_missing_class(spark):
    labels = make_labels_df(spark, ("a", "1"), ("a", "0"), ("a", "0"))
    model = train_model(prepare_examples(make_comments_df(spark, comment("a")), labels))
    assert_rows(
        describe_weights(model),
        [
            ("pos", "<intercept>", None, np.log(1 / 2)),
            ("neg", "<intercept>", None, None),
        ],
    )


def test_topic_model_recovers_known_topics_and_ignores_common_words(spark):
    subjects = ["boat dock ferry harbor pier", "budget price rent tax wage"] + [""] * 4
    rows = [
        comment("c", f"so it is {subjects[i % 6]}", link_id=f"{i % 60}")
        for i in range(1_200)
    ]
    topics = story_topics(make_comments_df(spark, *rows), TopicSettings(topics=2))
    assert_rows(
        topics.select("link_id", F.array_sort(F.split("top_words", " "))),
        [(f"{i}", subjects[i % 6].split()) for i in range(60) if subjects[i % 6]],
    )


def test_large_topic_vocabulary_is_not_truncated(spark):
    words = ["".join(letters) for letters in product("abcdefghijklm", repeat=4)]
    rows = [
        comment("c", " ".join(words[n::300]), link_id=f"{n}") for n in range(300)
    ] * 2
    topics = story_topics(
        make_comments_df(spark, *rows), TopicSettings(2, min_support=2, passes=2)
    )
    assert len(words) > 28_000 and topics.count() == 300


@pytest.mark.parametrize("archive", ["sample_folder", "odd_folder", "empty_folder"])
def test_topics_account_for_every_scored_row(spark, request, archive):
    folder = request.getfixturevalue(archive)
    by_month = breakdowns.sentiment_by_topic(spark, folder).groupBy("month")
    assert_rows(
        by_month.agg(F.sum("n"), F.expr("sum(n * pos)")),
        sql_rows(
            folder,
            f"SELECT month, count(*), sum(pos) FROM ({SCORED_ROWS_SQL}) GROUP BY 1",
        ),
    )
