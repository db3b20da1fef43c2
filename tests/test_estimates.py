"""Tests for sketches and random sampling against exact counts and error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.checks import assert_rows, collect_sorted_rows, sql_rows
from tests.forum import make_stories_df, story
from threadtone.functions.draws import assign_fold, in_sample
from threadtone.operators.sketches import frequent_ngrams
from threadtone.plans import comments, estimates
from threadtone.plans.comments import (
    COMMENTS_WITH_STORIES_SQL,
    LABELED_COMMENTS_SQL,
    UTC_MONTH_SQL,
)
from threadtone.plans.reports import IS_STATE_SQL
from threadtone.plans.scoring import SCORED_ROWS_SQL
from threadtone.plans.text import COMMENT_VIEWS_SQL

GRAM_LISTS = "unnest([1, 2, 3]) AS size, unnest([unigrams, bigrams, trigrams]) AS grams"


@pytest.fixture(params=["sample_folder", "odd_folder", "empty_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts(df, expected):
    """Assert that both keys and the count match exactly, and the estimates to within 5% or 2."""
    actual = {row[:3]: row[3:] for row in df.collect()}
    assert actual.keys() == {row[:3] for row in expected}
    for row in expected:
        assert actual[row[:3]] == pytest.approx(row[3:], rel=0.05, abs=2)


def test_distinct_ngrams(spark, folder):
    sql = f"""
        WITH lists AS (SELECT {UTC_MONTH_SQL} AS month, {GRAM_LISTS} FROM ({COMMENT_VIEWS_SQL})),
        entries AS (SELECT month, size, unnest(grams) AS gram FROM lists)
        SELECT if(grouping(month) = 1, 'all', month), size, count(*), count(DISTINCT gram)
        FROM entries GROUP BY size, ROLLUP (month)"""
    assert_distinct_counts(
        estimates.approx_distinct_ngrams(spark, folder), sql_rows(folder, sql)
    )


def test_distinct_authors(spark, folder):
    sql = f"""
        SELECT state, coalesce(month, 'all'), count(*), count(DISTINCT author),
            count(DISTINCT author) FILTER (pos = 1), count(DISTINCT author) FILTER (neg = 1)
        FROM ({SCORED_ROWS_SQL})
        WHERE {IS_STATE_SQL} AND month IS NOT NULL AND author <> '[deleted]'
        GROUP BY state, ROLLUP (month)"""
    assert_distinct_counts(
        estimates.approx_authors_by_state(spark, folder), sql_rows(folder, sql)
    )


def test_frequent_ngrams(spark, folder):
    sql = f"""
        WITH lists AS (SELECT pos, neg, {GRAM_LISTS} FROM ({SCORED_ROWS_SQL})),
        entries AS (
            SELECT 'pos' AS polarity, size, unnest(grams) AS gram FROM lists WHERE pos = 1
            UNION ALL SELECT 'neg', size, unnest(grams) FROM lists WHERE neg = 1)
        SELECT polarity, size, gram, count(*), sum(count(*)) OVER (PARTITION BY polarity, size)
        FROM entries GROUP BY polarity, size, gram"""
    exact = {row[:3]: row[3:] for row in sql_rows(folder, sql)}
    actual = {
        row[:3]: row[3:]
        for row in estimates.approx_frequent_ngrams(spark, folder).collect()
    }
    assert actual.keys() >= {
        key for key, (n, total) in exact.items() if n >= 0.0005 * total
    }
    for key, (estimate, total) in actual.items():
        count, exact_total = exact[key]
        assert total == exact_total and count >= 0.0004 * total
        assert abs(estimate - count) <= 0.0001 * total


def test_probability_quantiles(spark, folder):
    sql = f"""
        SELECT month, unnest(['pos', 'neg']), unnest([list(p_pos), list(p_neg)])
        FROM ({SCORED_ROWS_SQL}) GROUP BY month"""
    exact = {row[:2]: np.array(row[2]) for row in sql_rows(folder, sql)}
    actual = defaultdict(list)
    quantiles = estimates.approx_probability_quantiles(spark, folder)
    for month, polarity, pct, n, p in collect_sorted_rows(quantiles):
        values = exact[month, polarity]
        assert n == len(values) and np.abs(values - p).min() < 1e-12
        assert (values < p - 1e-12).sum() <= (pct / 100 + 0.005) * n + 1
        assert (values <= p + 1e-12).sum() >= (pct / 100 - 0.005) * n - 1
        actual[month, polarity].append(p)
    assert actual.keys() == exact.keys()
    assert all(len(ps) == 7 and ps == sorted(ps) for ps in actual.values())


def test_sample_contains_all_rows_for_a_fifth_of_ids(spark, folder):
    all_rows = sql_rows(folder, COMMENTS_WITH_STORIES_SQL)
    sample = comments.sample_comments(spark, folder)
    sampled_ids = {row.comment_id for row in sample.collect()}
    ids = {row[0] for row in all_rows}
    assert abs(len(sampled_ids) - len(ids) / 5) <= 2 * math.sqrt(len(ids))
    assert_rows(sample, [row for row in all_rows if row[0] in sampled_ids])


def test_sampled_rates_match_sql_over_sampled_rows(spark, folder):
    sampled_ids = {
        row.comment_id for row in comments.sample_comments(spark, folder).collect()
    }
    sql = f"""
        SELECT month, count(*), count(*) FILTER (drawn),
            avg(pos) FILTER (drawn), avg(neg) FILTER (drawn)
        FROM (SELECT *, comment_id IN {sorted(sampled_ids)} AS drawn FROM ({SCORED_ROWS_SQL}))
        GROUP BY month"""
    assert_rows(
        estimates.sampled_sentiment_by_month(spark, folder), sql_rows(folder, sql)
    )


def test_split_is_assigned_per_id_and_independently_per_polarity(spark, folder):
    split = comments.train_test_split(spark, folder)
    sql = f"""
        SELECT id, unnest(['pos', 'neg']), unnest([positive, negative])
        FROM ({LABELED_COMMENTS_SQL})"""
    assert_rows(split.drop("split"), sql_rows(folder, sql))

    assignments = {(row.id, row.polarity, row.split) for row in split.collect()}
    ids = {id for id, _, _ in assignments}
    pos, neg = (
        {id for id in ids if (id, p, "train") in assignments} for p in ("pos", "neg")
    )
    assert len(assignments) == 2 * len(ids)
    for subset in (pos, neg, pos ^ neg):
        assert abs(len(subset) - len(ids) / 2) <= 2.5 * math.sqrt(len(ids))


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    ids = spark.range(10_000).selectExpr("concat('k', conv(id, 10, 36)) AS id")

    def sample(df, *args):
        return set(df.filter(in_sample("id", *args)).collect())

    assert sample(ids, 0.2) == sample(ids.repartition(7), 0.2) != sample(ids, 0.2, 5)
    assert sample(ids, 0) < sample(ids, 0.2) < sample(ids, 1) == set(ids.collect())
    fold_sizes = dict(ids.groupBy(assign_fold("id", 5)).count().collect())
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 2_000), abs=160)
    with pytest.raises(ValueError):
        in_sample("id", 20)


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    size = 300_000
    word = "CASE WHEN id % 990 = 0 THEN 'common' WHEN id % 1300 = 1 THEN 'rare' ELSE string(id) END"
    flagged = spark.range(0, size, numPartitions=1).selectExpr(
        "'s1' AS link_id",
        "1 AS pos",
        "0 AS neg",
        f"concat({word}, ' . w', id) AS clean_text",
    )
    (row,) = frequent_ngrams(flagged, make_stories_df(spark, story("s1"))).collect()
    assert (row.gram, row.total) == ("common", 2 * size)
    assert row.est_count == pytest.approx(
        len(range(0, size, 990)), abs=0.0001 * row.total
    )
