"""Sentiment breakdowns by time, vote score, author, word, story and topic."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.learning.topics import rates_by_topic, story_topics
from threadtone.operators import authors, highlights, ngrams, trends, votes
from threadtone.operators.stories import normalize_comments
from threadtone.operators.tallies import tally_by_story
from threadtone.plans.reports import IS_STATE_SQL
from threadtone.plans.scoring import (
    RATES_SQL,
    SCORED_ROWS_SQL,
    TEXT_SCORES_SQL,
    flagged,
    aggregate_sentiment_counts,
)
from threadtone.sources.archive import Archive

_PER_POLARITY_SQL = f"""
SELECT * EXCLUDE (pos, neg), unnest(['pos', 'neg']) AS polarity, unnest([pos, neg]) AS flag,
    unnest([z_pos, z_neg]) AS margin
FROM (
    SELECT link_id, comment_id, c_score, s_score, pos, neg, z_pos, z_neg FROM ({SCORED_ROWS_SQL}))
"""


def sentiment_by_state_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by state and month, with subtotals, to track regional trends."""
    return trends.state_month_cube(
        aggregate_sentiment_counts(Archive(spark, folder), "state", "month")
    )


SENTIMENT_BY_STATE_AND_MONTH_SQL = f"""
SELECT coalesce(state, 'all') AS state, coalesce(month, 'all') AS month, count(*) AS n,
    {RATES_SQL}, avg(s.pos) - avg(s.neg) AS difference
FROM ({SCORED_ROWS_SQL}) s WHERE {IS_STATE_SQL} AND month IS NOT NULL
GROUP BY CUBE (s.state, s.month) HAVING count(*) > 0
"""


def sentiment_trend_and_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily rates, 7-day rolling rates and z-scores against the previous 28 days."""
    return trends.trend_and_spikes(
        aggregate_sentiment_counts(Archive(spark, folder), "day")
    )


SENTIMENT_TREND_AND_SPIKES_SQL = f"""
WITH days AS (
    SELECT day, count(*) AS n, sum(pos) AS n_pos, sum(neg) AS n_neg
    FROM ({SCORED_ROWS_SQL}) WHERE day IS NOT NULL GROUP BY day
), shares AS (
    SELECT day, n, n_pos / n AS pos, n_neg / n AS neg,
        sum(n_pos) OVER week / sum(n) OVER week AS pos_7d,
        sum(n_neg) OVER week / sum(n) OVER week AS neg_7d,
        sum(n_pos) OVER past / sum(n) OVER past AS q_pos,
        sum(n_neg) OVER past / sum(n) OVER past AS q_neg
    FROM days
    WINDOW week AS (ORDER BY day RANGE INTERVAL 6 DAY PRECEDING),
        past AS (ORDER BY day RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT day, n, pos, neg, pos_7d, neg_7d,
    (pos - q_pos) / nullif(sqrt(q_pos * (1 - q_pos) / n), 0) AS spike_pos,
    (neg - q_neg) / nullif(sqrt(q_neg * (1 - q_neg) / n), 0) AS spike_neg
FROM shares
"""


def top_stories_by_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 stories per polarity by Wilson lower bound, to penalize small samples."""
    archive = Archive(spark, folder)
    story_counts = tally_by_story(flagged(archive), archive.submissions)
    return highlights.most_confident_stories(story_counts)


TOP_STORIES_BY_CONFIDENCE_SQL = f"""
WITH stories AS (
    SELECT polarity, link_id, count(*) AS n, sum(flag) AS n_flagged, avg(flag) AS p, 1.96e0 AS z
    FROM ({_PER_POLARITY_SQL}) GROUP BY polarity, link_id HAVING n_flagged > 0
), bounds AS (
    SELECT *, (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)))
        / (1 + z * z / n) AS lower_bound
    FROM stories
)
SELECT polarity,
    row_number() OVER (PARTITION BY polarity ORDER BY lower_bound DESC, link_id) AS place,
    link_id, n, n_flagged, lower_bound
FROM bounds QUALIFY place <= 10
"""


def vote_score_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate vote scores with sentiment to evaluate them as candidate features."""
    archive = Archive(spark, folder)
    return votes.score_correlations(
        votes.tally_scores(flagged(archive), archive.submissions)
    )


VOTE_SCORE_CORRELATION_SQL = f"""
WITH scores AS (
    SELECT polarity, flag, unnest(['comment', 'story']) AS score_kind,
        unnest([c_score, s_score]) AS score
    FROM ({_PER_POLARITY_SQL})
), ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM scores WHERE score IS NOT NULL
    WINDOW by_score AS (PARTITION BY score_kind, polarity ORDER BY score)
), combinations(score_kind, polarity) AS (
    VALUES ('comment', 'pos'), ('comment', 'neg'), ('story', 'pos'), ('story', 'neg')
)
SELECT score_kind, polarity, count(score) AS n,
    avg(score) FILTER (flag = 1) AS mean_flagged, avg(score) FILTER (flag = 0) AS mean_unflagged,
    nullif(corr(score, flag), 'NaN') AS pearson, nullif(corr(mid_rank, flag), 'NaN') AS spearman
FROM combinations LEFT JOIN ranked USING (score_kind, polarity) GROUP BY ALL
"""


def sentiment_by_score_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by exact decile of comment and story vote scores."""
    archive = Archive(spark, folder)
    return votes.score_deciles(
        votes.tally_scores(flagged(archive), archive.submissions)
    )


SENTIMENT_BY_SCORE_DECILE_SQL = f"""
WITH scores AS (
    SELECT pos, neg, unnest(['comment', 'story']) AS score_kind, unnest([c_score, s_score]) AS score
    FROM ({SCORED_ROWS_SQL})
), ranked AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY score_kind ORDER BY score) - 1)
        // count(*) OVER (PARTITION BY score_kind) AS decile
    FROM scores WHERE score IS NOT NULL
)
SELECT score_kind, decile, min(score) AS min_score, max(score) AS max_score, count(*) AS n,
    {RATES_SQL}
FROM ranked GROUP BY ALL
"""


def sentiment_by_inferred_state(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by state, falling back to the author's last known state."""
    archive = Archive(spark, folder)
    return authors.rates_by_inferred_state(
        flagged(archive), archive.submissions, archive.comments
    )


SENTIMENT_BY_INFERRED_STATE_SQL = f"""
WITH evidence AS (
    SELECT author, created_utc, min(state) AS known
    FROM (SELECT author, created_utc, author_flair_text AS state FROM forum_comments)
    WHERE {IS_STATE_SQL} AND author <> '[deleted]' AND created_utc IS NOT NULL GROUP BY ALL
), placed AS (
    SELECT pos, neg, CASE WHEN {IS_STATE_SQL} THEN state END AS own, known
    FROM ({SCORED_ROWS_SQL}) s
    ASOF LEFT JOIN evidence e ON s.author = e.author AND s.created_utc >= e.created_utc
)
SELECT coalesce(own, known) AS state, count(*) AS n, count(*) - count(own) AS n_inferred,
    {RATES_SQL}
FROM placed WHERE state IS NOT NULL GROUP BY state
"""


def sentiment_by_author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-comment and per-author rates by activity band to detect prolific-author bias."""
    return authors.activity_bands(
        aggregate_sentiment_counts(Archive(spark, folder), "author")
    )


SENTIMENT_BY_AUTHOR_ACTIVITY_SQL = f"""
WITH authors AS (
    SELECT count(*) AS written, sum(pos) AS n_pos, sum(neg) AS n_neg
    FROM ({SCORED_ROWS_SQL}) WHERE author <> '[deleted]' GROUP BY author
)
SELECT (2 ** floor(log2(written)))::BIGINT AS band, count(*) AS n_authors, sum(written) AS n,
    sum(n_pos) / n AS pos, sum(n_neg) / n AS neg,
    avg(n_pos / written) AS author_pos, avg(n_neg / written) AS author_neg
FROM authors GROUP BY band
"""


def sentiment_by_word(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates for each word in at least 10 scored rows, for keyword lookups."""
    archive = Archive(spark, folder)
    return ngrams.rates_by_word(flagged(archive), archive.submissions)


SENTIMENT_BY_WORD_SQL = f"""
SELECT word, count(*) AS n, {RATES_SQL}
FROM (SELECT pos, neg, unnest(list_distinct(unigrams)) AS word FROM ({SCORED_ROWS_SQL}))
GROUP BY word HAVING n >= 10
"""


def strongest_comments_by_story(spark: SparkSession, folder: str) -> DataFrame:
    """Return each story's three most positive and three most negative comments as examples."""
    archive = Archive(spark, folder)
    return highlights.strongest_comments(flagged(archive), archive.submissions)


STRONGEST_COMMENTS_BY_STORY_SQL = f"""
WITH contenders AS (
    SELECT link_id, polarity, comment_id, max(margin) AS margin
    FROM ({_PER_POLARITY_SQL}) WHERE flag = 1 GROUP BY ALL
)
SELECT link_id, polarity,
    row_number() OVER (PARTITION BY link_id, polarity ORDER BY margin DESC, comment_id) AS place,
    comment_id, margin
FROM contenders QUALIFY place <= 3
"""


def title_vs_comment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare comment sentiment with story title sentiment, scoring both with the same model."""
    archive = Archive(spark, folder)
    title_counts = tally_by_story(flagged(archive), archive.submissions, "title")
    return highlights.rates_by_headline_tone(title_counts, archive.model)


TITLE_VS_COMMENT_SENTIMENT_SQL = f"""
WITH scored AS ({SCORED_ROWS_SQL}),
texts AS (SELECT link_id, pos AS comment_pos, neg AS comment_neg, title AS text FROM scored)
SELECT t.pos AS title_pos, t.neg AS title_neg, count(DISTINCT link_id) AS n_stories,
    count(*) AS n, avg(comment_pos) AS pos, avg(comment_neg) AS neg
FROM ({TEXT_SCORES_SQL}) t GROUP BY t.pos, t.neg
"""


def sentiment_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by learned topic and month, for when titles are too granular."""
    archive = Archive(spark, folder)
    topics = story_topics(normalize_comments(archive.comments))
    return rates_by_topic(flagged(archive), archive.submissions, topics)
