"""Data quality and reliability checks to run before using the reports."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import audits, reliability
from threadtone.operators.tallies import tally_by_story
from threadtone.plans.comments import (
    COMMENTS_WITH_STORIES_SQL,
    STANCE_VALUES_SQL,
    UTC_MONTH_SQL,
)
from threadtone.plans.scoring import (
    RATES_SQL,
    SCORED_ROWS_SQL,
    TEXT_SCORES_SQL,
    flagged,
)
from threadtone.sources.archive import Archive


def join_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report null, duplicate, unmatched and skewed keys on each side of the two joins."""
    archive = Archive(spark, folder)
    return audits.audit_join_keys(
        archive.comment_scan, archive.submissions, archive.labels
    )


JOIN_KEY_AUDIT_SQL = """
WITH relations(relation, opposite) AS (VALUES
    ('comment_to_story', 'story_to_comment'), ('story_to_comment', 'comment_to_story'),
    ('label_to_comment', 'comment_to_label'), ('comment_to_label', 'label_to_comment')
), counts AS (
    SELECT relation, key, count(*) AS n FROM (
        SELECT 'comment_to_story' AS relation, substr(link_id, 4) AS key FROM forum_comments
        UNION ALL SELECT 'story_to_comment', id FROM submissions
        UNION ALL SELECT 'label_to_comment', input_id FROM stance_labels
        UNION ALL SELECT 'comment_to_label', id FROM forum_comments
    ) GROUP BY ALL
)
SELECT r.relation,
    coalesce(sum(own.n), 0) AS n_rows,
    coalesce(sum(own.n) FILTER (own.key IS NULL), 0) AS null_keys,
    count(own.key) AS distinct_keys,
    count(own.key) FILTER (own.n > 1) AS repeated_keys,
    coalesce(max(own.n) FILTER (own.key IS NOT NULL), 0) AS max_key_rows,
    coalesce(sum(own.n) FILTER (other.n IS NULL), 0) AS unmatched_rows,
    coalesce(sum(own.n * other.n), 0) AS joined_rows
FROM relations r
LEFT JOIN counts own ON own.relation = r.relation
LEFT JOIN counts other ON other.relation = r.opposite AND other.key = own.key
GROUP BY r.relation
"""


def scoring_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count comments per month by outcome: scored, or the reason they were excluded."""
    archive = Archive(spark, folder)
    return audits.scoring_funnel(archive.comment_scan, archive.submissions)


SCORING_FUNNEL_SQL = rf"""
WITH paired AS (
    SELECT *, (SELECT count(*) FROM submissions s WHERE s.id = substr(c.link_id, 4)) AS pairs
    FROM forum_comments c
)
SELECT {UTC_MONTH_SQL} AS month,
    CASE WHEN pairs = 0 THEN 'no_story' WHEN body IS NULL THEN 'null_body'
        WHEN contains(body, '&gt;') THEN 'quote' WHEN contains(body, '\s') THEN 'sarcasm'
        ELSE 'scored' END AS outcome,
    count(*) AS n, sum(pairs) AS n_pairs
FROM paired GROUP BY ALL
"""


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find comments with conflicting manual labels."""
    archive = Archive(spark, folder)
    return audits.label_conflicts(archive.comment_scan, archive.labels)


LABEL_CONFLICTS_SQL = f"""
SELECT input_id, count(*) FILTER (value = 1) AS n_positive,
    count(*) FILTER (value = -1) AS n_negative, count(*) FILTER (abs(value) <> 1) AS n_other,
    count(*) * (SELECT count(*) FROM forum_comments WHERE id = input_id) AS training_rows
FROM ({STANCE_VALUES_SQL}) WHERE input_id IS NOT NULL
GROUP BY input_id HAVING sign(n_positive) + sign(n_negative) + sign(n_other) > 1
"""


def marker_filter_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rates by quote and sarcasm marker to show what the filter removes and misses."""
    archive = Archive(spark, folder)
    return audits.marker_effect(archive.comments, archive.submissions, archive.model)


MARKER_FILTER_EFFECT_SQL = rf"""
WITH texts AS (SELECT body AS text FROM ({COMMENTS_WITH_STORIES_SQL}) WHERE body IS NOT NULL)
SELECT contains(text, '&gt;') AS has_quote, contains(text, '\s') AS has_backslash_s,
    ends_with(text, '/s') AS ends_slash_s, count(*) AS n, {RATES_SQL}
FROM ({TEXT_SCORES_SQL}) GROUP BY ALL
"""


def sentiment_uncertainty_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly rates with standard errors that account for within-story correlation."""
    archive = Archive(spark, folder)
    story_tallies = tally_by_story(flagged(archive), archive.submissions, "month")
    return reliability.clustered_errors(story_tallies)


SENTIMENT_UNCERTAINTY_BY_MONTH_SQL = f"""
WITH stories AS (
    SELECT month, unnest(['pos', 'neg']) AS polarity, count(*) AS size,
        unnest([sum(pos), sum(neg)]) AS flagged
    FROM ({SCORED_ROWS_SQL}) GROUP BY month, link_id
), rated AS (
    SELECT *, sum(flagged) OVER whole / sum(size) OVER whole AS rate
    FROM stories WINDOW whole AS (PARTITION BY month, polarity)
)
SELECT month, polarity, count(*) AS n_stories, sum(size) AS n, rate,
    sqrt(sum((flagged - rate * size) ** 2) * n_stories / nullif(n_stories - 1, 0)) / n AS std_error,
    std_error ** 2 / nullif(rate * (1 - rate) / n, 0) AS design_effect
FROM rated GROUP BY month, polarity, rate
"""


def sentiment_after_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how edits and deletions between fetches change flags, to assess crawl timing bias."""
    archive = Archive(spark, folder)
    return reliability.edit_effects(archive.comment_scan, archive.model)


SENTIMENT_AFTER_EDITS_SQL = f"""
WITH changed AS (
    SELECT id,
        first(body ORDER BY retrieved_on DESC, score DESC, body DESC) AS newest,
        last(body ORDER BY retrieved_on DESC, score DESC, body DESC) AS oldest
    FROM forum_comments GROUP BY id HAVING newest IS DISTINCT FROM oldest
),
earlier AS (WITH texts AS (SELECT id, oldest AS text FROM changed) FROM ({TEXT_SCORES_SQL})),
later AS (WITH texts AS (SELECT id, newest AS text FROM changed) FROM ({TEXT_SCORES_SQL}))
SELECT CASE WHEN l.text NOT IN ('[deleted]', '[removed]') THEN 'edited' ELSE 'withdrawn' END
    AS change, e.pos AS first_pos, e.neg AS first_neg,
    count(*) AS n, avg(l.pos) AS pos, avg(l.neg) AS neg
FROM earlier e JOIN later l USING (id) GROUP BY ALL
"""
