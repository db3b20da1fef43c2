"""Plans that score the archive's comments with its saved model."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import scoring
from threadtone.operators.tallies import tally
from threadtone.operators.versions import latest_comments
from threadtone.plans.comments import (
    LATEST_COMMENTS_SQL,
    UNMARKED_SQL,
    UTC_DAY_SQL,
    UTC_MONTH_SQL,
)
from threadtone.plans.text import TEXT_VIEWS_SQL
from threadtone.sources.archive import Archive

# Score the `text` column of the `texts` relation, adding views, margins, probabilities and flags.
TEXT_SCORES_SQL = f"""
WITH views AS MATERIALIZED (SELECT *, row_number() OVER () AS doc FROM ({TEXT_VIEWS_SQL})),
sums AS (
    SELECT doc, sum(pos_weight) AS pos_sum, sum(neg_weight) AS neg_sum
    FROM (SELECT doc, unnest(bag) AS term FROM views) JOIN term_weights USING (term) GROUP BY doc
)
SELECT views.*,
    coalesce(pos_sum, 0) - 1.5 AS z_pos, coalesce(neg_sum, 0) - 1.25 AS z_neg,
    1 / (1 + exp(-z_pos)) AS p_pos, 1 / (1 + exp(-z_neg)) AS p_neg,
    (p_pos > 0.2)::INT AS pos, (p_neg > 0.25)::INT AS neg
FROM views LEFT JOIN sums USING (doc)
"""
# The scored table, with every column that a report might need.
SCORED_ROWS_SQL = f"""
WITH pairs AS (
    SELECT c.id AS comment_id, s.id AS link_id, author_flair_text AS state, c.author, body AS text,
        c.created_utc, c.retrieved_on, s.created_utc AS posted_utc, title,
        c.score AS c_score, s.score AS s_score
    FROM forum_comments c JOIN submissions s ON s.id = substr(c.link_id, 4)
    WHERE {UNMARKED_SQL}
), texts AS (SELECT *, {UTC_DAY_SQL} AS day, {UTC_MONTH_SQL} AS month FROM pairs)
FROM ({TEXT_SCORES_SQL})
"""
SCORED_LATEST_SQL = f"""
WITH texts AS (SELECT *, body AS text FROM ({LATEST_COMMENTS_SQL})) FROM ({TEXT_SCORES_SQL})
"""
RATES_SQL = "avg(pos) AS pos, avg(neg) AS neg"


def flagged(archive: Archive) -> DataFrame:
    """Score the archive's comments, excluding those with quote or sarcasm markers."""
    return scoring.flag_comments(archive.comments, archive.model)


def aggregate_sentiment_counts(archive: Archive, *keys: str) -> DataFrame:
    """Aggregate the archive's scored comments into sentiment counts grouped by ``keys``."""
    return tally(flagged(archive), archive.submissions, *keys)


def score_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the margin and probability of each polarity for every comment row."""
    archive = Archive(spark, folder)
    scored = scoring.score(archive.comments, archive.model)
    return scored.select("id", "z_pos", "z_neg", "p_pos", "p_neg")


SCORE_PROBABILITIES_SQL = f"""
WITH texts AS (SELECT id, body AS text FROM forum_comments)
SELECT id, z_pos, z_neg, p_pos, p_neg FROM ({TEXT_SCORES_SQL})
"""


def classify_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Build the scored table for all reports: comments joined to stories, with sentiment flags."""
    archive = Archive(spark, folder)
    return scoring.classify_comments(
        archive.comments, archive.submissions, archive.model
    )


CLASSIFY_COMMENTS_SQL = f"""
SELECT comment_id, link_id, state, created_utc, title, c_score, s_score, pos, neg
FROM ({SCORED_ROWS_SQL})
"""


def explain_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three contributing terms for each flag on a comment's latest version."""
    archive = Archive(spark, folder)
    return scoring.explain_flags(latest_comments(archive.comment_scan), archive.model)


EXPLAIN_FLAGS_SQL = f"""
WITH counts AS (
    SELECT id, pos, neg, term, pos_weight, neg_weight, count(*) AS n
    FROM (SELECT id, pos, neg, unnest(bag) AS term FROM ({SCORED_LATEST_SQL}))
    JOIN term_weights USING (term) GROUP BY ALL
), contributions AS (
    SELECT id, 'pos' AS polarity, term, n, n * pos_weight AS contribution FROM counts WHERE pos = 1
    UNION ALL SELECT id, 'neg', term, n, n * neg_weight FROM counts WHERE neg = 1
)
SELECT id, polarity,
    row_number() OVER (PARTITION BY id, polarity ORDER BY contribution DESC, term) AS place,
    term, n, contribution
FROM contributions WHERE contribution > 0 QUALIFY place <= 3
"""
