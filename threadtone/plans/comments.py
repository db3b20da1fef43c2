"""Plans that filter, sample and deduplicate comments, and join them to stories and labels."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.draws import in_sample
from threadtone.functions.forum import has_no_markers
from threadtone.jobs.records import VERSION_COLUMNS, comment_table
from threadtone.operators import labels, stories
from threadtone.runtime import work_folder
from threadtone.sources.archive import Archive

SAMPLE_FRACTION = 0.2

UTC_DAY_SQL = "make_timestamp_ms(created_utc * 1000)::DATE"
UTC_MONTH_SQL = f"strftime({UTC_DAY_SQL}, '%Y-%m')"
UNMARKED_SQL = r"NOT contains(body, '&gt;') AND NOT contains(body, '\s')"


def filter_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return comments eligible for scoring: non-null body with no quote or sarcasm markers."""
    return (
        Archive(spark, folder)
        .comment_scan.filter(has_no_markers())
        .select("id", "body")
    )


FILTER_COMMENTS_SQL = f"SELECT id, body FROM forum_comments WHERE {UNMARKED_SQL}"


def comments_with_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Join each comment to its story's title and score."""
    archive = Archive(spark, folder)
    return stories.comments_with_stories(archive.comment_scan, archive.submissions)


COMMENTS_WITH_STORIES_SQL = """
SELECT c.id AS comment_id, s.id AS link_id, author_flair_text AS state, body, c.created_utc,
    c.score AS c_score, title, s.score AS s_score
FROM forum_comments c JOIN submissions s ON s.id = substr(c.link_id, 4)
"""


def sample_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministically sample 20% of comment IDs and join to stories, for cheap trial runs."""
    archive = Archive(spark, folder)
    sampled_comments = archive.comment_scan.filter(in_sample("id", SAMPLE_FRACTION))
    return stories.comments_with_stories(sampled_comments, archive.submissions)


def labeled_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Join manual labels to their comments and add the positive and negative training targets."""
    archive = Archive(spark, folder)
    return labels.labeled_comments(archive.comment_scan, archive.labels)


STANCE_VALUES_SQL = """
SELECT *,
    CASE WHEN regexp_full_match(stance, ' *[+-]?[0-9]+ *') THEN stance::DOUBLE ELSE 0 END AS value
FROM stance_labels
"""
LABELED_COMMENTS_SQL = f"""
SELECT id, body, created_utc, author_flair_text, link_id, stance,
    (value = 1)::INT AS positive, (value = -1)::INT AS negative
FROM forum_comments JOIN ({STANCE_VALUES_SQL}) ON input_id = id
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each labeled row to the ``train`` or ``test`` split for each polarity."""
    return labels.split_train_test(labeled_comments(spark, folder))


# Deduplicate the `fetches` relation, keeping the latest row per ID.
NEWEST_COMMENT_FETCHES_SQL = """
SELECT id, link_id, parent_id, author, author_flair_text, body, created_utc, retrieved_on, score
FROM fetches
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY retrieved_on DESC, score DESC, body DESC, created_utc DESC, link_id DESC,
        parent_id DESC, author DESC, author_flair_text DESC) = 1
"""


def latest_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate overlapping crawls into a stored table of each comment's latest version."""
    table = comment_table(spark, work_folder(spark, "comments"))
    return (
        table.upsert(Archive(spark, folder).comment_scan).read().drop(*VERSION_COLUMNS)
    )


LATEST_COMMENTS_SQL = (
    f"WITH fetches AS (FROM forum_comments) {NEWEST_COMMENT_FETCHES_SQL}"
)
