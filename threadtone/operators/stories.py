"""Join comments to their stories.

A comment matches every submissions row of its story, so a story that was fetched twice counts its
comments twice. Only row-level outputs produce this join fan-out; all others carry the number of
matches in ``copies``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.dates import utc_day, utc_month
from threadtone.functions.forum import strip_id_prefix
from threadtone.operators.joins import skew_safe_join

STORY_COLUMNS = ("title", "s_score")
PAIR_COLUMNS = (
    "comment_id",
    "link_id",
    "state",
    "body",
    "created_utc",
    "c_score",
    *STORY_COLUMNS,
)


def normalize_comments(comments: DataFrame) -> DataFrame:
    """Rename comment columns to the report schema and add the UTC ``day`` and ``month``.

    The prefix is stripped from ``link_id`` so that it matches the story id.
    """
    renames = {"id": "comment_id", "author_flair_text": "state", "score": "c_score"}
    derived_cols = {
        "link_id": strip_id_prefix("link_id"),
        "day": utc_day(),
        "month": utc_month(),
    }
    return comments.withColumnsRenamed(renames).withColumns(derived_cols)


def normalize_stories(submissions: DataFrame) -> DataFrame:
    """Select and rename submission columns to match the report schema."""
    return submissions.selectExpr("id AS link_id", "title", "score AS s_score")


def with_stories(df: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join each comment to every row of its story, adding ``title`` and ``s_score``."""
    return skew_safe_join(df, normalize_stories(submissions), "link_id")


def count_story_rows(submissions: DataFrame, *story_keys: str) -> DataFrame:
    """Count story rows per ``link_id`` and ``story_keys`` as ``copies``."""
    grouped = normalize_stories(submissions).groupBy("link_id", *story_keys)
    return grouped.agg(F.count("*").alias("copies"))


def with_story_row_counts(
    df: DataFrame, submissions: DataFrame, *story_keys: str, how: str = "inner"
) -> DataFrame:
    """Add the ``story_keys`` columns and the number of matching story rows as ``copies``."""
    return skew_safe_join(
        df, count_story_rows(submissions, *story_keys), "link_id", how
    )


def comments_with_stories(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Join comments to their story's title and score, dropping unmatched comments."""
    return with_stories(normalize_comments(comments), submissions).select(*PAIR_COLUMNS)
