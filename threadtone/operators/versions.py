"""Deduplicate comments and stories that were fetched more than once, keeping the latest version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns used to order the versions of an id, most significant first.
COMMENT_PRECEDENCE = (
    "retrieved_on",
    "score",
    "body",
    "created_utc",
    "link_id",
    "parent_id",
    "author",
    "author_flair_text",
)
SUBMISSION_PRECEDENCE = ("retrieved_on", "score", "title", "created_utc")


def latest_versions(fetches: DataFrame, precedence: Sequence[str]) -> DataFrame:
    """Deduplicate by ``id``, keeping the row ranked highest by ``precedence``; nulls rank lowest.

    Map-side partial aggregation prevents skew from heavily duplicated ids. Columns other than
    ``id`` and those in ``precedence`` are dropped.
    """
    latest = fetches.groupBy("id").agg(F.max(F.struct(*precedence)).alias("newest"))
    return latest.select(
        "id", *(f"newest.{c}" for c in fetches.columns if c in precedence)
    )


def latest_comments(comments: DataFrame) -> DataFrame:
    """Return the latest version of each comment."""
    return latest_versions(comments, COMMENT_PRECEDENCE)
