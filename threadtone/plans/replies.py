"""Sentiment along reply chains, using the latest version of each comment."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import replies
from threadtone.plans.scoring import RATES_SQL, SCORED_LATEST_SQL
from threadtone.sources.archive import Archive

_REPLY_TREES_SQL = f"""
WITH RECURSIVE graph AS MATERIALIZED (SELECT id, parent_id, pos, neg FROM ({SCORED_LATEST_SQL})),
trees AS (
    SELECT id, id AS root_id, 0 AS depth FROM graph WHERE starts_with(parent_id, 't3_')
    UNION ALL
    SELECT graph.id, root_id, depth + 1 FROM graph JOIN trees ON parent_id = 't1_' || trees.id
)
"""


def reply_sentiment_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute reply sentiment rates grouped by the parent comment's sentiment."""
    return replies.reply_transitions(_build_reply_graph(spark, folder))


REPLY_SENTIMENT_TRANSITIONS_SQL = f"""
WITH graph AS MATERIALIZED (SELECT id, parent_id, pos, neg FROM ({SCORED_LATEST_SQL}))
SELECT parent.pos AS parent_pos, parent.neg AS parent_neg, count(*) AS n,
    avg(reply.pos) AS pos, avg(reply.neg) AS neg
FROM graph reply JOIN graph parent ON reply.parent_id = 't1_' || parent.id GROUP BY ALL
"""


def sentiment_by_reply_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sentiment rates by depth in the reply tree."""
    return replies.rates_by_depth(_build_reply_graph(spark, folder))


SENTIMENT_BY_REPLY_DEPTH_SQL = f"""
{_REPLY_TREES_SQL}
SELECT depth, count(*) AS n, {RATES_SQL} FROM graph LEFT JOIN trees USING (id) GROUP BY depth
"""


def reply_tree_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the size, depth and sentiment of each top-level comment's reply tree."""
    return replies.tree_summaries(_build_reply_graph(spark, folder))


REPLY_TREE_SENTIMENT_SQL = f"""
{_REPLY_TREES_SQL}
SELECT root_id, root.pos AS root_pos, root.neg AS root_neg, count(*) AS n,
    max(depth) AS max_depth, sum(member.pos) AS n_pos, sum(member.neg) AS n_neg
FROM trees JOIN graph member USING (id) JOIN graph root ON root.id = root_id GROUP BY ALL
"""


def _build_reply_graph(spark: SparkSession, folder: str) -> DataFrame:
    archive = Archive(spark, folder)
    return replies.reply_graph(archive.comment_scan, archive.model)
