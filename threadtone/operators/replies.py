"""Sentiment along reply chains. All operators take one scored row per comment id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.forum import parent_comment_id, is_top_level
from threadtone.functions.polarity import POLARITIES
from threadtone.model import SentimentModel
from threadtone.operators.joins import skew_safe_join
from threadtone.operators.scoring import score
from threadtone.operators.tallies import count_flags, rates, rates_by
from threadtone.operators.versions import latest_comments
from threadtone.runtime import materialize_table

_JUMPS_PER_PASS = 3


def reply_graph(comments: DataFrame, model: SentimentModel) -> DataFrame:
    """Materialize the ``id``, ``parent_id`` and flags of each comment's latest version."""
    scored = score(latest_comments(comments), model)
    return materialize_table(scored.select("id", "parent_id", *POLARITIES))


def reply_transitions(graph: DataFrame) -> DataFrame:
    """Compute the sentiment rates of replies, grouped by the parent comment's flags."""
    reply_tallies = count_flags(graph, parent_comment_id().alias("id"))
    parents = graph.select("id", *(F.col(p).alias(f"parent_{p}") for p in POLARITIES))
    return rates_by(reply_tallies.join(parents, "id"), "parent_pos", "parent_neg")


def rates_by_depth(graph: DataFrame) -> DataFrame:
    """Compute rates by reply depth; ``depth`` is null for comments with no top-level root."""
    with_depth = graph.join(find_roots(graph), "id", "left")
    return count_flags(with_depth, "depth").select("depth", "n", *rates())


def tree_summaries(graph: DataFrame) -> DataFrame:
    """Summarize each reply tree: its root's flags, size, maximum depth and flag counts."""
    is_root = F.col("depth") == 0
    return (
        graph.join(find_roots(graph), "id")
        .groupBy("root_id")
        .agg(
            *(F.max(F.when(is_root, F.col(p))).alias(f"root_{p}") for p in POLARITIES),
            F.count("*").alias("n"),
            F.max("depth").alias("max_depth"),
            *(F.sum(p).alias(f"n_{p}") for p in POLARITIES),
        )
    )


def find_roots(graph: DataFrame) -> DataFrame:
    """Return the ``root_id`` and ``depth`` of every comment that resolves to a top-level root."""
    roots = graph.filter(is_top_level()).select("id", F.col("id").alias("ancestor"))
    pointers = graph.select(
        "id", parent_comment_id().alias("ancestor"), F.expr("1L AS distance")
    )
    resolved = _resolve_root_pointers(pointers.dropna())
    descendants = skew_safe_join(
        resolved, roots.select("ancestor"), "ancestor", "left_semi"
    )
    return descendants.unionByName(roots.withColumn("distance", F.lit(0))).select(
        "id",
        F.col("ancestor").alias("root_id"),
        F.col("distance").cast("int").alias("depth"),
    )


def _resolve_root_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each id to its first ancestor without a pointer, dropping ids that reach a cycle.

    Uses pointer jumping. Each pass resolves the short chains and recurses on the remaining
    pointers, which now span four times the distance. The number of passes is therefore
    logarithmic in the depth, and each pass processes fewer rows. Every acyclic chain terminates,
    so if a pass resolves nothing, only cycles remain.
    """
    jumped = pointers
    for _ in range(_JUMPS_PER_PASS):
        jumped = _jump_pointers(jumped, pointers)
    jumped = materialize_table(jumped)
    resolved = jumped.filter("at_end").drop("at_end")
    if not jumped.agg(F.bool_or("at_end") & ~F.bool_and("at_end")).first()[0]:
        return resolved
    partially_resolved = _resolve_root_pointers(
        jumped.filter("NOT at_end").drop("at_end")
    )
    return resolved.union(_jump_pointers(partially_resolved, resolved).drop("at_end"))


def _jump_pointers(pointers: DataFrame, lookup: DataFrame) -> DataFrame:
    """Advance each pointer to its ancestor's target in ``lookup``; set ``at_end`` if unmatched."""
    next_hops = lookup.toDF("ancestor", "next_ancestor", "next_distance")
    return skew_safe_join(pointers, next_hops, "ancestor", "left").selectExpr(
        "id",
        "coalesce(next_ancestor, ancestor) AS ancestor",
        "distance + coalesce(next_distance, 0) AS distance",
        "next_ancestor IS NULL AS at_end",
    )
