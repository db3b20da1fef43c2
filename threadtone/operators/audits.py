"""Input data quality checks: join keys, conflicting labels and filtered rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.forum import QUOTE_MARKER, SARCASM_MARKER, strip_id_prefix
from threadtone.model import SentimentModel
from threadtone.operators.labels import count_labels
from threadtone.operators.scoring import flag_comments
from threadtone.operators.stories import normalize_comments, with_story_row_counts
from threadtone.operators.tallies import rates, tally


def audit_join_keys(
    comments: DataFrame, submissions: DataFrame, labels: DataFrame
) -> DataFrame:
    """Report null, duplicate, hot and unmatched keys on both sides of the story and label joins.

    Only per-key row counts are joined, so this is safe to run even when the actual join is not.
    """
    story_keys = comments.select(strip_id_prefix("link_id"))
    story_audit = _audit_both_sides(comment=story_keys, story=submissions.select("id"))
    label_audit = _audit_both_sides(
        label=labels.select("input_id"), comment=comments.select("id")
    )
    return story_audit.union(label_audit)


def _audit_both_sides(**sides: DataFrame) -> DataFrame:
    """Return one audit row per join side. Each keyword maps a side's name to its key DataFrame."""
    left, right = sides

    def count_rows_per_key(side: str) -> DataFrame:
        return sides[side].toDF("key").groupBy("key").agg(F.count("*").alias(side))

    counts = (
        count_rows_per_key(left)
        .join(count_rows_per_key(right), "key", "full")
        .fillna(0)
    )
    metrics = F.array(_key_audit_metrics(left, right), _key_audit_metrics(right, left))
    return counts.agg(metrics.alias("findings")).select(F.inline("findings"))


def _key_audit_metrics(side: str, other_side: str) -> Column:
    """Build one side's audit metrics as an aggregate over both sides' per-key row counts."""
    row_count = F.col(side)
    match_count = F.col(other_side)
    non_null_count = F.when(F.col("key").isNotNull(), row_count).otherwise(0)
    metrics = {
        "n_rows": F.sum(row_count),
        "null_keys": F.sum(row_count - non_null_count),
        "distinct_keys": F.count_if(non_null_count > 0),
        "repeated_keys": F.count_if(non_null_count > 1),
        "max_key_rows": F.max(non_null_count),
        "unmatched_rows": F.sum(F.when(match_count == 0, row_count)),
        "joined_rows": F.sum(row_count * match_count),
    }
    return F.struct(
        F.lit(f"{side}_to_{other_side}").alias("relation"),
        *(F.coalesce(metric, F.lit(0)).alias(name) for name, metric in metrics.items()),
    )


def label_conflicts(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ids with conflicting labels and the number of training rows each produces."""
    conflicts = (
        count_labels(labels)
        .withColumn("n_other", F.expr("n - n_pos - n_neg"))
        .filter(F.greatest("n_pos", "n_neg", "n_other") < F.col("n"))
    )
    fetch_counts = comments.groupBy("id").agg(F.count("*").alias("fetches"))
    return conflicts.join(fetch_counts, "id", "left").selectExpr(
        "id AS input_id",
        "n_pos AS n_positive",
        "n_neg AS n_negative",
        "n_other",
        "n * coalesce(fetches, 0) AS training_rows",
    )


def scoring_funnel(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count comment rows by month and outcome: scored, or the first reason for exclusion."""
    body = F.col("body")
    body_outcome = (
        F.when(body.isNull(), "null_body")
        .when(body.contains(QUOTE_MARKER), "quote")
        .when(body.contains(SARCASM_MARKER), "sarcasm")
        .otherwise("scored")
    )
    comment_outcomes = normalize_comments(comments).withColumn("outcome", body_outcome)
    story_counts = comment_outcomes.groupBy("link_id", "month", "outcome").count()
    outcome = F.when(F.col("copies") == 0, "no_story").otherwise(F.col("outcome"))
    return (
        with_story_row_counts(story_counts, submissions, how="left")
        .fillna(0, ["copies"])
        .groupBy("month", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("n"),
            F.sum(F.col("count") * F.col("copies")).alias("n_pairs"),
        )
    )


def marker_effect(
    comments: DataFrame, submissions: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute rates by the markers in the body, including ``/s``, which is not filtered out."""
    body = F.col("body")
    marker_flags = {
        "has_quote": body.contains(QUOTE_MARKER),
        "has_backslash_s": body.contains(SARCASM_MARKER),
        "ends_slash_s": body.endswith("/s"),
    }
    flagged = flag_comments(comments.withColumns(marker_flags), model, markers=())
    return tally(flagged, submissions, *marker_flags).select(
        *marker_flags, "n", *rates()
    )
