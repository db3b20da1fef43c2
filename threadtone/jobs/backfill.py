"""Resumable backfill that scores the full comment archive in batches of months."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.functions.dates import utc_day, utc_month
from threadtone.model import SentimentModel
from threadtone.operators.scoring import classify_comments
from threadtone.operators.tallies import flag_counts
from threadtone.sources import schemas
from threadtone.sources.files import Location
from threadtone.sources.run_record import claim_output, files_digest
from threadtone.sources.stored_table import (
    NULL_DATE_PARTITION,
    PartitionedTable,
    month_partition,
)


def scored_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the scored table at ``folder``, partitioned by the month of ``created_utc``."""
    return PartitionedTable(spark, folder, schemas.SCORED, month_partition(utc_day()))


def backfill_scores(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    table: PartitionedTable,
    months_per_commit: int = 12,
    max_months: int | None = None,
) -> list[str]:
    """Score the months not marked complete in ``table`` and return those still pending.

    Each batch of months is committed atomically with its completion metadata, so a restart skips
    completed months and rewrites partially written ones. Restarting with a different model or
    different input files is rejected. ``max_months`` limits the months processed in one run.
    """
    inputs = {
        "comments_files": files_digest(comments),
        "submissions_files": files_digest(submissions),
    }
    claim_output(Location(table.spark, table.folder), inputs | model.identity)
    version = table.latest()
    completed_months = version.notes.get("complete_months", [])
    filters = _month_filters(comments)
    pending_months = sorted(filters.keys() - set(completed_months))
    planned_months = pending_months[:max_months]
    for start in range(0, len(planned_months), months_per_commit):
        months = planned_months[start : start + months_per_commit]
        batch_df = comments.filter(reduce(or_, (filters[month] for month in months)))
        completed_months = sorted([*completed_months, *months])
        scored_df = classify_comments(batch_df, submissions, model)
        version = version.replace(months, scored_df, complete_months=completed_months)
    return pending_months[len(planned_months) :]


def monthly_counts(scored_df: DataFrame) -> DataFrame:
    """Count rows, distinct comments and sentiment flags per month, to reconcile a backfill."""
    return (
        scored_df.groupBy(utc_month().alias("month"))
        .agg(F.count_distinct("comment_id").alias("n_comments"), *flag_counts())
        .select("month", "n", "n_comments", "n_pos", "n_neg")
    )


def _month_filters(comments: DataFrame) -> dict[str, Column]:
    """Build a time range filter for each month with comments, for Parquet predicate pushdown."""
    time = F.col("created_utc")
    bounds = (
        comments.groupBy(month_partition(utc_day()))
        .agg(F.min(time), F.max(time))
        .collect()
    )
    return {
        month: (
            utc_day().isNull()
            if month == NULL_DATE_PARTITION
            else time.between(start, end)
        )
        for month, start, end in bounds
    }
