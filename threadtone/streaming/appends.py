"""Append-only streaming jobs that write one result per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtone.jobs.backfill import scored_table
from threadtone.jobs.ingest import sanitize_lines
from threadtone.model import SentimentModel
from threadtone.operators.scoring import SCORED_COLUMNS
from threadtone.operators.stories import with_stories
from threadtone.sources import schemas
from threadtone.sources.screening import read_validated
from threadtone.streaming.batches import append_once, start, start_job
from threadtone.streaming.story_lookup import classify_batch, make_story_lookup


def start_sanitizing(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append the text views of incoming JSON lines to a table, quarantining invalid lines."""
    writer = sanitize_lines(lines).writeStream.format("parquet").partitionBy("status")
    return start(writer.option("path", f"{folder}/views"), folder, interval)


def read_sanitized(spark: SparkSession, folder: str) -> DataFrame:
    """Read the validated table written by ``start_sanitizing``."""
    return read_validated(spark, f"{folder}/views", schemas.TEXT_VIEWS)


def start_classifying(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify incoming comments, join them to their stories and append them to the scored table.

    Each micro-batch is scored like a batch job, which supports models of any size, and reads only
    the stories it references.
    """
    output_table = scored_table(comments.sparkSession, f"{folder}/scored")
    lookup_stories = make_story_lookup(submissions, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        classified_df = classify_batch(
            batch_df, model, "comment_id", "state", "created_utc", "c_score"
        )
        enriched_df = with_stories(classified_df, lookup_stories(classified_df))
        append_once(output_table, batch_id, enriched_df.select(*SCORED_COLUMNS))

    return start_job(
        "classifying", model.identity, comments, process_batch, folder, interval
    )


def read_classified(spark: SparkSession, folder: str) -> DataFrame:
    """Read the scored table written by ``start_classifying``."""
    return scored_table(spark, f"{folder}/scored").read()
