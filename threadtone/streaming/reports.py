"""Streaming jobs that incrementally update time-based reports and raise alerts.

Each micro-batch is aggregated like a batch job and merged into the stored counts. A streaming
aggregation would have to join every comment to its story first, causing skew by sending all of a
hot story's comments to one task. It would also scan the whole story table for every batch, whereas
these jobs look up only the stories that the batch references.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtone.functions.forum import is_state
from threadtone.jobs.daily_report import daily_table
from threadtone.model import SentimentModel
from threadtone.operators.alerts import (
    DEFAULT_RULE,
    AlertRule,
    first_alerts,
    hourly_tallies,
)
from threadtone.operators.tallies import net_tallies, roll_up, tally
from threadtone.operators.trends import state_week_tallies
from threadtone.sources import schemas
from threadtone.sources.stored_table import PartitionedTable, month_partition
from threadtone.streaming.batches import merge_once, start_job
from threadtone.streaming.story_lookup import classify_batch, make_story_lookup


def start_daily_sentiment(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``daily_table`` in ``folder``; late comments update their day."""
    daily_counts = daily_table(comments.sparkSession, folder)
    lookup_stories = make_story_lookup(submissions, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_batch(batch, model, "day")
        batch_counts = tally(classified, lookup_stories(classified), "day")
        merge_once(
            daily_counts, batch_id, batch_counts, lambda df: net_tallies(df, "day")
        )

    return start_job(
        "daily_sentiment", model.identity, comments, process_batch, folder, interval
    )


def state_week_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of counts and rates per state and seven-day window."""
    schema = f"state string, window_start date, {schemas.COUNTS_AND_RATES}"
    return PartitionedTable(
        spark, folder, schema, month_partition(F.col("window_start"))
    )


def start_state_weeks(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``state_week_table``. A window starts at every UTC midnight."""
    weekly_counts = state_week_table(comments.sparkSession, folder)
    lookup_stories = make_story_lookup(submissions, folder)

    def sum_by_state_window(df: DataFrame) -> DataFrame:
        return net_tallies(df, "state", "window_start")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_batch(batch, model, "state", "day")
        batch_counts = tally(classified, lookup_stories(classified), "state", "day")
        merge_once(
            weekly_counts,
            batch_id,
            state_week_tallies(batch_counts),
            sum_by_state_window,
        )

    state_comments = comments.filter(is_state("author_flair_text"))
    return start_job(
        "state_weeks", model.identity, state_comments, process_batch, folder, interval
    )


def alert_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of active alerts, with at most one per day and polarity."""
    schema = (
        "day date, polarity string, hour int, n bigint, rate double, expected double, "
        "departure double"
    )
    return PartitionedTable(spark, f"{folder}/alerts", schema, F.col("polarity"))


def start_alerts(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    folder: str,
    interval: str | None = None,
    rule: AlertRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Write an alert to ``alert_table`` as soon as a day's cumulative rate violates ``rule``.

    The rule is defined on complete hours. An alert based on a partial hour is updated or retracted
    when the remaining rows arrive, as is one whose baseline is changed by late data, so results do
    not depend on batch boundaries. An alert stays active even if later hours return to normal. At
    most 25 rows are stored per day, so the rule is re-evaluated on all rows after each batch.
    """
    spark = comments.sparkSession
    alerts = alert_table(spark, folder)
    schema = f"day date, hour int, {schemas.COUNTS}"
    hourly_counts = PartitionedTable(
        spark, f"{folder}/hours", schema, month_partition(F.col("day"))
    )
    lookup_stories = make_story_lookup(submissions, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_batch(batch, model, "day", "retrieved_on")
        batch_counts = hourly_tallies(classified, lookup_stories(classified))
        merge_once(
            hourly_counts, batch_id, batch_counts, lambda df: roll_up(df, "day", "hour")
        )
        snapshot = alerts.latest()
        snapshot.replace(snapshot.parts, first_alerts(hourly_counts.read(), rule))

    return start_job(
        "alerts", model.identity, comments, process_batch, folder, interval
    )
