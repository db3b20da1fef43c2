"""Comment activity per story: first-day metrics and sessionization into bursts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.dates import SECONDS_PER_DAY
from threadtone.operators.stories import with_story_row_counts
from threadtone.operators.tallies import (
    COUNT_COLUMNS,
    flag_counts,
    rates,
    scale,
    summed_counts,
)

# Maximum inactivity gap within a burst, in seconds.
BURST_GAP = 1_800


def posting_times(submissions: DataFrame) -> DataFrame:
    """Count story rows per ``link_id`` and ``posted_utc`` as ``copies``."""
    keys = F.col("id").alias("link_id"), F.col("created_utc").alias("posted_utc")
    return submissions.groupBy(*keys).agg(F.count("*").alias("copies")).dropna()


def tally_first_day_comments(
    counts_by_second: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return counts and ``first_delay`` for comments created within 24 hours of a posting.

    ``counts_by_second`` is keyed by ``link_id`` and ``created_utc``. To avoid a range join, a
    running sum per story and day tracks how many 24-hour windows are open at each second. A window
    opens on the posting day, carries over into the next day, and closes during that day.
    """
    posted_utc = F.col("posted_utc")
    copies = F.col("copies")
    cutoff_utc = F.try_add(posted_utc, F.lit(SECONDS_PER_DAY))

    def to_epoch_day(timestamp: Column) -> Column:
        return F.floor(timestamp / SECONDS_PER_DAY).alias("day")

    def make_event(day: Column, timestamp: Column, delta: Column) -> Column:
        return F.struct(day, timestamp.alias("created_utc"), delta.alias("change"))

    events = F.array(
        make_event(to_epoch_day(posted_utc), posted_utc, copies),
        make_event(to_epoch_day(cutoff_utc), posted_utc, copies),
        make_event(to_epoch_day(cutoff_utc), cutoff_utc, -copies),
    )
    timeline = counts_by_second.select(
        "*", to_epoch_day(F.col("created_utc"))
    ).unionByName(
        postings.select("link_id", posted_utc, F.inline(events)),
        allowMissingColumns=True,
    )
    running_window = Window.partitionBy("link_id", "day").orderBy("created_utc")
    first_day_counts = (
        timeline.withColumn("open", F.sum("change").over(running_window))
        .withColumn(
            "first_delay", F.col("created_utc") - F.max(posted_utc).over(running_window)
        )
        .filter("n > 0 AND open > 0")
    )
    return scale(first_day_counts, F.col("open")).select(
        "link_id", *COUNT_COLUMNS, "first_delay"
    )


def first_day_reactions(matches: DataFrame) -> DataFrame:
    """Aggregate first-day matches, or previous results, into counts and rates per story."""
    return (
        matches.groupBy("link_id")
        .agg(*summed_counts(), F.min("first_delay").alias("first_delay"))
        .select("link_id", *COUNT_COLUMNS, *rates(), "first_delay")
    )


def activity_spans(
    flagged: DataFrame, submissions: DataFrame, gap: int = BURST_GAP
) -> DataFrame:
    """Count each story's scored rows in ``gap``-second buckets, which cannot span two bursts."""
    bucket_counts = (
        flagged.filter(F.col("created_utc").isNotNull())
        .groupBy("link_id", F.floor(F.col("created_utc") / gap))
        .agg(
            F.min("created_utc").alias("first_utc"),
            F.max("created_utc").alias("last_utc"),
            *flag_counts(),
        )
    )
    spans = scale(with_story_row_counts(bucket_counts, submissions), F.col("copies"))
    return spans.select("link_id", "first_utc", "last_utc", *COUNT_COLUMNS)


def merge_into_bursts(spans: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Merge each story's spans, or previous bursts, that are at most ``gap`` seconds apart.

    A story has about one span per ``gap`` seconds of activity, regardless of its comment count.
    """
    story_window = Window.partitionBy("link_id").orderBy("first_utc")
    prev_max_end = F.max("last_utc").over(
        story_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_silence", F.col("first_utc") - prev_max_end > gap)
        .withColumn("burst", F.count_if("after_silence").over(story_window))
        .groupBy("link_id", "burst")
        .agg(
            F.min("first_utc").alias("first_utc"),
            F.max("last_utc").alias("last_utc"),
            *summed_counts(),
        )
        .select("link_id", "first_utc", "last_utc", *COUNT_COLUMNS, *rates())
    )
