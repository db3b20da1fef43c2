"""Sentiment by author activity level and most recent self-reported state."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from threadtone.functions.dates import utc_day
from threadtone.functions.forum import is_known_author, is_state
from threadtone.functions.polarity import POLARITIES
from threadtone.operators.stories import normalize_comments
from threadtone.operators.tallies import rates, summed_counts, tally


def activity_bands(author_counts: DataFrame) -> DataFrame:
    """Compute comment- and author-weighted rates per power-of-two band of rows per author."""
    band = F.expr("shiftleft(1L, length(bin(n)) - 1)")
    return (
        author_counts.filter(is_known_author())
        .groupBy(band.alias("band"))
        .agg(
            F.count("*").alias("n_authors"),
            *summed_counts(),
            *(
                F.avg(F.col(f"n_{p}") / F.col("n")).alias(f"author_{p}")
                for p in POLARITIES
            ),
        )
        .select("band", "n_authors", "n", *rates(), "author_pos", "author_neg")
    )


def rates_by_inferred_state(
    flagged: DataFrame, submissions: DataFrame, comments: DataFrame
) -> DataFrame:
    """Compute rates by state, filling missing states from the author's most recent state flair.

    Each row of ``comments`` with a state flair, a timestamp and a known author sets that author's
    state from that second onward. Ties within a second resolve to the alphabetically first state.
    """
    has_state = F.coalesce(is_state(), F.lit(False))
    has_author_and_time = is_known_author() & F.col("created_utc").isNotNull()
    state_history = (
        normalize_comments(comments)
        .filter(is_state() & has_author_and_time)
        .groupBy("author", "created_utc")
        .agg(F.min("state").alias("state"))
    )
    # Rows that already have a state need no author or timestamp and aggregate to one row per state.
    keyed_df = flagged.filter(has_state | has_author_and_time).withColumns(
        {
            "state": F.when(has_state, F.col("state")),
            "author": F.when(~has_state, F.col("author")),
            "created_utc": F.when(~has_state, F.col("created_utc")),
        }
    )
    counts = tally(keyed_df, submissions, "author", "created_utc", "state")
    filled_df = _fill_states(
        counts.unionByName(state_history, allowMissingColumns=True)
    )
    inferred_count = F.when(F.col("author").isNotNull(), F.col("n")).otherwise(0)
    return (
        filled_df.dropna(subset=["state", "n"])
        .groupBy("state")
        .agg(*summed_counts(), F.sum(inferred_count).alias("n_inferred"))
        .select("state", "n", "n_inferred", *rates())
    )


def _fill_states(timeline: DataFrame) -> DataFrame:
    """Forward-fill each author's missing states, first within each day and then across days.

    An author has at most two rows per second in the first pass and one row per day and state in
    the second, so even a bot that writes most of the comments cannot overload a single task.
    """

    def forward_fill_state(window: WindowSpec) -> Column:
        ordered_window = window.orderBy("created_utc", F.asc_nulls_last("state"))
        running_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.last("state", ignorenulls=True).over(running_window)

    return (
        timeline.withColumn("day", utc_day())
        .withColumn("state", forward_fill_state(Window.partitionBy("author", "day")))
        .groupBy("author", "day", "state")
        .agg(F.max("created_utc").alias("created_utc"), *summed_counts())
        .withColumn("state", forward_fill_state(Window.partitionBy("author")))
    )
