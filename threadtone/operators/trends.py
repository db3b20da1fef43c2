"""Sentiment over time: rolling windows, spikes and regional subtotals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.forum import is_state
from threadtone.functions.polarity import POLARITIES
from threadtone.functions.stats import departure
from threadtone.operators.charts import with_difference
from threadtone.operators.tallies import rates, roll_up, summed_counts

WEEK_DAYS = 7
BASELINE_DAYS = 28

# Key value that identifies a subtotal row.
SUBTOTAL_KEY = "all"


def explode_trailing_windows(
    tallies: DataFrame, min_lag: int, max_lag: int
) -> DataFrame:
    """Replicate each dated tally once per lag, stored in ``age``, shifting ``day`` forward by it.

    Grouping the result by day gives trailing calendar windows without sorting the series.
    """
    lags = F.explode(F.sequence(F.lit(min_lag), F.lit(max_lag)))
    exploded = tallies.dropna(subset=["day"]).withColumn("age", lags)
    return exploded.withColumn("day", F.date_add("day", "age"))


def trend_and_spikes(daily_tallies: DataFrame) -> DataFrame:
    """Compute daily rates, pooled trailing 7-day rates and deviations from the prior 28 days."""

    def window_sum(count_col: str, min_lag: int, max_lag: int) -> Column:
        return F.sum(F.when(F.col("age").between(min_lag, max_lag), F.col(count_col)))

    def rate(polarity: str, min_lag: int, max_lag: int) -> Column:
        return window_sum(f"n_{polarity}", min_lag, max_lag) / window_sum(
            "n", min_lag, max_lag
        )

    def spike_score(polarity: str) -> Column:
        return departure(
            rate(polarity, 0, 0),
            window_sum("n", 0, 0),
            rate(polarity, 1, BASELINE_DAYS),
        )

    return (
        explode_trailing_windows(daily_tallies, 0, BASELINE_DAYS)
        .groupBy("day")
        .agg(
            window_sum("n", 0, 0).alias("n"),
            *(rate(p, 0, 0).alias(p) for p in POLARITIES),
            *(rate(p, 0, WEEK_DAYS - 1).alias(f"{p}_7d") for p in POLARITIES),
            *(spike_score(p).alias(f"spike_{p}") for p in POLARITIES),
        )
        .dropna(subset=["n"])
    )


def state_week_tallies(tallies: DataFrame) -> DataFrame:
    """Sum daily tallies by state over seven-day sliding windows, one starting on each day."""
    windows = explode_trailing_windows(tallies.filter(is_state()), 0, WEEK_DAYS - 1)
    return roll_up(
        windows, "state", F.date_sub("day", WEEK_DAYS - 1).alias("window_start")
    )


def state_month_cube(tallies: DataFrame) -> DataFrame:
    """Compute rates by state and month, with subtotals over either or both keyed as ``all``."""
    cube = (
        tallies.filter(is_state() & F.col("month").isNotNull())
        .cube("state", "month")
        .agg(*summed_counts())
        .fillna(SUBTOTAL_KEY, ["state", "month"])
    )
    return with_difference(cube.select("state", "month", "n", *rates()))
