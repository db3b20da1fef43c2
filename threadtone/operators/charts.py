"""Reshape reports into datasets for the time series chart and the state maps."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.runtime import materialize

# Days with known bad crawl data.
BAD_DAYS = (datetime.date(2018, 12, 31),)


def filter_valid_days(
    daily_df: DataFrame, excluded_days: Sequence[datetime.date] = BAD_DAYS
) -> DataFrame:
    """Drop rows with a null or excluded ``day`` from a daily report."""
    return daily_df.filter(
        F.col("day").isNotNull() & ~F.col("day").isin(list(excluded_days))
    )


def series_bounds(daily_df: DataFrame) -> DataFrame:
    """Return one row with a daily report's ``start_day`` and ``end_day``, null if it is empty."""
    return daily_df.agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"))


def daily_series(
    daily_df: DataFrame, excluded_days: Sequence[datetime.date] = BAD_DAYS
) -> DataFrame:
    """Return one row per date from the first to the last valid day, with null rates for gaps."""
    valid_df = materialize(filter_valid_days(daily_df, excluded_days))
    return (
        series_bounds(valid_df)
        .withColumn("day", F.explode(F.sequence("start_day", "end_day")))
        .join(valid_df, "day", "left")
        .select("day", "pos", "neg", "start_day", "end_day")
    )


def with_difference(report: DataFrame) -> DataFrame:
    """Add the net sentiment: ``pos`` minus ``neg``."""
    return report.withColumn("difference", F.col("pos") - F.col("neg"))


def state_map(state_rates: DataFrame, outlines: DataFrame) -> DataFrame:
    """Left-join ``pos``, ``neg`` and ``difference`` onto ``outlines`` by its lowercase ``region``.

    Regions with no matching state get nulls, and states with no matching region are dropped.
    """
    region_rates = state_rates.select(F.lower("state").alias("region"), "pos", "neg")
    joined_df = outlines.join(region_rates, "region", "left")
    return with_difference(joined_df.select(*outlines.columns, "pos", "neg"))
