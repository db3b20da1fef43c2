"""Intraday anomaly detection for sentiment rates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day
from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.functions.stats import departure
from threadtone.operators.ranking import top_per_group
from threadtone.operators.tallies import COUNT_COLUMNS, roll_up, tally
from threadtone.operators.trends import BASELINE_DAYS, explode_trailing_windows


@dataclass(frozen=True)
class AlertRule:
    """Thresholds for flagging a day's cumulative rate as anomalous.

    Attributes:
        min_departure: Minimum absolute deviation from the expected rate, in standard errors.
        min_difference: Minimum absolute difference from the expected rate. On high-volume days,
            even a negligible difference amounts to many standard errors.
        min_rows: Minimum number of scored rows so far that day.
        min_baseline_rows: Minimum number of scored rows in the baseline.
        baseline_days: Number of preceding calendar days pooled to compute the expected rate.
    """

    min_departure: float = 3.0
    min_difference: float = 0.02
    min_rows: int = 10
    min_baseline_rows: int = 100
    baseline_days: int = BASELINE_DAYS


DEFAULT_RULE = AlertRule()


def hourly_tallies(flagged: DataFrame, submissions: DataFrame) -> DataFrame:
    """Count dated rows by creation ``day`` and retrieval ``hour``.

    Alerts are based on retrieval time. Rows not retrieved on their creation day get a null hour:
    they arrived too late to trigger an alert, but still count toward the baseline for later days.
    """
    hour = F.floor(
        F.pmod("retrieved_on", F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR
    ).cast("int")
    same_day_hour = F.when(F.col("day") == utc_day("retrieved_on"), hour)
    dated_df = flagged.filter(F.col("day").isNotNull()).withColumn(
        "hour", same_day_hour
    )
    return tally(dated_df, submissions, "day", "hour")


def first_alerts(hourly_counts: DataFrame, rule: AlertRule = DEFAULT_RULE) -> DataFrame:
    """Return the first hour in which the cumulative rate triggers the rule, per day and polarity.

    ``n`` and ``rate`` are cumulative for the day through that ``hour``. ``departure`` is the signed
    deviation from the ``expected`` rate in standard errors (a z-score).
    """
    trailing_counts = roll_up(
        explode_trailing_windows(roll_up(hourly_counts, "day"), 1, rule.baseline_days),
        "day",
    )
    baselines = trailing_counts.filter(F.col("n") >= rule.min_baseline_rows).select(
        "day",
        *((F.col(f"n_{p}") / F.col("n")).alias(f"expected_{p}") for p in POLARITIES),
    )
    running_window = Window.partitionBy("day").orderBy("hour")
    breaches = (
        hourly_counts.filter(F.col("hour").isNotNull())
        .withColumns(
            {
                count_col: F.sum(count_col).over(running_window)
                for count_col in COUNT_COLUMNS
            }
        )
        .filter(F.col("n") >= rule.min_rows)
        .join(baselines, "day")
        .select(
            "day",
            "hour",
            "n",
            explode_polarities(flagged="n_{}", expected="expected_{}"),
        )
        .withColumn("rate", F.col("flagged") / F.col("n"))
        .withColumn(
            "departure", departure(F.col("rate"), F.col("n"), F.col("expected"))
        )
        .filter(F.abs("departure") >= rule.min_departure)
        .filter(F.abs(F.col("rate") - F.col("expected")) >= rule.min_difference)
    )
    first_breaches = top_per_group(breaches, ["day", "polarity"], [F.asc("hour")], 1)
    return first_breaches.select(
        "day", "polarity", "hour", "n", "rate", "expected", "departure"
    )
