"""Approximate aggregations using sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.operators import sketches
from threadtone.operators.tallies import tally_by_story
from threadtone.plans.comments import SAMPLE_FRACTION
from threadtone.plans.scoring import flagged
from threadtone.sources.archive import Archive


def approx_distinct_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct n-gram counts, monthly and overall, for vocabulary sizing."""
    return sketches.distinct_ngrams(Archive(spark, folder).comments)


def approx_frequent_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent n-grams in positive and in negative comments."""
    archive = Archive(spark, folder)
    return sketches.frequent_ngrams(flagged(archive), archive.submissions)


def approx_probability_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly quantiles of both probabilities to detect drift against fixed thresholds."""
    archive = Archive(spark, folder)
    return sketches.probability_quantiles(flagged(archive), archive.submissions)


def approx_authors_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct author counts for each state's scored comments, monthly and overall."""
    archive = Archive(spark, folder)
    counts = tally_by_story(
        flagged(archive), archive.submissions, "state", "month", "author"
    )
    return sketches.distinct_authors(counts)


def sampled_sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly sentiment rates by scoring a 20% sample of comments."""
    archive = Archive(spark, folder)
    return sketches.sampled_monthly_rates(
        archive.comments, archive.submissions, archive.model, SAMPLE_FRACTION
    )
