"""Tallies: the additive counts from which all rates are computed.

A tally has key columns and three counts: ``n`` scored rows, ``n_pos`` of them flagged positive and
``n_neg`` flagged negative. Tallies can be summed in any order, so comments can be pre-aggregated
before the join to stories, and stored reports can be updated incrementally with deltas.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.polarity import POLARITIES
from threadtone.operators.stories import (
    STORY_COLUMNS,
    count_story_rows,
    with_story_row_counts,
)

COUNT_COLUMNS = ("n", "n_pos", "n_neg")


def flag_counts() -> list[Column]:
    """Return aggregate expressions for the unweighted row count and flag counts."""
    return [F.count("*").alias("n"), *(F.sum(p).alias(f"n_{p}") for p in POLARITIES)]


def count_flags(flagged: DataFrame, *keys: str | Column) -> DataFrame:
    """Count rows and flags by ``keys``."""
    return flagged.groupBy(*keys).agg(*flag_counts())


def scale(tallies: DataFrame, factor: Column | int) -> DataFrame:
    """Multiply the counts by ``factor``; use -1 to retract a tally."""
    return tallies.withColumns({name: F.col(name) * factor for name in COUNT_COLUMNS})


def tally_by_comment(flagged: DataFrame, submissions: DataFrame) -> DataFrame:
    """Add per-comment counts weighted by matching story rows, dropping unmatched comments."""
    counts = {"n": F.lit(1), "n_pos": F.col("pos"), "n_neg": F.col("neg")}
    return scale(
        with_story_row_counts(flagged, submissions).withColumns(counts), F.col("copies")
    )


def tally_by_story(flagged: DataFrame, submissions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the scored table by ``link_id`` and ``keys``, without building that table.

    Both sides are pre-aggregated and their counts multiplied, which avoids join fan-out for
    stories with many comments or many fetches.
    """
    story_keys = [key for key in keys if key in STORY_COLUMNS]
    comment_keys = [key for key in keys if key not in STORY_COLUMNS]
    counts = count_flags(flagged, "link_id", *comment_keys)
    if keys:
        joined = with_story_row_counts(counts, submissions, *story_keys)
    else:
        # Both sides have one row per story, so there is no skew and partitioning can be reused.
        joined = counts.join(count_story_rows(submissions), "link_id")
    return scale(joined, F.col("copies")).select("link_id", *keys, *COUNT_COLUMNS)


def tally(flagged: DataFrame, submissions: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the scored table by ``keys``: columns of ``flagged``, ``title`` or ``s_score``."""
    return roll_up(tally_by_story(flagged, submissions, *keys), *keys)


def summed_counts() -> list[Column]:
    """Return aggregate expressions that sum the count columns."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def roll_up(tallies: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum tallies to the coarser grain given by ``keys``."""
    return tallies.groupBy(*keys).agg(*summed_counts())


def rates() -> list[Column]:
    """Return ``pos`` and ``neg`` expressions for the fraction of rows with each flag."""
    return [
        F.try_divide(f"n_{polarity}", "n").alias(polarity) for polarity in POLARITIES
    ]


def rates_by(tallies: DataFrame, *keys: str) -> DataFrame:
    """Sum tallies by ``keys`` and return the keys, ``n`` and the ``pos`` and ``neg`` rates."""
    return roll_up(tallies, *keys).select(*keys, "n", *rates())


def net_changes(tallies: DataFrame, *keys: str) -> DataFrame:
    """Sum tallies and deltas, dropping groups whose counts all net to zero."""
    return roll_up(tallies, *keys).filter("n != 0 OR n_pos != 0 OR n_neg != 0")


def net_tallies(tallies: DataFrame, *keys: str) -> DataFrame:
    """Sum tallies and deltas, returning counts and rates for the non-empty groups."""
    return (
        roll_up(tallies, *keys).filter("n > 0").select(*keys, *COUNT_COLUMNS, *rates())
    )
