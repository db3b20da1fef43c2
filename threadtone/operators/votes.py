"""Relationship between sentiment and the vote scores of comments and stories.

All statistics are exact and computed from one tally per distinct score, without sorting comments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.operators.ranking import with_running_totals
from threadtone.operators.tallies import (
    COUNT_COLUMNS,
    rates,
    roll_up,
    summed_counts,
    tally_by_story,
)
from threadtone.runtime import create_small_dataframe

SCORE_KINDS = {"c_score": "comment", "s_score": "story"}


def tally_scores(flagged: DataFrame, submissions: DataFrame) -> DataFrame:
    """Aggregate the scored table by ``score_kind`` and non-null ``score``."""
    scores = (
        tally_by_story(flagged, submissions, *SCORE_KINDS)
        .withColumnsRenamed(SCORE_KINDS)
        .unpivot(list(COUNT_COLUMNS), list(SCORE_KINDS.values()), "score_kind", "score")
    )
    return roll_up(scores.dropna(subset=["score"]), "score_kind", "score")


def score_deciles(score_tallies: DataFrame) -> DataFrame:
    """Compute rates by score kind and decile. Ties share a decile, so some may be missing."""
    ranked = with_running_totals(
        score_tallies, ["score_kind"], [F.asc("score")], {"n": F.col("n")}
    )
    decile = F.expr("CAST(1 + 10 * (running_n - n) DIV total_n AS INT)")
    return (
        ranked.groupBy("score_kind", decile.alias("decile"))
        .agg(
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            *summed_counts()
        )
        .select("score_kind", "decile", "min_score", "max_score", "n", *rates())
    )


def score_correlations(score_tallies: DataFrame) -> DataFrame:
    """Compute mean scores by flag and the Pearson and Spearman correlations of score and flag.

    Returns one row per score kind and polarity.
    """
    n = F.col("n")
    score = F.col("score").cast("double")
    measures = {"n": n, "score": score * n}
    centred = with_running_totals(
        score_tallies, ["score_kind"], [F.asc("score")], measures
    ).select(
        "score_kind",
        "score",
        "n",
        (score - F.col("total_score") / F.col("total_n")).alias("centred_score"),
        (F.col("running_n") - (n + F.col("total_n")) / 2).alias("centred_rank"),
        explode_polarities(flagged="n_{}"),
    )
    n_flagged = F.col("flagged")
    n_unflagged = n - F.col("flagged")

    def mean_score(weight: Column) -> Column:
        exact_sum = F.sum(F.col("score").cast("decimal(19, 0)") * weight)
        return F.try_divide(exact_sum.cast("double"), F.sum(weight))

    def correlation(value: Column) -> Column:
        flag_sum_squares = F.sum(n_flagged) / F.sum(n) * F.sum(n_unflagged)
        denominator = F.sqrt(F.sum(value * value * n) * flag_sum_squares)
        return F.when(
            F.count("*") > 1, F.try_divide(F.sum(value * n_flagged), denominator)
        )

    stats = centred.groupBy("score_kind", "polarity").agg(
        F.sum(n).alias("n"),
        mean_score(n_flagged).alias("mean_flagged"),
        mean_score(n_unflagged).alias("mean_unflagged"),
        correlation(F.col("centred_score")).alias("pearson"),
        correlation(F.col("centred_rank")).alias("spearman"),
    )
    all_groups = create_small_dataframe(
        score_tallies.sparkSession,
        (
            {"score_kind": kind, "polarity": p}
            for kind in SCORE_KINDS.values()
            for p in POLARITIES
        ),
        "score_kind string, polarity string",
    )
    return all_groups.join(stats, all_groups.columns, "left").fillna(0, ["n"])
