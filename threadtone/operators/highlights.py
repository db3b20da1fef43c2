"""Story highlights: top stories and comments by sentiment, and rates by headline sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.functions.stats import wilson_lower_bound
from threadtone.model import SentimentModel
from threadtone.operators.ranking import top_per_group
from threadtone.operators.scoring import score
from threadtone.operators.stories import with_story_row_counts
from threadtone.operators.tallies import COUNT_COLUMNS, rates, summed_counts


def most_confident_stories(story_counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top stories per polarity, ranked by the Wilson lower bound of the flagged rate."""
    candidates = (
        story_counts.select("link_id", "n", explode_polarities(n_flagged="n_{}"))
        .filter("n_flagged > 0")
        .withColumn("lower_bound", wilson_lower_bound(F.col("n_flagged"), F.col("n")))
    )
    order_by = [F.desc("lower_bound"), F.asc("link_id")]
    top_stories = top_per_group(candidates, ["polarity"], order_by, top_n)
    return top_stories.select(
        "polarity", "place", "link_id", "n", "n_flagged", "lower_bound"
    )


def strongest_comments(
    flagged: DataFrame, submissions: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the flagged comments with the highest margins per story and polarity.

    Duplicate rows of a comment are reduced to its highest margin. Ties are broken by ascending id.
    """
    candidates = (
        flagged.select(
            "link_id", "comment_id", explode_polarities(flag="{}", margin="z_{}")
        )
        .filter("flag = 1")
        .groupBy("link_id", "polarity", "comment_id")
        .agg(F.max("margin").alias("margin"))
    )
    order_by = [F.desc("margin"), F.asc("comment_id")]
    top_comments = top_per_group(candidates, ["link_id", "polarity"], order_by, top_n)
    matched_df = with_story_row_counts(top_comments, submissions)
    return matched_df.select("link_id", "polarity", "place", "comment_id", "margin")


def rates_by_headline_tone(title_counts: DataFrame, model: SentimentModel) -> DataFrame:
    """Compute comment rates by title sentiment flags, from counts per ``link_id`` and title."""
    scored_titles = score(
        title_counts.select("link_id", "title", *COUNT_COLUMNS), model, "title"
    )
    return (
        scored_titles.groupBy(*(F.col(p).alias(f"title_{p}") for p in POLARITIES))
        .agg(F.count_distinct("link_id").alias("n_stories"), *summed_counts())
        .select("title_pos", "title_neg", "n_stories", "n", *rates())
    )
