"""Score text with a sentiment model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.forum import MARKERS, has_no_markers
from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.functions.stats import logistic
from threadtone.model import SentimentModel
from threadtone.operators.joins import skew_safe_join
from threadtone.operators.ranking import top_per_group
from threadtone.operators.stories import normalize_comments, with_stories
from threadtone.operators.text import (
    explode_entries,
    explode_term_counts,
    with_clean_text,
    with_terms,
)

SCORED_COLUMNS = (
    "comment_id",
    "link_id",
    "state",
    "created_utc",
    "title",
    "c_score",
    "s_score",
    "pos",
    "neg",
)
_WEIGHT_COLUMNS = ("pos_weight", "neg_weight")


def score(df: DataFrame, model: SentimentModel, text_col: str = "body") -> DataFrame:
    """Score the text in ``text_col``, keeping every row.

    Adds ``clean_text``, the margins ``z_pos`` and ``z_neg``, the probabilities ``p_pos`` and
    ``p_neg``, and the 0/1 flags ``pos`` and ``neg``, set strictly above the model's thresholds.
    Null or entirely out-of-vocabulary text is scored from the intercepts alone.
    """
    return score_clean_text(with_clean_text(df, text_col, model.text), model)


def score_clean_text(cleaned: DataFrame, model: SentimentModel) -> DataFrame:
    """Score rows whose ``clean_text`` was already computed with the model's text options."""
    return (
        _with_weight_sums(cleaned, model)
        .withColumns(_score_columns(model))
        .drop(*_WEIGHT_COLUMNS)
    )


def score_with_both_models(
    df: DataFrame, old: SentimentModel, new: SentimentModel
) -> DataFrame:
    """Score ``body`` with both models, prefixing the ``old`` model's columns with ``old_``.

    Each index lookup needs one Python worker per task, so models with compatible preprocessing
    share a single lookup.
    """
    shared_index = old.index and new.index and new.index.merged(old.index, "old_")
    if shared_index is None:
        renames = {name: f"old_{name}" for name in _score_columns(old)}
        scored = score(df, old).withColumnsRenamed(renames)
        same_cleaning = old.text.raw_whitespace == new.text.raw_whitespace
        return score_clean_text(scored, new) if same_cleaning else score(scored, new)
    return (
        with_clean_text(df, "body", new.text)
        .select("*", F.inline(F.array(shared_index.sums("clean_text"))))
        .withColumns(_score_columns(old, "old_") | _score_columns(new))
        .drop(*_WEIGHT_COLUMNS, *(f"old_{weight}" for weight in _WEIGHT_COLUMNS))
    )


def flag_comments(
    comments: DataFrame, model: SentimentModel, markers: Sequence[str] = MARKERS
) -> DataFrame:
    """Normalize and score the comments that have no quote or sarcasm markers.

    This runs before any join, so that only flags, not bodies, are shuffled downstream.
    """
    return score(
        normalize_comments(comments.filter(has_no_markers("body", markers))), model
    )


def classify_comments(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Build the scored table: flag comments without markers and join them to their stories."""
    flagged = flag_comments(comments, model, markers)
    return with_stories(flagged, submissions).select(*SCORED_COLUMNS)


def explain_flags(
    comments: DataFrame, model: SentimentModel, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` terms contributing most to the margin of each flag set on a comment.

    ``comments`` must have one row per id. Ties are broken by term in ascending order.
    """
    flagged = score(comments, model).filter("pos = 1 OR neg = 1")
    contributions = (
        _weighted_terms(flagged.select("id", "pos", "neg", "clean_text"), model)
        .select("id", "term", "n", explode_polarities(flag="{}", weight="{}_weight"))
        .filter("flag = 1 AND weight > 0")
        .withColumn("contribution", F.col("n") * F.col("weight"))
    )
    order_by = [F.desc("contribution"), F.asc("term")]
    top_terms = top_per_group(contributions, ["id", "polarity"], order_by, top_n)
    return top_terms.select("id", "polarity", "place", "term", "n", "contribution")


def _score_columns(model: SentimentModel, prefix: str = "") -> dict[str, Column]:
    """Build margin, probability and flag columns from the weight sums with the same ``prefix``."""
    scores = {}
    for polarity in POLARITIES:
        margin = F.col(f"{prefix}{polarity}_weight") + F.lit(model.intercepts[polarity])
        probability = logistic(margin)
        scores[f"z_{polarity}"] = margin
        scores[f"p_{polarity}"] = probability
        scores[polarity] = F.when(
            probability > model.thresholds[polarity], 1
        ).otherwise(0)
    return {prefix + name: value for name, value in scores.items()}


def _with_weight_sums(cleaned: DataFrame, model: SentimentModel) -> DataFrame:
    """Add ``pos_weight`` and ``neg_weight``, summed over all term occurrences in each row."""
    if model.index is not None:
        # Use a generator so Spark does not re-evaluate the lookup in a later filter on the flags.
        return cleaned.select("*", F.inline(F.array(model.index.sums("clean_text"))))

    keyed = cleaned.withColumn(
        "text_key", F.sha2(F.coalesce("clean_text", F.lit("")), 256)
    )
    sums = (
        _weighted_terms(keyed.select("text_key", "clean_text").distinct(), model)
        .groupBy("text_key")
        .agg(
            *(
                F.sum(F.col("n") * F.col(weight)).alias(weight)
                for weight in _WEIGHT_COLUMNS
            )
        )
    )
    return (
        skew_safe_join(keyed, sums, "text_key", "left")
        .fillna(0.0, _WEIGHT_COLUMNS)
        .drop("text_key")
    )


def _weighted_terms(cleaned: DataFrame, model: SentimentModel) -> DataFrame:
    """Explode each row into one row per vocabulary ``term``, with its count ``n`` and weights.

    Input rows must be distinct.
    """
    if model.index is not None:
        return explode_term_counts(cleaned, model.index)
    terms = explode_entries(
        with_terms(cleaned, model.text).drop("clean_text"), "terms", "term"
    )
    term_counts = terms.groupBy(terms.columns).agg(F.count("*").alias("n"))
    return skew_safe_join(
        term_counts, model.weights.select("term", *_WEIGHT_COLUMNS), "term"
    )
