"""Join manually annotated labels to comments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.draws import DEFAULT_SEED, in_training_split
from threadtone.functions.forum import stance_target
from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.operators.joins import skew_safe_join


def with_targets(labels: DataFrame) -> DataFrame:
    """Add the 0/1 training targets ``positive`` and ``negative``; other stances get 0 for both."""
    return labels.withColumns(
        {"positive": stance_target("pos"), "negative": stance_target("neg")}
    )


def labeled_comments(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to comment rows by id, returning one row per matching pair with both targets."""
    targets = with_targets(labels.select(F.col("input_id").alias("id"), "stance"))
    texts = comments.select("id", "body", "created_utc", "author_flair_text", "link_id")
    return skew_safe_join(texts, targets, "id")


def count_labels(labels: DataFrame) -> DataFrame:
    """Count total (``n``), positive (``n_pos``) and negative (``n_neg``) labels per ``id``."""
    target_counts = (
        F.sum(stance_target(polarity)).alias(f"n_{polarity}") for polarity in POLARITIES
    )
    return (
        labels.filter(F.col("input_id").isNotNull())
        .groupBy(F.col("input_id").alias("id"))
        .agg(F.count("*").alias("n"), *target_counts)
    )


def labeled_examples(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each labeled comment row once with label counts, as a compact ``labeled_comments``.

    Each example represents ``n`` labeled rows, ``n_pos`` positive and ``n_neg`` negative, so its
    text is processed once regardless of how many labels it has.
    """
    return skew_safe_join(comments, count_labels(labels), "id")


def split_train_test(labeled_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Assign labeled comments to ``train`` or ``test`` by id, independently per polarity."""
    split_cols = {
        f"split_{p}": F.when(in_training_split("id", p, seed), "train").otherwise(
            "test"
        )
        for p in POLARITIES
    }
    return (
        labeled_df.withColumnsRenamed({"positive": "pos", "negative": "neg"})
        .withColumns(split_cols)
        .select("id", explode_polarities(target="{}", split="split_{}"))
    )
