"""Reliability of sentiment rates under sampling error, misclassification and crawl timing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.model import SentimentModel
from threadtone.operators.scoring import score
from threadtone.operators.tallies import count_flags, rates
from threadtone.operators.versions import COMMENT_PRECEDENCE

# Placeholder bodies that the forum shows for deleted or removed comments.
WITHDRAWN_BODIES = ("[deleted]", "[removed]")


def clustered_errors(story_tallies: DataFrame) -> DataFrame:
    """Compute monthly rates with standard errors clustered by story.

    ``story_tallies`` has one row per ``link_id`` and ``month``. ``design_effect`` is the ratio of
    the clustered variance to the variance assuming independent comments. Both ``std_error`` and
    ``design_effect`` are null for a month with a single story.
    """
    monthly_stats = (
        story_tallies.select("month", "n", explode_polarities(flagged="n_{}"))
        .groupBy("month", "polarity")
        .agg(
            F.count("*").alias("n_stories"),
            F.sum("n").alias("n"),
            F.expr("sum(flagged) / sum(n) AS rate"),
            F.var_samp("flagged").alias("var_flagged"),
            F.var_samp("n").alias("var_size"),
            F.covar_samp("flagged", "n").alias("covariance"),
        )
    )
    # Variance of (flagged - rate * n) across stories, expanded to allow a single-pass aggregation.
    residual_var = F.expr(
        "abs(var_flagged - 2 * rate * covariance + rate * rate * var_size)"
    )
    return (
        monthly_stats.withColumn(
            "std_error", F.sqrt(residual_var * F.col("n_stories")) / F.col("n")
        )
        .withColumn(
            "design_effect",
            F.expr("try_divide(pow(std_error, 2) * n, rate * (1 - rate))"),
        )
        .drop("var_flagged", "var_size", "covariance")
    )


def corrected_rates(month_tallies: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute monthly flag rates and correct them for misclassification.

    The true and false positive rates, ``tpr`` and ``fpr``, are measured on the labelled
    ``predictions``. ``corrected_rate`` is the prevalence they imply, clamped to [0, 1]. It is null
    unless the model performs better than chance.
    """
    error_rates = predictions.groupBy("polarity").agg(
        F.expr("try_divide(sum(flag * n_target), sum(n_target)) AS tpr"),
        F.expr("try_divide(sum(flag * (n - n_target)), sum(n - n_target)) AS fpr"),
    )
    prevalence = F.expr("least(greatest((flagged_rate - fpr) / (tpr - fpr), 0), 1)")
    return (
        month_tallies.select("month", "n", *rates())
        .select("month", "n", explode_polarities(flagged_rate="{}"))
        .join(F.broadcast(error_rates), "polarity", "left")
        .withColumn("corrected_rate", F.when(F.col("tpr") > F.col("fpr"), prevalence))
    )


def edit_effects(comments: DataFrame, model: SentimentModel) -> DataFrame:
    """Compare the flags of comments whose body changed between their first and last fetch.

    Returns the latest versions' rates, grouped by ``change`` (``edited`` or ``withdrawn``) and the
    first version's flags. Only changed comments are scored.
    """
    version = F.struct(*COMMENT_PRECEDENCE)
    changed = (
        comments.groupBy("id")
        .agg(
            F.min(version)["body"].alias("first_body"),
            F.max(version)["body"].alias("body"),
        )
        .filter(~F.col("body").eqNullSafe(F.col("first_body")))
    )
    flag_renames = {polarity: f"first_{polarity}" for polarity in POLARITIES}
    scored = score(
        score(changed, model, "first_body").withColumnsRenamed(flag_renames), model
    )
    change_type = F.when(~F.col("body").isin(*WITHDRAWN_BODIES), "edited").otherwise(
        "withdrawn"
    )
    keys = ["change", *flag_renames.values()]
    return count_flags(scored.withColumn("change", change_type), *keys).select(
        *keys, "n", *rates()
    )
