"""Evaluation of the archive's model against the manual labels."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.learning import evaluation
from threadtone.operators.reliability import corrected_rates
from threadtone.plans.comments import LABELED_COMMENTS_SQL, UTC_MONTH_SQL
from threadtone.plans.scoring import (
    SCORED_ROWS_SQL,
    TEXT_SCORES_SQL,
    flagged,
    aggregate_sentiment_counts,
)
from threadtone.sources.archive import Archive

_PREDICTIONS_SQL = f"""
WITH texts AS (SELECT *, body AS text FROM ({LABELED_COMMENTS_SQL}))
SELECT {UTC_MONTH_SQL} AS month, unnest(['pos', 'neg']) AS polarity,
    unnest([positive, negative]) AS target, unnest([z_pos, z_neg]) AS margin,
    unnest([p_pos, p_neg]) AS p, unnest([pos, neg]) AS flag
FROM ({TEXT_SCORES_SQL})
"""
_CONFUSION_SQL = """
count(*) FILTER (flag = 1 AND target = 1) AS tp, count(*) FILTER (flag = 1 AND target = 0) AS fp,
count(*) FILTER (flag = 0 AND target = 1) AS fn, count(*) FILTER (flag = 0 AND target = 0) AS tn
"""


def classifier_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC for each polarity."""
    return evaluation.roc_areas(_predict_labeled_comments(Archive(spark, folder)))


CLASSIFIER_AUC_SQL = f"""
WITH ranked AS (
    SELECT polarity, target, (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mid_rank
    FROM ({_PREDICTIONS_SQL}) WINDOW by_margin AS (PARTITION BY polarity ORDER BY margin)
)
SELECT polarity, count(target) AS n, count(*) FILTER (target = 1) AS n_target,
    (sum(mid_rank * target) - n_target * (n_target + 1) / 2)
        / nullif(n_target * (n - n_target), 0) AS auc
FROM (VALUES ('pos'), ('neg')) polarities(polarity) LEFT JOIN ranked USING (polarity)
GROUP BY polarity
"""


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves."""
    return evaluation.roc_points(_predict_labeled_comments(Archive(spark, folder)))


ROC_CURVE_SQL = f"""
WITH margins AS (
    SELECT polarity, margin, sum(target) AS hits, sum(1 - target) AS misses
    FROM ({_PREDICTIONS_SQL}) GROUP BY ALL
)
SELECT polarity, row_number() OVER downwards AS place, margin,
    sum(hits) OVER downwards AS tp, sum(misses) OVER downwards AS fp,
    tp / nullif(sum(hits) OVER whole, 0) AS tpr, fp / nullif(sum(misses) OVER whole, 0) AS fpr,
    tp / (tp + fp) AS ppv
FROM margins
WINDOW whole AS (PARTITION BY polarity), downwards AS (PARTITION BY polarity ORDER BY margin DESC)
"""


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute metrics on labeled data and the corpus-wide sentiment rate at each threshold."""
    archive = Archive(spark, folder)
    labeled_metrics = evaluation.sweep_thresholds(_predict_labeled_comments(archive))
    corpus_rates = evaluation.sweep_corpus(flagged(archive), archive.submissions)
    return labeled_metrics.join(corpus_rates, ["polarity", "threshold_pct"])


THRESHOLD_SWEEP_SQL = f"""
WITH thresholds AS (
    SELECT unnest(['pos', 'neg']) AS polarity, threshold_pct FROM range(1, 100) t(threshold_pct)
), judged AS (
    SELECT polarity, threshold_pct, target, (p > threshold_pct / 100)::INT AS flag
    FROM thresholds LEFT JOIN ({_PREDICTIONS_SQL}) USING (polarity)
), confusion AS (
    SELECT polarity, threshold_pct, {_CONFUSION_SQL} FROM judged GROUP BY ALL
), corpus AS (
    SELECT polarity, threshold_pct, avg((p > threshold_pct / 100)::INT) AS corpus_rate
    FROM thresholds LEFT JOIN (
        SELECT unnest(['pos', 'neg']) AS polarity, unnest([p_pos, p_neg]) AS p
        FROM ({SCORED_ROWS_SQL})) USING (polarity)
    GROUP BY ALL
)
SELECT confusion.*, 2 * tp / nullif(2 * tp + fp + fn, 0) AS f1, corpus_rate
FROM confusion JOIN corpus USING (polarity, threshold_pct)
"""


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Compare predicted probabilities with observed label rates in 20 bins."""
    return evaluation.calibration(_predict_labeled_comments(Archive(spark, folder)))


PROBABILITY_CALIBRATION_SQL = f"""
SELECT polarity, least(floor(20 * p), 19)::INT AS bin, count(*) AS n, avg(p) AS mean_p,
    avg(target) AS observed, avg((p - target) ** 2) AS brier
FROM ({_PREDICTIONS_SQL}) GROUP BY ALL
"""


def classifier_errors_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly confusion matrices to distinguish real sentiment shifts from model drift."""
    return evaluation.errors_by_month(_predict_labeled_comments(Archive(spark, folder)))


CLASSIFIER_ERRORS_BY_MONTH_SQL = f"""
SELECT polarity, month, {_CONFUSION_SQL}, avg(flag) AS flagged_rate, avg(target) AS labeled_rate
FROM ({_PREDICTIONS_SQL}) GROUP BY ALL
"""


def corrected_sentiment_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Correct monthly rates for the model's false negatives and false positives on labeled data."""
    archive = Archive(spark, folder)
    return corrected_rates(
        aggregate_sentiment_counts(archive, "month"), _predict_labeled_comments(archive)
    )


CORRECTED_SENTIMENT_BY_MONTH_SQL = f"""
WITH errors AS (
    SELECT polarity, avg(flag) FILTER (target = 1) AS tpr, avg(flag) FILTER (target = 0) AS fpr
    FROM ({_PREDICTIONS_SQL}) GROUP BY polarity
), months AS (
    SELECT unnest(['pos', 'neg']) AS polarity, month, count(*) AS n,
        unnest([avg(pos), avg(neg)]) AS flagged_rate
    FROM ({SCORED_ROWS_SQL}) GROUP BY month
)
SELECT *, CASE WHEN tpr > fpr THEN least(greatest((flagged_rate - fpr) / (tpr - fpr), 0), 1) END
    AS corrected_rate
FROM months LEFT JOIN errors USING (polarity)
"""


def _predict_labeled_comments(archive: Archive) -> DataFrame:
    return evaluation.predict_labeled(archive.comments, archive.labels, archive.model)
