"""Score toxicity with two Kneser-Ney language models, trained on toxic and non-toxic text.

Both models use word trigrams and each word's characters, so they detect hostile phrases made of
common words as well as slurs with unseen suffixes. Language and style cancel out in the margin
between the models, which is calibrated to a probability on held-out folds.
"""

import math
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.draws import assign_fold, hash_uniform
from threadtone.llm.calibration import Calibration, calibrate
from threadtone.llm.class_models import (
    MAX_BROADCAST_KEYS,
    ClassModels,
    fit_class_models,
    with_margins,
)
from threadtone.llm.frames import materialize, text_or_empty

THRESHOLD = 0.3
TOXIC_SHARE = 0.02
MAX_DOCUMENTS_PER_CLASS = 5000

_FOLDS = 3

# With no labels at all, every text gets a score of about 0.05.
_DEFAULT_CALIBRATION = Calibration(0.0, -3.0)


@dataclass(frozen=True)
class ToxicityModel:
    """The two class models and the calibration that maps their margins to probabilities.

    Margins are heavy-tailed, so calibration is applied to ``asinh(margin / scale)``.
    """

    models: ClassModels
    scale: float
    calibration: Calibration


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents_per_class: int = MAX_DOCUMENTS_PER_CLASS,
    toxic_share: float = TOXIC_SHARE,
) -> ToxicityModel:
    """Fit n-gram models on a bounded sample of each class, and calibrate on out-of-fold margins.

    Probabilities are corrected for downsampling to match the class priors across all labels.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Rows with a null in either are
    ignored, and a document with conflicting labels is treated as toxic. Documents with the same id
    are deduplicated, keeping the maximum text. With fewer than two classes, all scores are equal.
    """
    if not 0 < toxic_share < 1:
        raise ValueError(f"toxic_share must lie between 0 and 1, got {toxic_share}")
    valid_labels = materialize(
        labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic") == 1).alias("marked"))
    )
    examples = _sample_training_examples(docs, valid_labels, max_documents_per_class)
    *fold_models, models = fit_class_models(examples, _FOLDS, toxic_share)

    scored_folds = (
        with_margins(examples.filter(F.col("fold") == fold), fold_model, "margin")
        for fold, fold_model in enumerate(fold_models)
    )
    held_out = (
        reduce(DataFrame.unionByName, scored_folds)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    if not len(held_out):
        return ToxicityModel(models, 1.0, _DEFAULT_CALIBRATION)
    margins = held_out["margin"].to_numpy()
    scale = float(np.abs(margins).mean()) or 1.0
    curve = calibrate(np.arcsinh(margins / scale), held_out["marked"].to_numpy())
    prior_correction = sum(
        math.log(max(class_size / max_documents_per_class, 1)) * (1 if is_toxic else -1)
        for is_toxic, class_size in valid_labels.groupBy("marked").count().collect()
    )
    return ToxicityModel(
        models, scale, replace(curve, intercept=curve.intercept + prior_correction)
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add ``score`` (toxicity probability) and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the text, which is never truncated. No shuffle is needed unless the
    model exceeds ``max_broadcast_keys``, in which case it is joined and produces the same scores.

    Null texts are scored as empty. Null and duplicate ids pass through, and empty input returns an
    empty DataFrame. Existing columns with either output name are replaced; all others are preserved.
    """
    slope = model.calibration.slope
    intercept = model.calibration.intercept
    logit = slope * F.asinh(F.col("score") / model.scale) + intercept
    return (
        with_margins(docs, model.models, "score", max_broadcast_keys)
        .withColumn("score", 1 / (1 + F.exp(-logit)))
        .withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    toxic, non_toxic = (
        labels.filter(F.col("marked") == is_toxic)
        .orderBy(hash_uniform("doc_id", "sample"))
        .limit(max_per_class)
        for is_toxic in (True, False)
    )
    texts = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(toxic.union(non_toxic)), "doc_id")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .groupBy("doc_id", "marked")
        .agg(F.max("text").alias("text"))
    )
    return materialize(texts.withColumn("fold", assign_fold("text", _FOLDS)))
