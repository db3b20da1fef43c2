"""Fitting the positive and negative logistic regression classifiers.

Each minimises the mean log loss plus ``penalty / 2`` times the sum of its squared standardised
coefficients. A term's standard deviation is computed over the labelled training rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.functions.draws import DEFAULT_SEED
from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.functions.term_index import TermIndex
from threadtone.functions.text import DEFAULT_TEXT, TextOptions
from threadtone.learning.vocabulary import (
    MAX_VOCABULARY_SIZE,
    fit_vocabulary,
    index_vocabulary,
)
from threadtone.learning.wide import Objective, Regression, WideClassifier, fit_wide
from threadtone.model import DEFAULT_THRESHOLDS, SentimentModel
from threadtone.operators.labels import labeled_examples
from threadtone.operators.ngrams import MIN_SUPPORT
from threadtone.operators.text import with_clean_text
from threadtone.runtime import (
    map_concurrently,
    materialize,
    limit_arrow_batch_size,
    create_small_dataframe,
)
from threadtone.sources.schemas import TERM_WEIGHTS

# A fitted model, or None if the training rows lacked one of the two classes.
Classifier = LogisticRegressionModel | WideClassifier | None

# Maximum total coefficients to fit concurrently with MLlib: two classifiers over a full vocabulary.
# MLlib iterations have less overhead, but each sends eight bytes per coefficient to the driver.
MAX_DRIVER_WEIGHTS = 2 * MAX_VOCABULARY_SIZE


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for model training.

    Attributes:
        penalties: L2 penalty grid for cross-validation. A fit without tuning uses the first value.
        max_iterations: Maximum number of optimiser iterations. Stops earlier on convergence.
        folds: Number of cross-validation folds.
        seed: Seed for the train/test split and fold assignment.
        min_support: Minimum number of labelled rows that must contain a vocabulary term.
        text: Text preprocessing and tokenization options.
        thresholds: Probabilities above which the model flags a text.
    """

    penalties: tuple[float, ...] = (1.0,)
    max_iterations: int = 10
    folds: int = 5
    seed: int = DEFAULT_SEED
    min_support: int = MIN_SUPPORT
    text: TextOptions = DEFAULT_TEXT
    thresholds: Mapping[str, float] = field(default_factory=DEFAULT_THRESHOLDS.copy)


# Ten iterations rank comments almost exactly as a converged model does. Use a converged fit when
# reporting the coefficients or probabilities themselves.
QUICK = TrainingSettings()
CONVERGED = replace(QUICK, max_iterations=200)


def prepare_examples(
    comments: DataFrame,
    labels: DataFrame,
    *columns: str,
    options: TextOptions = DEFAULT_TEXT,
) -> DataFrame:
    """Return ``id``, extra ``columns``, label counts and ``clean_text`` for labelled comments."""
    examples = labeled_examples(comments.select("id", "body", *columns), labels)
    return with_clean_text(examples, "body", options).drop("body")


def with_features(examples: DataFrame, index: TermIndex) -> DataFrame:
    """Replace ``clean_text`` with a ``features`` vector of term counts."""
    return examples.withColumn("features", index.counts("clean_text")).drop(
        "clean_text"
    )


def materialize_features(features: DataFrame) -> DataFrame:
    """Materialize feature vectors in balanced partitions for the optimiser's repeated passes."""
    return materialize(features.hint("rebalance"))


def featurize(
    examples: DataFrame, settings: TrainingSettings, vocabulary: DataFrame | None = None
) -> tuple[TermIndex, DataFrame]:
    """Build the term index and count vectors, fitting a vocabulary on the examples if omitted."""
    if vocabulary is None:
        vocabulary = fit_vocabulary(examples, settings.text, settings.min_support)
    index = index_vocabulary(vocabulary, settings.text)
    return index, materialize_features(with_features(examples, index))


@dataclass(frozen=True)
class LabeledSet:
    """Labelled rows for one polarity, with duplicates aggregated into a sample ``weight``.

    Attributes:
        rows: The examples' columns, a 0/1 ``label`` and the ``weight``.
        n: Number of labelled rows.
        n_target: Number of labelled rows with label 1.
        squared_weight: Sum of the squared sample weights.
        examples: Source examples that the set was selected from.
        polarity: Polarity that the labels refer to.
        holds: Predicate that is true for examples in this set.
    """

    rows: DataFrame
    n: int
    n_target: int
    squared_weight: float
    examples: DataFrame
    polarity: str
    holds: Column

    @classmethod
    def of(cls, examples: DataFrame, polarity: str) -> "LabeledSet":
        """Build a labelled set from all examples."""
        return cls.split(examples, polarity, F.lit(True))[0]

    @classmethod
    def split(
        cls, examples: DataFrame, polarity: str, is_train: Column
    ) -> tuple["LabeledSet", "LabeledSet"]:
        """Split examples into training and test sets by the ``is_train`` predicate.

        An example with conflicting labels becomes two rows, one for each class.
        """
        classes = F.expr(
            f"stack(2, 1, n_{polarity}, 0, n - n_{polarity}) AS (label, weight)"
        )
        df = examples.select("*", classes).filter("weight > 0")
        sums = map(
            F.expr, ("sum(weight)", "sum(weight * label)", "sum(pow(weight, 2))")
        )
        stats = {row[0]: row[1:] for row in df.groupBy(is_train).agg(*sums).collect()}
        return (
            cls(
                df.filter(is_train),
                *stats.get(True, (0, 0, 0.0)),
                examples,
                polarity,
                is_train,
            ),
            cls(
                df.filter(~is_train),
                *stats.get(False, (0, 0, 0.0)),
                examples,
                polarity,
                ~is_train,
            ),
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_target < self.n

    def fit(self, penalty: float, max_iterations: int) -> Classifier:
        """Fit a weighted regression on ``features``, equivalent to fitting unaggregated rows."""
        return fit_classifiers([(self, penalty)], max_iterations)[0]

    def regression(self, penalty: float) -> Regression:
        """Define this set's regression as weights over all examples. Requires both classes."""
        # MLlib divides a weighted variance by n - sum(w^2) / n, whereas frequency weights require
        # n - 1. The ratio is the same for every feature, so rescaling the penalty corrects for it.
        divisor = self.n - self.squared_weight / self.n
        objective = Objective(
            self.n, self.n_target, divisor, penalty * (divisor / (self.n - 1))
        )
        counts = (
            F.when(self.holds, F.col(c)).otherwise(0)
            for c in ("n", f"n_{self.polarity}")
        )
        return Regression(*counts, objective)

    def auc(self, classifier: Classifier) -> float | None:
        """Compute the classifier's exact ROC AUC on this set."""
        if classifier is None:
            return None
        with limit_arrow_batch_size(self.rows.sparkSession):
            return replace(self, rows=classifier.transform(self.rows)).auc_of(
                "rawPrediction"
            )

    def auc_of(self, margin: str) -> float | None:
        """Return a column's exact ROC AUC (ties count as 0.5), or None if a class is missing."""
        if not self.has_both_classes:
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol=margin, weightCol="weight", numBins=0
        )
        return evaluator.evaluate(self.rows)


def fit_classifiers(
    specs: Sequence[tuple[LabeledSet, float]], max_iterations: int, num_calls: int = 1
) -> list[Classifier]:
    """Fit one classifier per (labelled set, penalty) pair. All sets must share the same examples.

    When the total coefficient count is large, the fits share passes over the data and only the
    final coefficients reach the driver. Jobs that call this several times should pass
    ``num_calls`` so that the total covers all calls.
    """
    examples = specs[0][0].examples
    if any(data.examples is not examples for data, _ in specs):
        raise ValueError(
            "Sets that are fitted together must come from the same examples"
        )
    trainable = [
        (data, data.regression(l2)) for data, l2 in specs if data.has_both_classes
    ]

    def fit_with_mllib(spec: tuple[LabeledSet, Regression]) -> Classifier:
        data, regression = spec
        return LogisticRegression(
            weightCol="weight",
            regParam=regression.objective.penalty,
            maxIter=max_iterations,
        ).fit(data.rows.select("features", "label", "weight"))

    num_features = len(examples.select("features").first()[0]) if trainable else 0
    if num_features * len(trainable) * num_calls > MAX_DRIVER_WEIGHTS:
        regressions = [regression for _, regression in trainable]
        classifiers = fit_wide(examples, num_features, regressions, max_iterations)
    else:
        classifiers = map_concurrently(examples.sparkSession, fit_with_mllib, trainable)
    return [classifiers.pop(0) if data.has_both_classes else None for data, _ in specs]


def train_model(
    examples: DataFrame,
    settings: TrainingSettings = CONVERGED,
    vocabulary: DataFrame | None = None,
) -> SentimentModel:
    """Fit both classifiers on all examples, also fitting a vocabulary if none is given."""
    index, features = featurize(examples, settings, vocabulary)

    def fit(polarity: str) -> Classifier:
        return LabeledSet.of(features, polarity).fit(
            settings.penalties[0], settings.max_iterations
        )

    classifiers = map_concurrently(examples.sparkSession, fit, POLARITIES)
    model = assemble_model(index, features, dict(zip(POLARITIES, classifiers)))
    return replace(model, thresholds=settings.thresholds)


def assemble_model(
    index: TermIndex, features: DataFrame, classifiers: Mapping[str, Classifier]
) -> SentimentModel:
    """Combine a vocabulary and its fitted classifiers into a ``SentimentModel``."""
    size = len(index.terms)
    columns = {"term": index.terms, "sd": _standard_deviations(features, size)}
    intercepts = {}
    for polarity, classifier in classifiers.items():
        is_fitted = classifier is not None
        intercepts[polarity] = classifier.intercept if is_fitted else None
        columns[f"{polarity}_weight"] = (
            classifier.coefficients.toArray()[:size]
            if is_fitted
            else pa.nulls(size, pa.float64())
        )
    weights = features.sparkSession.createDataFrame(pa.table(columns))
    return SentimentModel(weights, intercepts, text=index.options)


def describe_weights(model: SentimentModel) -> DataFrame:
    """Return ``sd`` and ``weight`` per polarity and term, including ``<intercept>`` rows."""
    row = {"term": "<intercept>"} | {
        f"{p}_weight": model.intercepts[p] for p in POLARITIES
    }
    intercepts = create_small_dataframe(model.weights.sparkSession, [row], TERM_WEIGHTS)
    return (
        model.weights.unionByName(intercepts, allowMissingColumns=True)
        .select("term", "sd", explode_polarities(weight="{}_weight"))
        .select("polarity", "term", "sd", "weight")
    )


def _standard_deviations(features: DataFrame, size: int) -> np.ndarray:
    """Compute each term's sample standard deviation over labelled rows, including zero counts."""
    vectors = features.select("n", F.unwrap_udt("features").alias("vector"))
    sums = (
        vectors.select("n", F.inline(F.arrays_zip("vector.indices", "vector.values")))
        .toDF("n", "position", "x")
        .groupBy("position")
        .agg(F.expr("sum(n * x) AS total"), F.expr("sum(n * x * x) AS squares"))
        .toArrow()
    )
    n = float(features.agg(F.sum("n")).first()[0] or 0)
    stddevs = np.zeros(size)
    if n > 1:
        variance_numerator = (
            n * sums["squares"].to_numpy() - sums["total"].to_numpy() ** 2
        )
        stddevs[sums["position"].to_numpy()] = np.sqrt(
            variance_numerator.clip(0) / (n * (n - 1))
        )
    return stddevs
