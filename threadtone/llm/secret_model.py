"""Train the secret scanner's network and evaluate it on held-out key families.

All labelled findings are partitioned into shards. Each shard is augmented with synthetic keys and
hard negatives, so a model can be trained even on a corpus with no findings. Each task trains a
network on one shard, and Spark periodically averages the networks across shards.

The examples are also split into cross-validation folds, with each key family in a single fold. The
out-of-fold margins are used to calibrate the probabilities and choose the threshold, and the final
network is trained on all examples.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.calibration import Calibration, calibrate
from threadtone.llm.char_cnn import (
    Example,
    Network,
    train_segment,
    init_training_state,
    predict_margins,
    unpack_network,
)
from threadtone.llm.frames import materialize, text_or_empty
from threadtone.llm.key_families import (
    KEY_FAMILIES,
    NON_SECRET_TEMPLATES,
    generate_synthetic_example,
)
from threadtone.runtime import releasing_shuffles, releasing_tables

MIN_RECALL = 0.99
FINDINGS_PER_SHARD = 4000
SYNTHETIC_PER_CLASS = 6000
EXAMPLE_CHARS = 512

# Characters of context passed to the network on either side of a candidate.
CHARS_BEFORE, CHARS_AFTER = 20, 6

_FOLDS = 4
# Number of model-averaging rounds when training on multiple shards.
_TRAINING_ROUNDS = 6
# Margins are binned at this width so that their histogram does not grow with the corpus.
_MARGIN_STEP = 0.01

_TEXT_COLUMNS = ("before", "value", "after")
_EXAMPLES_SCHEMA = (
    "before string, value string, after string, is_secret boolean, family string, "
    "fold long, shard long, place long"
)


@dataclass(frozen=True)
class SecretModel:
    """A calibrated secret classifier.

    ``flagged_shares`` is the fraction of each family that reached the threshold while held out.
    """

    network: Network
    calibration: Calibration
    threshold: float
    flagged_shares: Mapping[str, float]

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        return self.calibration.probabilities(predict_margins(self.network, examples))


def train_secret_model(
    findings: DataFrame,
    min_recall: float = MIN_RECALL,
    findings_per_shard: int = FINDINGS_PER_SHARD,
    example_chars: int = EXAMPLE_CHARS,
    seed: int = 0,
) -> SecretModel:
    """Train the network on rows of ``before``, ``value``, ``after`` and ``is_secret``.

    The threshold is 0.5, or lower if needed to reach ``min_recall`` on the held-out secrets. Rows
    without a value or label are ignored. Values are deduplicated and labelled secret if any
    duplicate is. A value longer than ``example_chars`` is split into chunks of that size, with one
    example per chunk. If the input is empty, only synthetic examples are used.
    """
    spark = findings.sparkSession
    with releasing_tables(spark), releasing_shuffles(spark):
        labelled = materialize(_prepare_labelled_examples(findings, example_chars))
        n_shards = max(ceil(labelled.count() / findings_per_shard), 1)
        examples = materialize(_with_synthetic_examples(labelled, n_shards, seed))
        *fold_networks, network = _fit_folds(examples, n_shards, seed)
        return _calibrate_model(
            network, materialize(_held_out_margins(examples, fold_networks)), min_recall
        )


def _prepare_labelled_examples(findings: DataFrame, max_chars: int) -> DataFrame:
    before = F.right(text_or_empty("before"), F.lit(CHARS_BEFORE)).alias("before")
    after = F.left(text_or_empty("after"), F.lit(CHARS_AFTER)).alias("after")
    chunks = F.explode(
        F.regexp_extract_all("value", F.lit(f"(?s).{{1,{max_chars}}}"), 0)
    )
    return (
        findings.filter(F.col("is_secret").isNotNull())
        .select(
            chunks.alias("value"), F.struct("is_secret", before, after).alias("row")
        )
        .groupBy("value")
        .agg(F.max("row").alias("row"))
        .select("row.before", "value", "row.after", "row.is_secret")
    )


def _with_synthetic_examples(
    labelled: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Add synthetic examples and assign ``family``, ``fold``, ``shard`` and ``place`` to every row.

    ``place`` is the row's index within its shard.
    """

    def augment_shard(shard: int, table: pa.Table) -> pa.Table:
        by_label = {
            label: sorted(
                _to_examples(table.filter(pc.equal(table["is_secret"], label)))
            )
            for label in (True, False)
        }
        rows = []
        rng = Random(seed + shard)
        contexts = by_label[True] + by_label[False]
        for label, templates in ((True, KEY_FAMILIES), (False, NON_SECRET_TEMPLATES)):
            source = "labelled_secret" if label else "labelled_harmless"
            rows += [
                (*text, label, source, n % _FOLDS)
                for n, text in enumerate(by_label[label])
            ]
            rows += [
                (
                    *generate_synthetic_example(template, contexts, rng),
                    label,
                    family,
                    n % _FOLDS,
                )
                for n, (family, template) in enumerate(templates.items())
                for _ in range(SYNTHETIC_PER_CLASS // len(templates))
            ]
        columns = dict(zip([*_TEXT_COLUMNS, "is_secret", "family", "fold"], zip(*rows)))
        return pa.table(
            columns | {"shard": [shard] * len(rows), "place": np.arange(len(rows))}
        )

    sharded = labelled.withColumn("id", F.pmod(F.xxhash64("value"), F.lit(n_shards)))
    padded = sharded.unionByName(
        labelled.sparkSession.range(n_shards), allowMissingColumns=True
    )
    return _apply_per_task(
        padded, F.col("id"), n_shards, augment_shard, _EXAMPLES_SCHEMA
    )


def _fit_folds(examples: DataFrame, n_shards: int, seed: int) -> list[Network]:
    """Train one network per held-out fold, plus a final network on all folds."""
    states = np.tile(init_training_state(seed), (_FOLDS + 1, 1))
    n_rounds = _TRAINING_ROUNDS if n_shards > 1 else 1
    for round_idx in range(n_rounds):
        states = _run_training_round(
            examples, n_shards, states, seed, round_idx, n_rounds
        )
    return [unpack_network(state) for state in states]


def _run_training_round(
    examples: DataFrame,
    n_shards: int,
    states: np.ndarray,
    seed: int,
    round_idx: int,
    n_rounds: int,
) -> np.ndarray:
    """Train each model for one round on every shard, then average its state across shards."""

    def train_shard(task_id: int, table: pa.Table) -> pa.Table:
        (shard, held_out_fold), table = divmod(task_id, len(states)), table.sort_by(
            "place"
        )
        train_data = _to_examples(table), table["is_secret"].to_numpy()
        state = train_segment(
            states[held_out_fold], *train_data, seed + shard, round_idx, n_rounds
        )
        return pa.table({"left_out": [held_out_fold], "fit": [state]})

    replicated = examples.withColumn(
        "left_out", F.explode(F.lit(list(range(len(states)))))
    )
    task_id = F.col("shard") * len(states) + F.col("left_out")
    schema = "left_out long, fit array<double>"
    # Decimal sums are order-independent, which keeps training deterministic.
    total = F.sum(F.col("col").cast("decimal(28, 22)")).cast("double").alias("total")
    totals = (
        _apply_per_task(
            replicated.filter("fold != left_out"),
            task_id,
            n_shards * len(states),
            train_shard,
            schema,
        )
        .select("left_out", F.posexplode("fit"))
        .groupBy("left_out", "pos")
        .agg(total)
        .toArrow()
        .sort_by([("left_out", "ascending"), ("pos", "ascending")])
    )
    return totals["total"].to_numpy().reshape(states.shape) / n_shards


def _held_out_margins(
    examples: DataFrame, fold_networks: Sequence[Network]
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                held_out = batch.filter(folds == fold)
                margins = pa.array(
                    predict_margins(fold_networks[fold], _to_examples(held_out))
                )
                yield held_out.select(["family", "is_secret"]).append_column(
                    "margin", margins
                )

    return examples.mapInArrow(
        score_batches, "family string, is_secret boolean, margin double"
    )


def _calibrate_model(
    network: Network, held_out: DataFrame, min_recall: float
) -> SecretModel:
    histogram = (
        held_out.groupBy("is_secret", F.floor(F.col("margin") / _MARGIN_STEP))
        .agg(F.min("margin").alias("margin"), F.count("*").alias("n"))
        .toArrow()
        .sort_by([("margin", "ascending"), ("is_secret", "ascending")])
    )
    margins, labels, counts = (
        histogram[name].to_numpy() for name in ("margin", "is_secret", "n")
    )
    curve = calibrate(margins, labels, counts)

    cumulative_positives = np.cumsum(counts[labels])
    max_false_negatives = (1 - min_recall) * (cumulative_positives[-1] - 1)
    recall_margin = margins[labels][
        np.searchsorted(cumulative_positives, max_false_negatives, "right")
    ]
    threshold = min(float(curve.probabilities(recall_margin)), 0.5)
    min_margin = (
        min(float(recall_margin), -curve.intercept / curve.slope)
        if curve.slope
        else -np.inf
    )
    flagged = (F.col("margin") >= min_margin).cast("int")
    flagged_shares = dict(
        sorted(held_out.groupBy("family").agg(F.avg(flagged)).collect())
    )
    return SecretModel(network, curve, threshold, flagged_shares)


def _apply_per_task(
    df: DataFrame,
    task_id: Column,
    n_tasks: int,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Run ``func`` in one task per group; Spark would otherwise coalesce these small partitions."""
    partitioned = df.withColumn("task", task_id.cast("int")).repartitionById(
        n_tasks, "task"
    )
    return partitioned.groupBy("task").applyInArrow(
        lambda key, group: func(key[0].as_py(), group), schema
    )


def _to_examples(rows: pa.Table | pa.RecordBatch) -> list[Example]:
    return list(zip(*(rows[name].to_pylist() for name in _TEXT_COLUMNS)))
