"""Streaming job that retrains and publishes the model whenever manual labels arrive."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtone.learning.fitting import (
    CONVERGED,
    TrainingSettings,
    prepare_examples,
    train_model,
)
from threadtone.learning.vocabulary import (
    select_vocabulary,
    sum_statistics,
    term_statistics,
)
from threadtone.model import SentimentModel
from threadtone.runtime import materialize, repartition_small_scan
from threadtone.sources import schemas
from threadtone.sources.delta_table import DeltaTable
from threadtone.sources.files import Location
from threadtone.sources.model_store import load_model, save_model
from threadtone.streaming.batches import append_once, start_job
from threadtone.streaming.story_lookup import make_row_lookup


def start_model_refresh(
    labels: DataFrame,
    comments: DataFrame,
    folder: str,
    interval: str | None = None,
    settings: TrainingSettings = CONVERGED,
) -> StreamingQuery:
    """After each batch, publish a vocabulary and both classifiers trained on all labels so far.

    Each label is joined to the ``comments`` passed to the run that ingests it. Text cleaning and
    term counting happen only at ingestion, so a restart may change any setting except the text
    options.
    """
    spark = labels.sparkSession
    examples_schema = f"id string, {schemas.COUNTS}, clean_text string"
    examples = DeltaTable(
        spark, f"{folder}/examples", examples_schema, "id", lambda df: df
    )
    terms_schema = "term string, doc_freq bigint, term_count bigint"
    terms = DeltaTable(spark, f"{folder}/terms", terms_schema, "term", sum_statistics)
    lookup_bodies = make_row_lookup(
        comments, "body string", f"{folder}/sorted-comments"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        labeled_comments = repartition_small_scan(
            lookup_bodies(batch.selectExpr("input_id AS id"))
        )
        new_examples = materialize(
            prepare_examples(labeled_comments, batch, options=settings.text)
        )
        append_once(examples, batch_id, new_examples)
        append_once(
            terms,
            batch_id,
            sum_statistics(term_statistics(new_examples, options=settings.text)),
        )
        model_location = _get_models_location(spark, folder) / f"{batch_id:012d}"
        if not model_location.exists():
            vocabulary = select_vocabulary(terms.read(), settings.min_support)
            save_model(
                train_model(
                    repartition_small_scan(examples.read()), settings, vocabulary
                ),
                model_location.path,
            )

    return start_job(
        "model_refresh", asdict(settings.text), labels, process_batch, folder, interval
    )


def load_latest_model(spark: SparkSession, folder: str) -> SentimentModel:
    """Load the model most recently published by ``start_model_refresh``."""
    models_location = _get_models_location(spark, folder)
    versions = models_location.names()
    if not versions:
        raise FileNotFoundError(
            f"No model has been published in {models_location.path}"
        )
    return load_model(spark, (models_location / versions[-1]).path)


def _get_models_location(spark: SparkSession, folder: str) -> Location:
    return Location(spark, folder) / "models"
