"""Look up the stories or comments referenced by a micro-batch without a full table scan."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from threadtone.model import SentimentModel
from threadtone.operators.joins import rows_with_keys
from threadtone.operators.scoring import flag_comments
from threadtone.runtime import materialize
from threadtone.sources.delta_table import DeltaTable
from threadtone.sources.run_record import files_digest
from threadtone.streaming.batches import append_once


def classify_batch(batch: DataFrame, model: SentimentModel, *columns: str) -> DataFrame:
    """Return each comment's ``link_id``, ``columns`` and sentiment flags.

    The result is materialized so that scoring runs once for both the lookup and the join.
    """
    return materialize(
        flag_comments(batch, model).select("link_id", *columns, "pos", "neg")
    )


def make_story_lookup(
    submissions: DataFrame, folder: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that looks up the stories referenced by a batch's ``link_id`` column."""
    lookup_rows = make_row_lookup(
        submissions, "title string, score bigint", f"{folder}/sorted-stories"
    )
    return lambda batch: lookup_rows(batch.selectExpr("link_id AS id"))


def make_row_lookup(
    table: DataFrame, value_schema: str, folder: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that looks up ``id`` and the ``value_schema`` columns for a batch's IDs.

    A file-backed table is sorted once, and re-sorted on restart only if its files have changed.
    """
    if not table.inputFiles():
        return partial(rows_with_keys, table, key="id")
    path = f"{folder}/{files_digest(table)}"
    schema = f"id string, {value_schema}"
    sorted_table = DeltaTable(table.sparkSession, path, schema, "id", lambda df: df)
    append_once(sorted_table, 0, table)
    return sorted_table.lookup
