"""Stored tables that hold the current version of every comment and story."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.operators.joins import split_by_keys
from threadtone.operators.versions import (
    COMMENT_PRECEDENCE,
    SUBMISSION_PRECEDENCE,
    latest_versions,
)
from threadtone.runtime import materialize, materialize_table, releasing_tables
from threadtone.sources import schemas
from threadtone.sources.delta_table import FANOUT, DeltaTable
from threadtone.sources.stored_table import TableVersion

# The table versions in which a row's id first appeared, and in which the row was last written.
VERSION_COLUMNS = ("inserted_in", "updated_in")


class RecordTable(DeltaTable):
    """A table keyed by id, with ``VERSION_COLUMNS``. Superseded rows are filtered out on read."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, precedence: Sequence[str]
    ) -> None:
        version_schema = ", ".join(f"{column} int" for column in VERSION_COLUMNS)
        deduplicate = partial(
            latest_versions, precedence=(*VERSION_COLUMNS, *precedence)
        )
        super().__init__(spark, path, f"{schema}, {version_schema}", "id", deduplicate)
        self.precedence = precedence

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read ``version``, or the latest by default. Only rows of updated ids are shuffled."""
        stored = (version or self.latest()).read()
        updated, unchanged = split_by_keys(
            stored, stored.filter("updated_in > inserted_in"), "id"
        )
        return unchanged.unionByName(self.combine(updated))

    def upsert(self, batch: DataFrame) -> TableVersion:
        """Merge a batch into the table, writing only inserted and updated rows.

        The batch's latest row for each id is inserted if the id is new, and replaces the stored
        row if it was retrieved strictly later. A batch with no changes, such as a replayed one,
        publishes no version. Writes are compacted only with others of similar size.
        """
        base = self.latest()
        next_version = F.lit(base.number + 1)
        incoming = latest_versions(batch, self.precedence).withColumn(
            "updated_in", next_version
        )
        with releasing_tables(self.spark):
            changes = materialize_table(self._changes(base, incoming))
            size = changes.count()
            return (
                self.add(changes, base=base, level=int(math.log(size, FANOUT)))
                if size
                else base
            )

    def _changes(self, base: TableVersion, incoming: DataFrame) -> DataFrame:
        if base.number == 0:
            return incoming.withColumn("inserted_in", F.col("updated_in"))
        incoming = materialize(incoming)
        # For each id, the most recently written row also has the latest retrieval time.
        by_id = self.stored_rows(incoming, base).groupBy("id", "inserted_in")
        stored = by_id.agg(F.max("retrieved_on").alias("stored_on"))
        is_newer = "coalesce(retrieved_on > stored_on, retrieved_on IS NOT NULL)"
        return (
            incoming.join(stored, "id", "left")
            .filter(f"inserted_in IS NULL OR {is_newer}")
            .withColumn("inserted_in", F.coalesce("inserted_in", "updated_in"))
            .drop("stored_on")
        )


def comment_table(spark: SparkSession, path: str) -> RecordTable:
    """Return the table of current comments at ``path``."""
    return RecordTable(spark, path, schemas.COMMENTS, COMMENT_PRECEDENCE)


def submission_table(spark: SparkSession, path: str) -> RecordTable:
    """Return the table of current stories at ``path``."""
    return RecordTable(spark, path, schemas.SUBMISSIONS, SUBMISSION_PRECEDENCE)


def with_change_actions(later: TableVersion, earlier: TableVersion) -> DataFrame:
    """Label each record in ``later`` as ``inserted``, ``updated`` or ``kept`` since ``earlier``."""
    action = (
        F.when(F.col("inserted_in") > earlier.number, "inserted")
        .when(F.col("updated_in") > earlier.number, "updated")
        .otherwise("kept")
    )
    return later.table.read(later).withColumn("action", action).drop(*VERSION_COLUMNS)
