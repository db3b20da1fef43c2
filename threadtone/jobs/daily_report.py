"""Incremental refresh of the stored daily report from the comment and story tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.jobs.records import RecordTable
from threadtone.model import SentimentModel
from threadtone.operators.scoring import flag_comments
from threadtone.operators.stories import with_story_row_counts
from threadtone.operators.tallies import (
    COUNT_COLUMNS,
    count_flags,
    net_changes,
    net_tallies,
    scale,
)
from threadtone.runtime import materialize
from threadtone.sources import schemas
from threadtone.sources.delta_table import DeltaTable
from threadtone.sources.files import Location
from threadtone.sources.run_record import claim_output
from threadtone.sources.stored_table import (
    PartitionedTable,
    TableVersion,
    month_partition,
)


def daily_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the table of daily counts and rates at ``folder``, partitioned by month."""
    schema = f"day date, {schemas.COUNTS_AND_RATES}"
    return PartitionedTable(spark, folder, schema, month_partition(F.col("day")))


def refresh_daily_report(
    report: PartitionedTable,
    comments: RecordTable,
    stories: RecordTable,
    model: SentimentModel,
) -> TableVersion:
    """Refresh the report to the latest versions of both tables, scoring only changed comments.

    The report records its source table versions, so a refresh is idempotent and can catch up on
    several batches at once. A different model is rejected because it would retract flags that an
    edited comment never had; use a new folder to rebuild the report from scratch.

    A ledger stored with the report holds daily counts. Counts for comments whose story has not
    arrived are keyed by ``link_id``, and all others by null. A late-arriving story therefore only
    rekeys its counts, without rereading any of its comments.
    """
    claim_output(
        Location(report.spark, report.folder), {"job": "daily_refresh"} | model.identity
    )
    base = report.latest()
    latest_versions = {
        "comments": comments.latest().number,
        "stories": stories.latest().number,
    }
    if base.notes == latest_versions:
        return base

    schema = f"link_id string, day date, {schemas.COUNTS}"
    ledger = DeltaTable(
        report.spark,
        f"{report.folder}/ledger",
        schema,
        "link_id",
        _aggregate_ledger_entries,
    )
    checkpoint = ledger.latest().notes
    if checkpoint != latest_versions:
        old, new = (
            comments.version(v.get("comments", 0))
            for v in (checkpoint, latest_versions)
        )
        snapshot = stories.version(latest_versions["stories"])
        new_stories = snapshot.read().filter(
            F.col("inserted_in") > checkpoint.get("stories", 0)
        )
        matched_counts = ledger.lookup(new_stories.selectExpr("id AS link_id"))
        ledger.add(
            _build_ledger_entries(
                _compute_count_deltas(old, new, model), matched_counts, snapshot
            ),
            **latest_versions,
        )

    counts = ledger.read().filter(F.col("link_id").isNull()).drop("link_id")
    deltas = net_changes(
        counts.union(scale(base.read(), -1).select(counts.columns)), "day"
    )
    return base.merge(deltas, lambda df: net_tallies(df, "day"), **latest_versions)


def compare_reports(current: TableVersion, previous: TableVersion) -> DataFrame:
    """Return each day in ``current`` with its previous row count and whether any count changed."""
    counts = F.struct(*COUNT_COLUMNS)
    previous_df = previous.read().select("day", counts.alias("before")).alias("earlier")
    current_df = current.read().alias("later")
    return current_df.join(
        previous_df, F.expr("later.day <=> earlier.day"), "left"
    ).select(
        "later.day",
        "n",
        "pos",
        "neg",
        F.coalesce("before.n", F.lit(0)).alias("n_before"),
        (~counts.eqNullSafe(F.col("before"))).alias("changed"),
    )


def _compute_count_deltas(
    old: TableVersion, new: TableVersion, model: SentimentModel
) -> DataFrame:
    """Compute count deltas per story and day: upserted comments minus the rows they replaced."""
    upserts = new.read(new.parts_changed_since(old)).filter(
        F.col("updated_in") > old.number
    )
    updates = upserts.filter(F.col("inserted_in") <= old.number)
    # A version writes each id only once, so deduplicate only when spanning several versions.
    latest_upserts = (
        new.table.combine(upserts) if new.number > old.number + 1 else upserts
    )
    additions, retractions = (
        count_flags(flag_comments(df, model), "link_id", "day")
        for df in (latest_upserts, old.table.lookup(updates, old))
    )
    return additions.union(scale(retractions, -1)).filter(F.col("link_id").isNotNull())


def _build_ledger_entries(
    deltas: DataFrame, matched_counts: DataFrame, stories: TableVersion
) -> DataFrame:
    """Build ledger entries that apply the deltas and rekey counts whose story has arrived."""
    counts = materialize(deltas.union(matched_counts))
    matched_stories = stories.table.stored_rows(
        counts.selectExpr("link_id AS id"), stories
    )
    rekeyed_counts = with_story_row_counts(counts, matched_stories, how="left").select(
        F.when(F.col("copies").isNull(), F.col("link_id")).alias("link_id"),
        "day",
        *COUNT_COLUMNS,
    )
    return _aggregate_ledger_entries(rekeyed_counts.union(scale(matched_counts, -1)))


def _aggregate_ledger_entries(entries: DataFrame) -> DataFrame:
    return net_changes(entries, "link_id", "day")
