"""Streaming jobs that incrementally update tables with one or more rows per story.

Each batch writes only its own changes and looks up its keys in sorted tables; see ``DeltaTable``
for what a lookup reads. Jobs that store history alongside their output commit the output first, so
a batch replayed before that commit still sees the history as it was before the batch.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from threadtone.functions.forum import has_no_markers, strip_id_prefix
from threadtone.model import SentimentModel
from threadtone.operators.activity import (
    activity_spans,
    tally_first_day_comments,
    first_day_reactions,
    merge_into_bursts,
    posting_times,
)
from threadtone.operators.scoring import flag_comments, score
from threadtone.operators.tallies import COUNT_COLUMNS, count_flags, net_changes, scale
from threadtone.operators.versions import latest_versions
from threadtone.runtime import materialize
from threadtone.sources import schemas
from threadtone.sources.delta_table import DeltaTable
from threadtone.streaming.batches import append_once, start_job
from threadtone.streaming.story_lookup import classify_batch, make_story_lookup

# The subset of version-ordering columns that determines a comment's contribution to its story.
_PRECEDENCE_SCHEMA = (
    "retrieved_on bigint, score bigint, body string, created_utc bigint, link_id string"
)
_PRECEDENCE_COLUMNS = tuple(
    column.split()[0] for column in _PRECEDENCE_SCHEMA.split(", ")
)


def burst_table(spark: SparkSession, folder: str) -> DeltaTable:
    """Return the table of each story's activity bursts, with their time spans, counts and rates."""
    value_schema = f"first_utc bigint, last_utc bigint, {schemas.COUNTS_AND_RATES}"
    return _story_keyed_table(
        spark, f"{folder}/bursts", value_schema, merge_into_bursts
    )


def start_bursts(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``burst_table``. Late comments can extend or merge bursts."""
    bursts = burst_table(comments.sparkSession, folder)
    lookup_stories = make_story_lookup(submissions, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_batch(batch, model, "created_utc")
        spans = activity_spans(classified, lookup_stories(classified))
        append_once(bursts, batch_id, merge_into_bursts(spans))

    return start_job(
        "bursts", model.identity, comments, process_batch, folder, interval
    )


def reaction_table(spark: SparkSession, folder: str) -> DeltaTable:
    """Return the table of each story's sentiment in its first 24 hours and first-comment delay."""
    value_schema = f"{schemas.COUNTS_AND_RATES}, first_delay bigint"
    return _story_keyed_table(
        spark, f"{folder}/reactions", value_schema, first_day_reactions
    )


def start_first_day_reactions(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``reaction_table`` from streaming comments and stories.

    Either side may arrive first. Both are stored as counts per story and second, and each batch
    is joined to the other side's history. A stream-stream join would instead keep every comment
    in its state store, with all of a hot story's comments in one partition.
    """
    spark = comments.sparkSession
    reactions = reaction_table(spark, folder)
    comment_counts = _story_keyed_table(
        spark,
        f"{folder}/comments",
        f"created_utc bigint, {schemas.COUNTS}",
        lambda df: net_changes(df, "link_id", "created_utc"),
    )
    post_times = _story_keyed_table(
        spark,
        f"{folder}/stories",
        "posted_utc bigint, copies bigint",
        lambda df: df.groupBy("link_id", "posted_utc").agg(
            F.sum("copies").alias("copies")
        ),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        classified = flag_comments(batch.filter("NOT is_story"), model)
        new_counts = materialize(
            count_flags(classified, "link_id", "created_utc").dropna()
        )
        new_post_times = materialize(posting_times(batch.filter("is_story")))
        stored_counts = comment_counts.lookup(new_post_times)
        stored_post_times = post_times.lookup(new_counts)
        new_comment_matches = tally_first_day_comments(
            new_counts, stored_post_times.unionByName(new_post_times)
        )
        matches = new_comment_matches.union(
            tally_first_day_comments(stored_counts, new_post_times)
        )
        append_once(reactions, batch_id, first_day_reactions(matches))
        append_once(comment_counts, batch_id, new_counts)
        append_once(post_times, batch_id, new_post_times)

    events = comments.withColumn("is_story", F.lit(False)).unionByName(
        submissions.select("id", "created_utc", F.lit(True).alias("is_story")),
        allowMissingColumns=True,
    )
    return start_job(
        "first_day_reactions", model.identity, events, process_batch, folder, interval
    )


def story_sentiment_table(spark: SparkSession, folder: str) -> DeltaTable:
    """Return the table of sentiment counts per story, based on each comment's latest version."""
    return _story_keyed_table(
        spark, f"{folder}/stories", schemas.COUNTS, _net_changes_by_story
    )


def start_story_sentiment(
    comments: DataFrame,
    submissions: DataFrame,
    model: SentimentModel,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``story_sentiment_table`` as comments are refetched and edited.

    A separate table stores each comment's latest version and its contribution to the story's
    counts, so only the delta is applied. Bodies are stored because they break ties between versions.
    """
    spark = comments.sparkSession
    story_counts = story_sentiment_table(spark, folder)
    schema = f"id string, {_PRECEDENCE_SCHEMA}, {schemas.COUNTS}"
    version_table = DeltaTable(
        spark, f"{folder}/ledger", schema, "id", _deduplicate_versions
    )
    lookup_stories = make_story_lookup(submissions, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(
            _with_counts(latest_versions(batch, _PRECEDENCE_COLUMNS), model)
        )
        stored = _get_stored_versions(version_table, incoming)
        comment_deltas = _deduplicate_versions(
            stored.unionByName(incoming)
        ).unionByName(scale(stored, -1))
        comment_deltas = comment_deltas.withColumn(
            "link_id", strip_id_prefix("link_id")
        )
        story_deltas = materialize(_net_changes_by_story(comment_deltas))
        known_story_ids = (
            lookup_stories(story_deltas).select(F.col("id").alias("link_id")).distinct()
        )
        append_once(
            story_counts,
            batch_id,
            story_deltas.join(known_story_ids, "link_id", "left_semi"),
        )
        append_once(version_table, batch_id, incoming)

    return start_job(
        "story_sentiment", model.identity, comments, process_batch, folder, interval
    )


def _get_stored_versions(version_table: DeltaTable, incoming: DataFrame) -> DataFrame:
    """Return the latest stored version of each incoming comment.

    The body is read only when needed to break a tie between versions with different contributions.
    """
    snapshot = version_table.latest()
    stored = materialize(
        version_table.stored_rows(incoming, snapshot).withColumn("body", F.lit(""))
    )
    contribution = F.struct("link_id", *COUNT_COLUMNS)
    tie_groups = stored.unionByName(incoming).groupBy("id", "retrieved_on", "score")
    conflicts = tie_groups.agg(F.count_distinct(contribution).alias("effects")).filter(
        "effects > 1"
    )
    non_conflicting = stored.join(conflicts, "id", "left_anti")
    return materialize(
        _deduplicate_versions(
            non_conflicting.unionByName(version_table.stored_rows(conflicts, snapshot))
        )
    )


def _with_counts(versions: DataFrame, model: SentimentModel) -> DataFrame:
    """Add each comment's count columns, all zero if its body is missing or contains a marker."""
    counts = {"n": F.lit(1), "n_pos": F.col("pos"), "n_neg": F.col("neg")}
    contributions = scale(
        score(versions, model).withColumns(counts), has_no_markers().cast("bigint")
    )
    return contributions.select("id", *_PRECEDENCE_COLUMNS, *COUNT_COLUMNS)


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return latest_versions(versions, (*_PRECEDENCE_COLUMNS, *COUNT_COLUMNS))


def _net_changes_by_story(tallies: DataFrame) -> DataFrame:
    return net_changes(tallies, "link_id")


def _story_keyed_table(
    spark: SparkSession,
    folder: str,
    value_schema: str,
    combine: Callable[[DataFrame], DataFrame],
) -> DeltaTable:
    return DeltaTable(
        spark, folder, f"link_id string, {value_schema}", "link_id", combine
    )
