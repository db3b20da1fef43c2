"""Tables loaded from an archive and incrementally updated with the batch in its ``*_lines``."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.jobs import daily_report
from threadtone.jobs.backfill import backfill_scores, monthly_counts, scored_table
from threadtone.jobs.records import (
    RecordTable,
    comment_table,
    submission_table,
    with_change_actions,
)
from threadtone.plans.comments import LATEST_COMMENTS_SQL, NEWEST_COMMENT_FETCHES_SQL
from threadtone.plans.scoring import SCORED_ROWS_SQL
from threadtone.runtime import map_concurrently, work_folder
from threadtone.sources import schemas
from threadtone.sources.archive import Archive
from threadtone.sources.json_lines import parse_json_lines
from threadtone.sources.screening import accepted
from threadtone.sources.stored_table import TableVersion

_JSON_INTEGERS_SQL = ", ".join(
    f"try_cast(regexp_extract(record ->> '{name}', '^-?[0-9]+$') AS BIGINT) AS {name}"
    for name in ("created_utc", "retrieved_on", "score")
)
JSON_OBJECT_SQL = (
    "CASE WHEN json_valid(line) AND regexp_matches(line, '^\\s*[{]') THEN line END"
)
DELIVERED_COMMENTS_SQL = f"""
SELECT record ->> 'id' AS id, record ->> 'link_id' AS link_id, record ->> 'parent_id' AS parent_id,
    record ->> 'author' AS author, record ->> 'author_flair_text' AS author_flair_text,
    record ->> 'body' AS body, {_JSON_INTEGERS_SQL}
FROM (SELECT {JSON_OBJECT_SQL} AS record FROM comment_lines) WHERE id IS NOT NULL
"""
DELIVERED_SUBMISSIONS_SQL = f"""
SELECT id, title, score, created_utc, retrieved_on FROM (
    SELECT record ->> 'id' AS id, record ->> 'title' AS title, {_JSON_INTEGERS_SQL}
    FROM (SELECT {JSON_OBJECT_SQL} AS record FROM submission_lines)
) WHERE id IS NOT NULL
"""
_NEWEST_STORY_FETCHES_SQL = """
SELECT id, title, score, created_utc, retrieved_on FROM fetches
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY retrieved_on DESC, score DESC, title DESC, created_utc DESC) = 1
"""
_LATEST_SUBMISSIONS_SQL = (
    f"WITH fetches AS (FROM submissions) {_NEWEST_STORY_FETCHES_SQL}"
)
# Merge the `delivered` (source) and `stored` (target) relations on ID.
_MERGE_SQL = """
WITH winners AS (
    SELECT d.*, CASE WHEN s.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM delivered d LEFT JOIN stored s ON s.id = d.id
    WHERE s.id IS NULL OR d.retrieved_on > s.retrieved_on
        OR (s.retrieved_on IS NULL AND d.retrieved_on IS NOT NULL)
)
FROM winners UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN winners USING (id)
"""


def upsert_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming batch and return every stored comment with its merge action."""
    archive = Archive(spark, folder)
    table = comment_table(spark, work_folder(spark, "comments"))
    return _initialize_and_upsert(
        table, archive.comment_scan, _parse_incoming_comments(archive)
    )


UPSERT_COMMENTS_SQL = f"""
WITH stored AS ({LATEST_COMMENTS_SQL}),
delivered AS (WITH fetches AS ({DELIVERED_COMMENTS_SQL}) {NEWEST_COMMENT_FETCHES_SQL})
FROM ({_MERGE_SQL})
"""


def upsert_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming batch and return every stored story with its merge action."""
    archive = Archive(spark, folder)
    table = submission_table(spark, work_folder(spark, "stories"))
    return _initialize_and_upsert(
        table, archive.submissions, _parse_incoming_submissions(archive)
    )


UPSERT_SUBMISSIONS_SQL = f"""
WITH stored AS ({_LATEST_SUBMISSIONS_SQL}),
delivered AS (WITH fetches AS ({DELIVERED_SUBMISSIONS_SQL}) {_NEWEST_STORY_FETCHES_SQL})
FROM ({_MERGE_SQL})
"""


def refresh_daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the daily report with the incoming batch and compare it with the previous version."""
    archive = Archive(spark, folder)
    output_dir = work_folder(spark, "daily-report")
    comments = comment_table(spark, f"{output_dir}/comments")
    stories = submission_table(spark, f"{output_dir}/stories")
    report = daily_report.daily_table(spark, f"{output_dir}/report")

    def upsert_and_refresh(
        comment_batch: DataFrame, story_batch: DataFrame
    ) -> TableVersion:
        merges = [(comments, comment_batch), (stories, story_batch)]
        map_concurrently(spark, lambda merge: RecordTable.upsert(*merge), merges)
        return daily_report.refresh_daily_report(
            report, comments, stories, archive.model
        )

    previous_version = upsert_and_refresh(archive.comment_scan, archive.submissions)
    current_version = upsert_and_refresh(
        _parse_incoming_comments(archive), _parse_incoming_submissions(archive)
    )
    return daily_report.compare_reports(current_version, previous_version)


_DAILY_COUNTS_SQL = f"""
SELECT day, count(*) AS n, sum(pos) AS n_pos, sum(neg) AS n_neg FROM ({SCORED_ROWS_SQL})
GROUP BY day
"""
REFRESH_DAILY_REPORT_SQL = f"""
WITH old_comments AS ({LATEST_COMMENTS_SQL}), old_stories AS ({_LATEST_SUBMISSIONS_SQL}),
new_comments AS ({UPSERT_COMMENTS_SQL}), new_stories AS ({UPSERT_SUBMISSIONS_SQL}),
earlier AS (
    WITH forum_comments AS (FROM old_comments), submissions AS (FROM old_stories)
    {_DAILY_COUNTS_SQL}
), later AS (
    WITH forum_comments AS (FROM new_comments), submissions AS (FROM new_stories)
    {_DAILY_COUNTS_SQL}
)
SELECT l.day, l.n, l.n_pos / l.n AS pos, l.n_neg / l.n AS neg, coalesce(e.n, 0) AS n_before,
    coalesce(l.n <> e.n OR l.n_pos <> e.n_pos OR l.n_neg <> e.n_neg, true) AS changed
FROM later l LEFT JOIN earlier e ON l.day IS NOT DISTINCT FROM e.day
"""


def resume_scoring_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill half of the monthly partitions, resume to completion and return monthly counts."""
    archive = Archive(spark, folder)
    output_dir = work_folder(spark, "scored")
    inputs = archive.comments, archive.submissions, archive.model
    months = scored_table(spark, output_dir).parts_of(archive.comment_scan)
    backfill_scores(
        *inputs, scored_table(spark, output_dir), max_months=len(months) // 2
    )
    backfill_scores(*inputs, scored_table(spark, output_dir))
    return monthly_counts(scored_table(spark, output_dir).read())


RESUME_SCORING_BACKFILL_SQL = f"""
SELECT month, count(*) AS n, count(DISTINCT comment_id) AS n_comments, sum(pos) AS n_pos,
    sum(neg) AS n_neg
FROM ({SCORED_ROWS_SQL}) GROUP BY month
"""


def _initialize_and_upsert(
    table: RecordTable, initial_batch: DataFrame, incoming_batch: DataFrame
) -> DataFrame:
    initial_version = table.upsert(initial_batch)
    return with_change_actions(table.upsert(incoming_batch), initial_version)


def _parse_incoming_comments(archive: Archive) -> DataFrame:
    return accepted(parse_json_lines(archive.comment_lines, schemas.COMMENTS))


def _parse_incoming_submissions(archive: Archive) -> DataFrame:
    return accepted(parse_json_lines(archive.submission_lines, schemas.SUBMISSIONS))
