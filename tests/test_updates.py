"""Tests for incremental updates, idempotency and failure recovery of stored tables."""

import datetime
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.checks import assert_matches_sql, assert_rows, collect_sorted_rows, rows_read
from tests.forum import (
    DAY,
    BASE_TIMESTAMP,
    comment,
    make_comments_df,
    make_stories_df,
    story,
    make_toy_model,
)
from tests.stops import get_file_mtimes, stop_before_publishing
from threadtone.jobs.backfill import backfill_scores, scored_table
from threadtone.jobs.daily_report import (
    compare_reports,
    daily_table,
    refresh_daily_report,
)
from threadtone.jobs.records import comment_table, submission_table, with_change_actions
from threadtone.operators.tallies import net_changes
from threadtone.plans.scoring import CLASSIFY_COMMENTS_SQL
from threadtone.sources import schemas
from threadtone.sources.archive import Archive
from threadtone.sources.delta_table import DeltaTable
from threadtone.sources.key_filters import compute_covering_ranges, is_in_ranges
from threadtone.sources.stored_table import PartitionedTable, TableVersion

LATER_TIMESTAMP = BASE_TIMESTAMP + 1
FEBRUARY, MARCH, APRIL = (BASE_TIMESTAMP + days * DAY for days in (31, 59, 90))


@pytest.fixture
def numbers(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path), "id bigint", (F.col("id") % 2).cast("string")
    )


def test_old_versions_stay_readable_and_reject_conflicting_commits(spark, numbers):
    first_version = numbers.latest().append(spark.range(4), source="first")
    second_version = first_version.replace(["1"], spark.range(5, 6))

    assert_rows(numbers.version(1).read(), [(0,), (1,), (2,), (3,)])
    assert_rows(numbers.read(), [(0,), (2,), (5,)])
    assert numbers.latest().notes == {"source": "first"}
    assert numbers.unused_folders() == first_version.paths(["1"])
    with pytest.raises(FileExistsError):
        first_version.append(spark.range(9, 10))
    assert numbers.latest() == second_version


def test_repeated_appends_are_compacted(spark, numbers, monkeypatch):
    monkeypatch.setattr("threadtone.sources.stored_table._MAX_FOLDERS_PER_PART", 2)
    for _ in range(5):
        assert len(numbers.latest().append(spark.range(1)).paths()) <= 2
    assert_rows(numbers.read(), [(0,)] * 5)


def test_deltas_are_sorted_and_compacted_in_levels(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("threadtone.sources.delta_table.FANOUT", 2)
    schema = f"key string, {schemas.COUNTS}"
    table = DeltaTable(
        spark, str(tmp_path), schema, "key", lambda df: net_changes(df, "key")
    )
    for keys, n in [(50, 1), (50, 1), (40, -1), (30, -1), (1, 5)]:
        count_exprs = f"{n}L AS n", "0L AS n_pos", "0L AS n_neg"
        version = table.add(
            spark.range(keys).selectExpr("string(id) AS key", *count_exprs)
        )
    assert {level: len(writes) for level, writes in version.parts.items()} == {
        "0": 1,
        "2": 1,
    }
    expected = {"0": 5} | {str(key): key // 10 - 2 for key in range(30, 50)}
    assert dict(table.read().select("key", "n").collect()) == expected
    assert_rows(
        table.lookup(spark.createDataFrame([("7",), ("45",)], ["key"])),
        [("45", 2, 0, 0)],
    )
    for file in Path(*version.paths(["2"])).glob("*.parquet"):
        keys = pq.read_table(file, columns=["key"])["key"].to_pylist()
        assert keys == sorted(keys)


def test_lookup_skips_data_for_dense_recent_and_sparse_old_keys(
    spark, tmp_path, monkeypatch
):
    def with_key(df):
        return df.selectExpr("lpad(conv(id, 10, 36), 4, '0') AS key", "id")

    # Shrink the range size so a million rows produce as many ranges as a large table.
    monkeypatch.setattr("threadtone.sources.delta_table.ROWS_PER_RANGE", 2_048)
    table = DeltaTable(
        spark, str(tmp_path), "key string, id bigint", "key", lambda df: df
    )
    table.add(with_key(spark.range(1_000_000)))
    keys_df = with_key(
        spark.range(960_000, 1_000_000, 2).union(spark.range(0, 960_000, 20_000))
    )
    matched_df = table.lookup(keys_df)
    assert rows_read(matched_df) < 60_000
    assert_rows(matched_df, keys_df.collect())


@pytest.mark.parametrize("most", [1, 5, 100])
@pytest.mark.parametrize(
    "values",
    [
        ["", "a", "ab", "abc", "b", "é", "～", "😀", "x" * 40],
        [-30, -4, 0, 1, 2, 10, 19, 100],
    ],
)
def test_ranges_cover_every_key(spark, values, most):
    keys_df = spark.createDataFrame([(value,) for value in values], ["key"])
    ranges = compute_covering_ranges(keys_df, "key", most)
    assert len(ranges) <= most
    assert keys_df.filter(is_in_ranges(F.col("key"), ranges)).count() == len(values)


def test_upsert_is_atomic_idempotent_and_does_not_rewrite_files(spark, tmp_path):
    table = comment_table(spark, str(tmp_path))
    initial_version = table.upsert(
        make_comments_df(
            spark,
            comment("edited", "old"),
            comment("undated", "old", retrieved_on=None),
            comment("same_age", "old", created_utc=FEBRUARY),
            comment("stale", "old", created_utc=FEBRUARY),
        )
    )
    updates_df = make_comments_df(
        spark,
        comment("edited", None, retrieved_on=LATER_TIMESTAMP, created_utc=FEBRUARY),
        comment("undated", "new", created_utc=None),
        comment("same_age", "new", score=99),
        comment("stale", "new", retrieved_on=None),
        comment("fresh", "new", retrieved_on=None),
    )
    with stop_before_publishing("manifests"):
        table.upsert(updates_df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        initial_version.read()
    )

    merged_version = table.upsert(updates_df)
    assert_rows(
        with_change_actions(merged_version, initial_version).select(
            "id", "body", "action"
        ),
        [
            ("edited", None, "updated"),
            ("undated", "new", "updated"),
            ("same_age", "old", "kept"),
            ("stale", "old", "kept"),
            ("fresh", "new", "inserted"),
        ],
    )
    assert set(initial_version.paths()) < set(merged_version.paths())
    assert table.upsert(updates_df) == merged_version


def test_sparse_lookups_and_upserts_avoid_full_scan_and_rewrite(spark, tmp_path):
    def make_submissions_df(*range_args, retrieved_on):
        column_exprs = (
            "format_string('%07d', id) AS id",
            "string(id) AS title",
            "id AS score",
        )
        timestamp_exprs = (
            f"{BASE_TIMESTAMP}L AS created_utc",
            f"{retrieved_on}L AS retrieved_on",
        )
        return spark.range(*range_args).selectExpr(*column_exprs, *timestamp_exprs)

    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
        )

    table = submission_table(spark, str(tmp_path))
    num_rows = 900_000
    table.upsert(make_submissions_df(num_rows, retrieved_on=0))
    # 300 of these ids are spread across the stored key range, and the other 3,000 are new.
    matched_df = table.lookup(
        make_submissions_df(0, 11 * num_rows, 3_000, retrieved_on=0)
    )
    assert 300 <= rows_read(matched_df) < 0.1 * num_rows and matched_df.count() == 300

    table.upsert(make_submissions_df(1, retrieved_on=1))
    assert count_written_rows() == num_rows + 1
    with patch("threadtone.sources.delta_table.FANOUT", 2):
        table.upsert(make_submissions_df(2, retrieved_on=2))
    assert count_written_rows() == num_rows + 3 and len(table.latest().paths()) == 2
    assert_rows(
        table.read().groupBy("retrieved_on").count(), [(0, num_rows - 2), (2, 2)]
    )


def test_daily_report_refresh_handles_edits_late_stories_and_emptied_days(
    spark, tmp_path
):
    comments = comment_table(spark, str(tmp_path / "comments"))
    stories = submission_table(spark, str(tmp_path / "stories"))
    inputs = (
        daily_table(spark, str(tmp_path / "daily")),
        comments,
        stories,
        make_toy_model(spark),
    )
    stories.upsert(make_stories_df(spark, story("s1")))
    comments.upsert(
        make_comments_df(
            spark,
            comment("untouched"),
            comment("turned", "good", created_utc=FEBRUARY),
            comment("removed", created_utc=MARCH),
            comment("orphan", "good", created_utc=APRIL, link_id="t3_s2"),
        )
    )
    initial_report = refresh_daily_report(*inputs)

    for edit in (
        comment("turned", "bad", created_utc=FEBRUARY),
        comment("removed", None),
    ):
        comments.upsert(
            make_comments_df(spark, edit | {"retrieved_on": LATER_TIMESTAMP})
        )
    stories.upsert(
        make_stories_df(spark, story("s2"), story("s1", retrieved_on=LATER_TIMESTAMP))
    )
    with stop_before_publishing("daily/manifests"):
        refresh_daily_report(*inputs)
    updated_report = refresh_daily_report(*inputs)

    assert_rows(
        compare_reports(updated_report, initial_report),
        [
            (datetime.date(2018, 1, 1), 1, 0.0, 0.0, 1, False),
            (datetime.date(2018, 2, 1), 1, 0.0, 1.0, 1, True),
            (datetime.date(2018, 4, 1), 1, 1.0, 0.0, 0, True),
        ],
    )
    assert updated_report.parts["2018-01"] == initial_report.parts["2018-01"]
    assert refresh_daily_report(*inputs) == updated_report


def test_late_story_updates_report_without_rescanning_comments(spark, tmp_path):
    comments = comment_table(spark, str(tmp_path / "comments"))
    stories = submission_table(spark, str(tmp_path / "stories"))
    inputs = (
        daily_table(spark, str(tmp_path / "daily")),
        comments,
        stories,
        make_toy_model(spark),
    )
    for version in (
        comment("a", "good"),
        comment("a", "bad", retrieved_on=LATER_TIMESTAMP),
    ):
        comments.upsert(make_comments_df(spark, version))
        assert_rows(refresh_daily_report(*inputs).read(), [])

    stories.upsert(make_stories_df(spark, story("s1")))
    with patch.object(
        TableVersion, "read", autospec=True, side_effect=TableVersion.read
    ) as read_spy:
        report = refresh_daily_report(*inputs)
    calls = (call.args for call in read_spy.call_args_list)
    assert not any(
        version.paths(*args) for version, *args in calls if version.table is comments
    )
    assert_rows(report.read().select("n", "n_pos", "n_neg"), [(1, 0, 1)])


@pytest.mark.parametrize("finished_commits", [0, 2])
def test_resumed_backfill_matches_uninterrupted_run(
    spark, odd_folder, tmp_path, finished_commits
):
    archive = Archive(spark, odd_folder)
    table = scored_table(spark, str(tmp_path))
    inputs = archive.comments, archive.submissions, archive.model, table
    with stop_before_publishing("manifests", skip=finished_commits):
        backfill_scores(*inputs, months_per_commit=3)
    partial_version = table.latest()
    mtimes_before = get_file_mtimes(tmp_path)
    assert len(partial_version.parts) == 3 * finished_commits and table.unused_folders()

    assert backfill_scores(*inputs, max_months=1)
    assert backfill_scores(*inputs) == []
    assert_matches_sql(table.read(), odd_folder, CLASSIFY_COMMENTS_SQL)
    assert all(
        table.latest().parts[month] == writes
        for month, writes in partial_version.parts.items()
    )
    assert get_file_mtimes(tmp_path).items() > mtimes_before.items()
