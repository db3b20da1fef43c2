"""Streaming jobs under late rows, restarts, and stops in the middle of a batch."""

import datetime
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.checks import assert_rows, collect_sorted_rows, rows_read
from tests.forum import (
    DAY,
    HOUR,
    BASE_TIMESTAMP,
    comment,
    make_comments_df,
    make_labels_df,
    make_separable_dataset,
    make_stories_df,
    story,
    make_toy_model,
    write_parquet,
)
from tests.stops import stop_before_publishing
from threadtone.jobs.daily_report import daily_table
from threadtone.learning.fitting import describe_weights, prepare_examples, train_model
from threadtone.operators.alerts import first_alerts
from threadtone.sources import schemas
from threadtone.sources.delta_table import DeltaTable
from threadtone.sources.screening import accepted, rejected
from threadtone.streaming import appends, models, reports, stories
from threadtone.streaming.batches import (
    read_text_stream,
    read_parquet_stream,
    merge_once,
)

JANUARY_1 = datetime.date(2018, 1, 1)
JANUARY_2 = datetime.date(2018, 1, 2)


class ParquetStreamSource:
    """A folder that receives Parquet files."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_parquet_stream(spark, str(folder), schema)

    def receive(self, *rows):
        if rows:
            write_parquet(self.folder / f"{uuid4().hex}.parquet", rows, self.schema)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run(spark, tmp_path, output):
    """Deliver comments, start a job from its checkpoint, and let it catch up."""
    inbox = ParquetStreamSource(spark, tmp_path / "inbox", schemas.COMMENTS)
    static = make_stories_df(
        spark, story("s1"), story("twice"), story("twice")
    ), make_toy_model(spark)

    def deliver_and_run(job, *comments):
        inbox.receive(*comments)
        job(inbox.stream, *static, output).awaitTermination()

    return deliver_and_run


def at(offset, body="plain", **fields):
    time = BASE_TIMESTAMP + offset
    return comment("c", body, created_utc=time, retrieved_on=time) | fields


BASELINE_DAY = [at(0, "bad")] * 20 + [at(0)] * 80


def test_lines_are_sanitized_or_set_aside(spark, tmp_path, output):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    for name in ("1.json", "2.json"):
        # The second line is cut off on purpose.
        (inbox / name).write_text('{"id":1e3,"body":"Hi you"}\n{"id":\n')
        appends.start_sanitizing(
            read_text_stream(spark, str(inbox)), output
        ).awaitTermination()
    screened = appends.read_sanitized(spark, output)
    assert_rows(accepted(screened), [("1e3", "hi you", "hi you", "hi_you", "")] * 2)
    assert_rows(rejected(screened).select("line"), [('{"id":',)] * 2)


def test_classified_repeats_stay_repeats(spark, run, output):
    run(appends.start_classifying, comment("a", "good"))
    run(
        appends.start_classifying,
        comment("a", "good"),
        comment("b", link_id="t3_twice"),
    )
    run(appends.start_classifying)
    table = appends.read_classified(spark, output)
    assert_rows(table.select("comment_id", "pos"), [("a", 1), ("b", 0)] * 2)


def test_a_replayed_batch_is_not_counted_twice_and_late_rows_correct_their_day(
    spark, run, output
):
    def merge_then_stop(*arguments):
        merge_once(*arguments)
        raise OSError("staged stop")

    run(reports.start_daily_sentiment, at(0, "good"), at(DAY), at(0, created_utc=None))
    with patch.object(reports, "merge_once", merge_then_stop):
        with pytest.raises(Exception, match="staged stop"):
            run(reports.start_daily_sentiment, at(5, "bad"))
    run(reports.start_daily_sentiment, at(0, "good", created_utc=None))
    assert_rows(
        daily_table(spark, output).read().select("day", "n", "pos", "neg"),
        [(JANUARY_1, 2, 0.5, 0.5), (JANUARY_2, 1, 0.0, 0.0), (None, 2, 0.5, 0.0)],
    )


def test_each_row_lies_in_seven_windows(spark, run, output):
    ohio = {"author_flair_text": "Ohio"}
    run(
        reports.start_state_weeks,
        at(7 * DAY - 1, **ohio),
        at(0, author_flair_text="ohio"),
    )
    run(reports.start_state_weeks, at(0, **ohio), at(0, created_utc=None, **ohio))
    assert_rows(
        reports.state_week_table(spark, output)
        .read()
        .select("state", "window_start", "n"),
        [
            ("Ohio", JANUARY_1 + datetime.timedelta(d), 2 if d == 0 else 1)
            for d in range(-6, 7)
        ],
    )


@pytest.mark.parametrize(
    ("job", "read"),
    [
        (appends.start_classifying, appends.read_classified),
        (reports.start_daily_sentiment, lambda *place: daily_table(*place).read()),
        (
            reports.start_state_weeks,
            lambda *place: reports.state_week_table(*place).read(),
        ),
        (reports.start_alerts, lambda *place: reports.alert_table(*place).read()),
        (stories.start_bursts, lambda *place: stories.burst_table(*place).read()),
        (
            stories.start_story_sentiment,
            lambda *at: stories.story_sentiment_table(*at).read(),
        ),
    ],
)
def test_a_model_too_large_to_broadcast_gives_the_same_table(
    spark, tmp_path, job, read
):
    inbox = ParquetStreamSource(spark, tmp_path / "inbox", schemas.COMMENTS)
    inbox.receive(*BASELINE_DAY, *[at(DAY, "bad", author_flair_text="Ohio")] * 16)
    tables = []
    for model in (make_toy_model(spark), make_toy_model(spark, broadcast_limit=1)):
        folder = str(tmp_path / uuid4().hex)
        job(
            inbox.stream, make_stories_df(spark, story("s1")), model, folder
        ).awaitTermination()
        tables.append(collect_sorted_rows(read(spark, folder)))
    assert tables[0] == tables[1] != []


def test_an_alert_follows_its_whole_hour_and_outlasts_later_ones(spark, run, output):
    alerts = reports.alert_table(spark, output)
    fetched_late = [
        row | {"retrieved_on": BASE_TIMESTAMP + DAY} for row in BASELINE_DAY
    ]
    never_fetched = [at(DAY, "bad", retrieved_on=None)] * 50
    run(reports.start_alerts, *fetched_late, *never_fetched, *[at(DAY, "bad")] * 9)
    assert_rows(alerts.read(), [])

    with stop_before_publishing("alerts/manifests"):
        run(reports.start_alerts, *[at(DAY + 3 * HOUR, "bad")] * 7)
    run(reports.start_alerts, *[at(DAY + 4 * HOUR)] * 64)
    assert_rows(alerts.read(), [(JANUARY_2, "neg", 3, 16, 1.0, 0.2, 8.0)])
    run(reports.start_alerts, *[at(DAY + 3 * HOUR)] * 40)
    assert_rows(alerts.read(), [])


def test_a_tiny_drift_on_a_very_large_day_raises_nothing(spark):
    hours = [
        (JANUARY_1, 0, 10**6, 200_000, 200_000),
        (JANUARY_2, 0, 10**6, 205_000, 250_000),
    ]
    alerts = first_alerts(
        spark.createDataFrame(hours, f"day date, hour int, {schemas.COUNTS}")
    )
    assert_rows(alerts.select("polarity"), [("neg",)])


@pytest.mark.parametrize(
    "story_id",
    [lambda n: f"p00{n:05x}", lambda n: f"{n * 2654435761 % 2**32:x}"],
    ids=["sequential", "scattered"],
)
def test_a_small_batch_on_a_long_history_touches_only_its_own_rows(
    spark, tmp_path, story_id
):
    ids = [story_id(n) for n in range(100_000)]
    comments = ParquetStreamSource(spark, tmp_path / "comments", schemas.COMMENTS)
    submissions = ParquetStreamSource(
        spark, tmp_path / "submissions", schemas.SUBMISSIONS
    )
    submissions.receive(*map(story, ids))
    static = spark.read.parquet(str(submissions.folder))
    model = make_toy_model(spark)
    jobs = {
        stories.start_bursts: static,
        stories.start_story_sentiment: static,
        stories.start_first_day_reactions: submissions.stream,
    }

    def rows_written(offset, ids):
        comments.receive(
            *(at(offset, id=f"{offset}{id}", link_id=f"t3_{id}") for id in ids)
        )
        for job, posted in jobs.items():
            folder = str(tmp_path / "out" / job.__name__)
            job(comments.stream, posted, model, folder).awaitTermination()
        files = (tmp_path / "out").rglob("*.parquet")
        return sum(pq.read_metadata(file).num_rows for file in files)

    def recorded(*arguments):
        lookups.append(stored_rows(*arguments))
        return lookups[-1]

    history = rows_written(0, ids)
    lookups = []
    stored_rows = DeltaTable.stored_rows
    # Ten rows for each of the three results, and for the two histories of comments.
    with patch.object(DeltaTable, "stored_rows", recorded):
        assert rows_written(5, ids[::10_000]) - history == 50
    assert len(lookups) >= 5 and max(map(rows_read, lookups)) < 0.03 * len(ids)


@pytest.mark.parametrize(
    ("job", "counted", "expected"),
    [
        (
            appends.start_classifying,
            "count(title) FROM parquet.`{}/scored/data/*/part=*`",
            11,
        ),
        (reports.start_daily_sentiment, "sum(n) FROM parquet.`{}/data/*/part=*`", 11),
        (reports.start_state_weeks, "sum(n) FROM parquet.`{}/data/*/part=*`", 7 * 11),
        (reports.start_alerts, "sum(n) FROM parquet.`{}/hours/data/*/part=*`", 11),
    ],
)
def test_a_batch_reads_only_its_own_stories(
    spark, tmp_path, output, job, counted, expected
):
    # Story 0 was fetched twice, and story 100000 is missing.
    posted = spark.range(100_001).selectExpr(
        "string(id % 100000) id", "'t' title", "1L score"
    )
    posted.write.parquet(str(tmp_path / "posted"))
    comments = ParquetStreamSource(spark, tmp_path / "comments", schemas.COMMENTS)
    links = (f"t3_{n}" for n in range(0, 100_001, 10_000))
    comments.receive(*(at(0, link_id=link, author_flair_text="Ohio") for link in links))

    def recorded(*arguments):
        lookups.append(stored_rows(*arguments))
        return lookups[-1]

    lookups, stored_rows = [], DeltaTable.stored_rows
    with patch.object(DeltaTable, "stored_rows", recorded):
        static = spark.read.parquet(str(tmp_path / "posted"))
        job(comments.stream, static, make_toy_model(spark), output).awaitTermination()
    (lookup,) = lookups
    assert rows_read(lookup) < 3_000
    assert_rows(spark.sql(f"SELECT {counted.format(output)}"), [(expected,)])


def test_a_late_comment_joins_two_bursts(spark, run, output):
    def bursts():
        table = stories.burst_table(spark, output).read()
        return table.selectExpr(
            f"first_utc - {BASE_TIMESTAMP}", f"last_utc - {BASE_TIMESTAMP}", "n"
        )

    run(
        stories.start_bursts,
        at(0),
        at(1_800),
        at(3_601),
        at(9_000),
        at(0, created_utc=None),
    )
    assert_rows(bursts(), [(0, 1_800, 2), (3_601, 3_601, 1), (9_000, 9_000, 1)])
    run(stories.start_bursts, at(10), at(3_600))
    assert_rows(bursts(), [(0, 3_601, 5), (9_000, 9_000, 1)])


@pytest.mark.parametrize("stop_at", ["stories/manifests", "ledger/manifests"])
def test_only_the_newest_version_of_a_comment_counts(spark, run, output, stop_at):
    job = stories.start_story_sentiment
    table = stories.story_sentiment_table(spark, output)
    run(
        job, comment("a", "good"), comment("b", "good"), comment("c", link_id="t3_gone")
    )
    assert_rows(table.read(), [("s1", 2, 2, 0)])

    moved = comment("a", "bad", link_id="t3_twice", retrieved_on=BASE_TIMESTAMP + 1)
    with stop_before_publishing(stop_at):
        run(job, moved, comment("b", "bad", retrieved_on=BASE_TIMESTAMP - 1))
    run(job)
    assert_rows(table.read(), [("s1", 1, 1, 0), ("twice", 1, 0, 1)])
    run(job, moved, comment("b", "&gt; wins the tie by its score", score=2))
    assert_rows(table.read(), [("twice", 1, 0, 1)])


def test_bodies_break_ties_between_versions_of_different_batches(spark, run, output):
    job = stories.start_story_sentiment
    table = stories.story_sentiment_table(spark, output)
    run(job, comment("a", "good"), comment("b", "bad"))
    run(job, comment("a", "bad"), comment("b", "good"))
    assert_rows(table.read(), [("s1", 2, 2, 0)])
    run(job, comment("a", "plain", score=2), comment("b", "good"))
    assert_rows(table.read(), [("s1", 2, 1, 0)])


@pytest.mark.parametrize(
    ("stop_at", "limit"), [("reactions/manifests", 100), ("stories/manifests", 1)]
)
def test_comments_and_stories_match_in_either_order(
    spark, tmp_path, output, stop_at, limit
):
    model = make_toy_model(spark, broadcast_limit=limit)
    comments = ParquetStreamSource(spark, tmp_path / "comments", schemas.COMMENTS)
    submissions = ParquetStreamSource(
        spark, tmp_path / "submissions", schemas.SUBMISSIONS
    )

    def catch_up():
        streams = comments.stream, submissions.stream
        stories.start_first_day_reactions(*streams, model, output).awaitTermination()
        return (
            stories.reaction_table(spark, output)
            .read()
            .select("n", "n_pos", "first_delay")
        )

    comments.receive(at(HOUR - 1), at(HOUR + DAY - 1, "good"), at(HOUR + DAY))
    assert_rows(catch_up(), [])
    posted = story("s1", created_utc=BASE_TIMESTAMP + HOUR)
    submissions.receive(posted, story("s1", created_utc=None))
    comments.receive(at(HOUR + 9))
    with stop_before_publishing(stop_at):
        catch_up()
    assert_rows(catch_up(), [(2, 1, 9)])
    submissions.receive(posted)
    comments.receive(at(HOUR))
    assert_rows(catch_up(), [(6, 2, 0)])


def test_the_published_model_covers_all_labels_so_far(spark, tmp_path, output):
    rows, pairs = make_separable_dataset(36)
    comments = make_comments_df(spark, *rows)
    labels = ParquetStreamSource(spark, tmp_path / "in", schemas.LABELS)

    def refresh(*new_pairs):
        labels.receive(
            *({"input_id": id, "stance": stance} for id, stance in new_pairs)
        )
        models.start_model_refresh(labels.stream, comments, output).awaitTermination()

    with pytest.raises(FileNotFoundError):
        models.load_latest_model(spark, output)
    refresh(*pairs[:18])
    with stop_before_publishing("models/"):
        refresh(*pairs[18:])
    assert_rows(
        models.load_latest_model(spark, output).weights.select("term"),
        [("a",), ("day",)],
    )

    refresh()
    at_once = train_model(prepare_examples(comments, make_labels_df(spark, *pairs)))
    published = describe_weights(models.load_latest_model(spark, output))
    assert_rows(published, collect_sorted_rows(describe_weights(at_once)))
    assert published.filter("term = 'good'").count() == 2
