"""Tests for restarting jobs with a different model or input files than the previous run."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_rows
from tests.forum import (
    DAY,
    BASE_TIMESTAMP,
    comment,
    make_comments_df,
    make_stories_df,
    story,
    make_toy_model,
    write_parquet,
)
from tests.test_streaming import ParquetStreamSource
from threadtone.cli import STREAMING_JOBS
from threadtone.jobs.backfill import backfill_scores, scored_table
from threadtone.jobs.daily_report import daily_table, refresh_daily_report
from threadtone.jobs.records import comment_table, submission_table
from threadtone.learning.fitting import CONVERGED
from threadtone.sources import schemas
from threadtone.streaming import models, reports
from threadtone.streaming.story_lookup import make_story_lookup

STRICT_THRESHOLDS = {"pos": 0.9, "neg": 0.9}


def round_trip_parquet(spark, path, rows, schema):
    write_parquet(path, rows, schema)
    return spark.read.schema(schema).parquet(str(path))


def negate_pos_weights(model):
    return replace(
        model, weights=model.weights.withColumn("pos_weight", -F.col("pos_weight"))
    )


def test_backfill_resumes_only_with_same_model_and_input_files(spark, tmp_path):
    rows = [
        comment("a", "good"),
        comment("b", "good", created_utc=BASE_TIMESTAMP + 31 * DAY),
    ]
    comments = round_trip_parquet(
        spark, tmp_path / "comments.parquet", rows, schemas.COMMENTS
    )
    subset = round_trip_parquet(
        spark, tmp_path / "fewer.parquet", rows[1:], schemas.COMMENTS
    )
    stories = make_stories_df(spark, story("s1"))
    model = make_toy_model(spark)
    table = scored_table(spark, str(tmp_path / "scored"))
    assert backfill_scores(comments, stories, model, table, max_months=1) == ["2018-02"]

    with pytest.raises(ValueError, match="thresholds was"):
        backfill_scores(
            comments, stories, replace(model, thresholds=STRICT_THRESHOLDS), table
        )
    with pytest.raises(ValueError, match="comments_files was"):
        backfill_scores(subset, stories, model, table)
    assert backfill_scores(comments, stories, make_toy_model(spark), table) == []
    assert_rows(table.read().select("comment_id", "pos"), [("a", 1), ("b", 1)])


def test_retracting_edited_comment_requires_same_model(spark, tmp_path):
    comments = comment_table(spark, str(tmp_path / "comments"))
    stories = submission_table(spark, str(tmp_path / "stories"))
    tables = daily_table(spark, str(tmp_path / "daily")), comments, stories
    stories.upsert(make_stories_df(spark, story("s1")))
    comments.upsert(make_comments_df(spark, comment("a", "good")))
    refresh_daily_report(*tables, make_toy_model(spark))

    comments.upsert(
        make_comments_df(spark, comment("a", "bad", retrieved_on=BASE_TIMESTAMP + 1))
    )
    with pytest.raises(ValueError, match="weights_checksum was"):
        refresh_daily_report(*tables, negate_pos_weights(make_toy_model(spark)))
    report = refresh_daily_report(*tables, make_toy_model(spark))
    assert_rows(report.read().select("n", "n_pos", "n_neg"), [(1, 0, 1)])


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_stream_resumes_only_with_same_job_and_model(spark, tmp_path, name):
    def run(job, model):
        job(
            source.stream, make_stories_df(spark), model, str(tmp_path / "out")
        ).awaitTermination()

    source = ParquetStreamSource(spark, tmp_path / "inbox", schemas.COMMENTS)
    job = STREAMING_JOBS[name]
    other_job = (
        reports.start_state_weeks
        if job is reports.start_alerts
        else reports.start_alerts
    )
    run(job, model := make_toy_model(spark))
    with pytest.raises(ValueError, match="weights_checksum was"):
        run(job, negate_pos_weights(model))
    with pytest.raises(ValueError, match="job was"):
        run(other_job, model)
    run(job, make_toy_model(spark))


def test_restart_picks_up_stories_overwritten_in_place(spark, tmp_path):
    batch = spark.sql("SELECT 's1' AS link_id")
    for title in ("first", "corrected"):
        rows = [story("s1") | {"title": title}]
        stories = round_trip_parquet(
            spark, tmp_path / "stories.parquet", rows, schemas.SUBMISSIONS
        )
        assert_rows(
            make_story_lookup(stories, str(tmp_path / "out"))(batch).select("title"),
            [(title,)],
        )


def test_restarted_model_refresh_trains_on_new_comments(spark, tmp_path):
    source = ParquetStreamSource(spark, tmp_path / "inbox", schemas.LABELS)
    output = str(tmp_path / "out")
    settings = replace(CONVERGED, min_support=1)
    rows = []
    for word in ("early", "late"):
        rows.append(comment(word, word))
        comments = round_trip_parquet(
            spark, tmp_path / f"{word}.parquet", rows, schemas.COMMENTS
        )
        source.receive({"input_id": word, "stance": "0"})
        query = models.start_model_refresh(
            source.stream, comments, output, settings=settings
        )
        query.awaitTermination()
    assert_rows(
        models.load_latest_model(spark, output).weights.select("term"),
        [("early",), ("late",)],
    )

    changed_settings = replace(
        settings, text=replace(settings.text, raw_whitespace=True)
    )
    with pytest.raises(ValueError, match="raw_whitespace was"):
        models.start_model_refresh(
            source.stream, comments, output, settings=changed_settings
        )
