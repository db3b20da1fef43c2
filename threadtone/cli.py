"""Command-line interface with one subcommand per batch job.

Each command is a function whose parameters after ``spark`` become CLI options. A parameter listed
in ``OPTION_GROUPS`` expands to the options of the function that builds its value.
"""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.forum import MARKERS
from threadtone.functions.polarity import POLARITIES
from threadtone.functions.text import TextOptions
from threadtone.jobs import ingest, reporting
from threadtone.jobs.backfill import backfill_scores, scored_table
from threadtone.jobs.charts import write_chart_tables
from threadtone.jobs.daily_report import daily_table, refresh_daily_report
from threadtone.jobs.records import comment_table, submission_table
from threadtone.jobs.reporting import Scope
from threadtone.jobs.training import TUNING, train_and_test
from threadtone.learning.fitting import QUICK, TrainingSettings
from threadtone.runtime import releasing_tables, session_builder, repartition_small_scan
from threadtone.sources import schemas
from threadtone.sources.model_store import load_model
from threadtone.sources.report_csv import write_report
from threadtone.streaming.appends import start_classifying
from threadtone.streaming.batches import read_parquet_stream
from threadtone.streaming.reports import (
    start_alerts,
    start_daily_sentiment,
    start_state_weeks,
)
from threadtone.streaming.stories import start_bursts, start_story_sentiment

STREAMING_JOBS = {
    "classify": start_classifying,
    "daily": start_daily_sentiment,
    "state-weeks": start_state_weeks,
    "alerts": start_alerts,
    "bursts": start_bursts,
    "stories": start_story_sentiment,
}


def training_options(
    penalties: Sequence[float] = (),
    min_support: int | None = None,
    raw_whitespace: bool = False,
) -> dict:
    """Return overrides for the job's default training settings."""
    options = {"penalties": tuple(penalties), "min_support": min_support}
    overrides = {name: value for name, value in options.items() if value}
    return overrides | {"text": TextOptions(raw_whitespace=raw_whitespace)}


def threshold_options(
    pos_threshold: float | None = None, neg_threshold: float | None = None
) -> dict:
    """Return the explicitly set classification thresholds, keyed by polarity."""
    thresholds = {"pos": pos_threshold, "neg": neg_threshold}
    return {
        polarity: value for polarity, value in thresholds.items() if value is not None
    }


def scope_options(markers: Sequence[str] = MARKERS, sample: float = 1.0) -> Scope:
    return Scope(tuple(markers), sample)


OPTION_GROUPS = {
    "training": training_options,
    "thresholds": threshold_options,
    "scope": scope_options,
}


def run_dumps(
    spark: SparkSession,
    comments: str,
    submissions: str,
    labels: str,
    output: str,
    training: dict,
    thresholds: dict,
    scope: Scope,
    stance_header: str = "stance",
) -> None:
    """Run the full pipeline from JSON Lines dumps and CSV label files."""
    paths = comments, submissions, labels, output
    settings = _build_settings(QUICK, training, thresholds)
    reporting.run_from_dumps(spark, *paths, stance_header, settings, scope).report(
        "overall"
    ).show()


def run_tables(
    spark: SparkSession,
    comments: str,
    submissions: str,
    labels: str,
    output: str,
    training: dict,
    thresholds: dict,
    scope: Scope,
) -> None:
    """Run the full pipeline from Parquet tables, or resume an interrupted run."""
    tables = (
        _read_comments(spark, comments),
        _read_submissions(spark, submissions),
        _read_labels(spark, labels),
    )
    settings = _build_settings(QUICK, training, thresholds)
    reporting.run_from_tables(*tables, output, settings, scope).report("overall").show()


def run_tuned(
    spark: SparkSession,
    comments: str,
    submissions: str,
    labels: str,
    output: str,
    training: dict,
    thresholds: dict,
    scope: Scope,
) -> None:
    """Run the full pipeline on all labels, tuning penalties and any unspecified thresholds."""
    tables = (
        _read_comments(spark, comments),
        _read_submissions(spark, submissions),
        _read_labels(spark, labels),
    )
    settings = _build_settings(TUNING, training, thresholds)
    to_tune = [polarity for polarity in POLARITIES if polarity not in thresholds]
    _, reports = reporting.run_tuned(
        *tables, output, settings, scope, tune_thresholds=to_tune
    )
    reports.report("overall").show()


def sanitize(spark: SparkSession, dump: str, output: str) -> None:
    """Write the four text views of every comment in a dump as JSON Lines."""
    ingest.sanitize_dump(spark, dump, output)


def stage_comments(spark: SparkSession, dump: str, output: str) -> None:
    """Stage a comment dump as Parquet, quarantining malformed lines."""
    ingest.ingest_comments(spark, dump, output)


def stage_submissions(spark: SparkSession, dump: str, output: str) -> None:
    """Stage a story dump as Parquet, quarantining malformed lines."""
    ingest.ingest_submissions(spark, dump, output)


def stage_labels(
    spark: SparkSession, files: str, output: str, stance_header: str = "stance"
) -> None:
    """Stage CSV label files as Parquet, quarantining malformed lines."""
    ingest.ingest_labels(spark, files, output, stance_header)


def train(
    spark: SparkSession,
    comments: str,
    labels: str,
    model: str,
    training: dict,
    thresholds: dict,
) -> None:
    """Train, evaluate and save both classifiers."""
    settings = _build_settings(QUICK, training, thresholds)
    train_and_test(
        _read_comments(spark, comments), _read_labels(spark, labels), model, settings
    ).show()


def report(
    spark: SparkSession,
    comments: str,
    submissions: str,
    model: str,
    output: str,
    thresholds: dict,
    scope: Scope,
) -> None:
    """Write the nine reports using a saved model, optionally overriding its thresholds."""
    tables = _read_comments(spark, comments), _read_submissions(spark, submissions)
    saved_model = load_model(spark, model)
    scoring_model = replace(
        saved_model, thresholds={**saved_model.thresholds, **thresholds}
    )
    reporting.write_reports(*tables, scoring_model, output, scope=scope).report(
        "overall"
    ).show()


def months(spark: SparkSession, daily: str, output: str) -> None:
    """Roll up a saved daily report into the monthly report, named "month"."""
    write_report(reporting.monthly_report_from_files(spark, daily), output, "month")


def charts(spark: SparkSession, reports: str, outlines: str, output: str) -> None:
    """Reshape saved reports into one table per chart."""
    vertices = spark.read.schema(schemas.OUTLINES).parquet(outlines)
    write_chart_tables(spark, reports, vertices, output)


def backfill(
    spark: SparkSession, comments: str, submissions: str, model: str, output: str
) -> None:
    """Score all comments into a table partitioned by month, or resume an interrupted backfill."""
    tables = _read_comments(spark, comments), _read_submissions(spark, submissions)
    backfill_scores(*tables, load_model(spark, model), scored_table(spark, output))


def update(
    spark: SparkSession, comments: str, submissions: str, model: str, output: str
) -> None:
    """Upsert a staged batch into the comment and story tables, then refresh the daily report."""
    stored_comments = comment_table(spark, f"{output}/comments")
    stored_stories = submission_table(spark, f"{output}/stories")
    stored_comments.upsert(_read_comments(spark, comments))
    stored_stories.upsert(_read_submissions(spark, submissions))
    daily = daily_table(spark, f"{output}/daily")
    refresh_daily_report(
        daily, stored_comments, stored_stories, load_model(spark, model)
    )


def stream(
    spark: SparkSession,
    job: str,
    inbox: str,
    submissions: str,
    model: str,
    output: str,
    interval: str | None = None,
) -> None:
    """Update a table from streamed Parquet comments; with no interval, process only the backlog."""
    comment_stream = read_parquet_stream(spark, inbox, schemas.COMMENTS)
    static_inputs = _read_submissions(spark, submissions), load_model(spark, model)
    STREAMING_JOBS[job](
        comment_stream, *static_inputs, output, interval
    ).awaitTermination()


COMMANDS = (
    run_dumps,
    run_tables,
    run_tuned,
    sanitize,
    stage_comments,
    stage_submissions,
    stage_labels,
    train,
    report,
    months,
    charts,
    backfill,
    update,
    stream,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        "threadtone", description="Sentiment of forum comments."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)
    options = vars(parser.parse_args(argv))
    spark = session_builder().getOrCreate()
    with releasing_tables(spark):
        _call_with_options(options["command"], options | {"spark": spark})


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in inspect.signature(function).parameters.items():
        flag = f"--{name.replace('_', '-')}"
        annotation = parameter.annotation
        if name in OPTION_GROUPS:
            _add_options(parser, OPTION_GROUPS[name])
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif annotation is not SparkSession:
            parser.add_argument(
                flag,
                type=(get_args(annotation) or [annotation])[0],
                nargs="*" if get_origin(annotation) is Sequence else None,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                choices=STREAMING_JOBS if name == "job" else None,
            )


def _call_with_options(function: Callable, options: Mapping[str, object]) -> object:
    names = inspect.signature(function).parameters
    groups = {
        name: _call_with_options(OPTION_GROUPS[name], options)
        for name in names
        if name in OPTION_GROUPS
    }
    return function(
        **{name: options[name] for name in names if name not in groups}, **groups
    )


def _build_settings(
    defaults: TrainingSettings, training: dict, thresholds: dict
) -> TrainingSettings:
    return replace(
        defaults, **training, thresholds={**defaults.thresholds, **thresholds}
    )


def _read_comments(spark: SparkSession, path: str) -> DataFrame:
    return repartition_small_scan(spark.read.schema(schemas.COMMENTS).parquet(path))


def _read_submissions(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.SUBMISSIONS).parquet(path)


def _read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LABELS).parquet(path)
