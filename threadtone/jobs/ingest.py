"""Ingest raw input files into typed tables.

Each job writes a new folder with valid records under ``status=accepted`` and malformed lines, with
their file names, under ``status=rejected``. It then reads back and returns the accepted records.
"""

from pyspark.sql import DataFrame, SparkSession

from threadtone.functions.text import VIEWS
from threadtone.operators.text import sanitize
from threadtone.sources import schemas
from threadtone.sources.json_lines import parse_json_lines
from threadtone.sources.label_csv import parse_label_lines, read_label_lines
from threadtone.sources.screening import (
    VALIDATION_COLUMNS,
    accepted,
    read_lines,
    read_validated,
    write_validated,
)


def ingest_comments(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Stage comments from the (optionally compressed) JSON Lines files at ``input_path``."""
    validated_df = parse_json_lines(
        read_lines(spark.read, input_path), schemas.COMMENTS
    )
    return _stage(validated_df, output_path, schemas.COMMENTS)


def ingest_submissions(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Stage stories from the (optionally compressed) JSON Lines files at ``input_path``."""
    validated_df = parse_json_lines(
        read_lines(spark.read, input_path), schemas.SUBMISSIONS
    )
    return _stage(validated_df, output_path, schemas.SUBMISSIONS)


def ingest_labels(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    stance_header: str = "stance",
) -> DataFrame:
    """Stage labels from the ``stance_header`` column of the CSV files at ``input_path``."""
    validated_df = parse_label_lines(
        read_label_lines(spark, input_path), stance_header=stance_header
    )
    return _stage(validated_df, output_path, schemas.LABELS)


def sanitize_dump(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write the ``id`` and four text views of every comment at ``input_path`` as JSON Lines."""
    return _stage(
        sanitize_lines(read_lines(spark.read, input_path)),
        output_path,
        schemas.TEXT_VIEWS,
        "json",
    )


def sanitize_lines(lines: DataFrame) -> DataFrame:
    """Parse raw JSON lines into text views. Any JSON object is accepted, even without an id."""
    validated_df = parse_json_lines(lines, "id string, body string", require_id=False)
    return sanitize(validated_df).select("id", *VIEWS, *VALIDATION_COLUMNS)


def _stage(
    validated_df: DataFrame, output_path: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    write_validated(validated_df, output_path, file_format)
    return accepted(
        read_validated(validated_df.sparkSession, output_path, schema, file_format)
    )
