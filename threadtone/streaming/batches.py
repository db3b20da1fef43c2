"""Helpers for reading file streams, starting queries and applying micro-batches exactly once."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from threadtone.sources.files import Location
from threadtone.sources.run_record import claim_output
from threadtone.sources.screening import read_lines
from threadtone.sources.stored_table import PartitionedTable

# A backlog is processed in micro-batches of at most this many files.
MAX_FILES_PER_BATCH = 10_000


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read the Parquet files arriving under ``folder`` as a stream."""
    return (
        _create_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(folder, recursiveFileLookup=True)
    )


def read_text_stream(
    spark: SparkSession, folder: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read the text files arriving under ``folder`` as a stream of lines."""
    return read_lines(_create_stream_reader(spark, max_files), folder)


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def start_job(
    job_name: str,
    settings: Mapping[str, object],
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` with each micro-batch and its id.

    Restarting with a different ``job_name`` or ``settings``, such as another model's, is rejected
    because the new batches would be inconsistent with the existing output.
    """
    claim_output(
        Location(stream_df.sparkSession, folder), {"job": job_name, **settings}
    )
    return start(stream_df.writeStream.foreachBatch(process_batch), folder, interval)


def merge_once(
    table: PartitionedTable,
    batch_id: int,
    changes: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Idempotently merge a micro-batch into a table, skipping batches already committed.

    The batch id is committed atomically with the rows.
    """
    version = table.latest()
    if version.notes.get("batch", -1) < batch_id:
        version.merge(changes, combine, batch=batch_id)


def append_once(table: PartitionedTable, batch_id: int, batch_df: DataFrame) -> None:
    """Idempotently append a micro-batch to a table, with the same guarantee as ``merge_once``."""
    if table.latest().notes.get("batch", -1) < batch_id:
        table.add(batch_df, batch=batch_id)


def _create_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    return spark.readStream.option("maxFilesPerTrigger", max_files)
