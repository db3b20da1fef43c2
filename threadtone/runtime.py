"""Session configuration, materialization of intermediate results and concurrent Spark jobs."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar, copy_context
from threading import Lock
from typing import TypeVar
from uuid import uuid4
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Paths of the tables written so far in the innermost ``releasing_tables`` block.
_SCOPED_TABLES: ContextVar[list[str]] = ContextVar("own_tables")

# Stack of config values overridden by active ``session_setting`` blocks, per session and key.
_SAVED_CONFIGS: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = (
    WeakKeyDictionary()
)
_SAVED_CONFIGS_LOCK = Lock()


def session_builder(app_name: str = "threadtone") -> SparkSession.Builder:
    """Return a session builder with the configuration the jobs are designed for.

    The master, memory and ``spark.checkpoint.dir`` are left to the cluster's configuration.
    """
    return SparkSession.builder.appName(app_name).config(
        map={
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            # Training and micro-batches rerun the same plans. A larger codegen cache and a class
            # loader shared by all sessions let each plan be compiled and warmed up only once.
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            # Capturing the call site of each column expression costs several JVM calls.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which is accessible to all executors.

    The path comes from ``spark.checkpoint.dir``. Only a local session may leave that unset, in
    which case a temporary folder is used.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="threadtone-"))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as a reliable checkpoint that survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame, **options: str) -> DataFrame:
    """Materialize ``frame`` as Parquet in the shared folder, using the given writer ``options``.

    Unlike a checkpoint, the result has size statistics and supports column pruning, which helps
    downstream joins. It is retained until an enclosing ``releasing_tables`` block exits.
    """
    spark = frame.sparkSession
    path = work_folder(spark, "table")
    _SCOPED_TABLES.get([]).append(path)
    frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def releasing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables written by ``materialize_table`` in this block on exit, even on failure.

    Nothing else is deleted. Any result needed afterwards must be written out inside the block.
    """
    token = _SCOPED_TABLES.set([])
    try:
        yield
    finally:
        try:
            release_tables(spark)
        finally:
            _SCOPED_TABLES.reset(token)


def release_tables(spark: SparkSession, keep_last: int = 0) -> None:
    """Delete all but the last ``keep_last`` tables of the innermost ``releasing_tables`` block."""
    paths = _SCOPED_TABLES.get()
    while len(paths) > keep_last:
        table_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(paths.pop(0))
        table_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            table_path, True
        )


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Clean up each query's shuffle files as soon as it finishes, within this block.

    By default they remain until the next garbage collection, so they accumulate in long jobs.
    """
    return session_setting(spark, _SHUFFLE_CLEANUP_KEY, "true")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python workers to 1 MB, within this block.

    A batch may exceed the limit by one row. The default is 64 MB, and processing a batch takes
    several times its size in memory on every core.
    """
    return session_setting(spark, _ARROW_MAX_BATCH_BYTES_KEY, "1m")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config. If threads overlap, the last to exit restores it."""
    with _SAVED_CONFIGS_LOCK:
        previous_values = _SAVED_CONFIGS.setdefault(spark, {}).setdefault(key, [])
        previous_values.append(spark.conf.get(key))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _SAVED_CONFIGS_LOCK:
            spark.conf.set(key, previous_values.pop())


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as training metrics."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores, unless it already has enough partitions.

    Text processing costs far more per byte than Spark assumes when it sizes input splits.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
