"""Input validation that splits raw lines into accepted records and rejected lines.

A validated table has the record's columns, then ``file_name`` and ``line``, which are populated
for rejected lines only, and ``status``. It is partitioned by status, so the staged table and its
quarantine are written in a single pass over the compressed input.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from threadtone.sources.files import Location

ACCEPTED = "accepted"
REJECTED = "rejected"
VALIDATION_COLUMNS = ("file_name", "line", "status")


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the plain or compressed text files under ``path`` as ``file_name`` and ``line``."""
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.selectExpr("_metadata.file_path AS file_name", "value AS line")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty and whitespace-only lines."""
    return lines.filter(F.col("line").rlike(r"(?U)\S"))


def validate_lines(
    lines: DataFrame, is_valid: Column, fields: dict[str, Column]
) -> DataFrame:
    """Accept lines matching ``is_valid`` as records with the given fields, and reject the rest."""
    status_df = lines.withColumn(
        "status", F.when(is_valid, ACCEPTED).otherwise(REJECTED)
    )
    is_accepted = F.col("status") == ACCEPTED
    return status_df.select(
        *(F.when(is_accepted, value).alias(name) for name, value in fields.items()),
        *(
            F.when(~is_accepted, F.col(name)).alias(name)
            for name in ("file_name", "line")
        ),
        "status",
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the accepted records, without the validation columns."""
    return validated_df.filter(F.col("status") == ACCEPTED).drop(*VALIDATION_COLUMNS)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the quarantined rows: each rejected ``line`` with its ``file_name``."""
    return validated_df.filter(F.col("status") == REJECTED).select("file_name", "line")


def write_validated(
    validated_df: DataFrame, folder: str, file_format: str = "parquet"
) -> None:
    """Store a screened table in a new folder, under ``status=accepted`` and ``status=rejected``."""
    with Location(validated_df.sparkSession, folder).staged() as staging:
        validated_df.write.partitionBy("status").save(staging.path, file_format)


def read_validated(
    spark: SparkSession, folder: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a validated table whose records have the given schema."""
    validation_schema = ", ".join(f"{name} string" for name in VALIDATION_COLUMNS)
    return spark.read.load(folder, file_format, f"{schema}, {validation_schema}")
