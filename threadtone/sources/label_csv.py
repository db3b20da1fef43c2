"""Reader for manual labels in CSV files, each with its own header and one record per line.

Spark's CSV reader applies one column order to all files, so each line is joined to its own
file's header instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.operators.joins import skew_safe_join
from threadtone.runtime import materialize_table
from threadtone.sources.screening import read_lines, validate_lines, drop_blank_lines

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines under ``path``, adding a ``position`` that orders them within each file.

    The result is materialized so that positions are stable across later scans.
    """
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    return materialize_table(
        read_lines(spark.read, path)
        .withColumn("position", position)
        .withColumn("line", F.regexp_replace("line", r"\r\z", ""))
    )


def parse_label_lines(
    lines: DataFrame, id_header: str = "Input_id", stance_header: str = "stance"
) -> DataFrame:
    """Validate the lines from ``read_label_lines`` and parse them into ``input_id`` and ``stance``.

    A line is accepted if it is well-formed and has as many fields as its file's header, and that
    header contains both columns exactly once (case-insensitive). Fields are unquoted but not
    trimmed, and empty fields become null.
    """
    headers_df = lines.groupBy("file_name").agg(
        F.min("position").alias("header_at"),
        _fields(F.lower(F.min_by("line", "position"))).alias("names"),
    )
    layouts_df = headers_df.select(
        "file_name",
        "header_at",
        F.array_size("names").alias("width"),
        _find_unique_position(F.col("names"), id_header.lower()).alias("id_at"),
        _find_unique_position(F.col("names"), stance_header.lower()).alias("stance_at"),
    )
    records_df = skew_safe_join(
        drop_blank_lines(lines), layouts_df, "file_name"
    ).filter("position > header_at")
    return validate_lines(
        records_df.withColumn("fields", _fields(F.col("line"))),
        F.expr(
            "array_size(fields) = width AND id_at IS NOT NULL AND stance_at IS NOT NULL"
        ),
        {
            "input_id": F.expr("nullif(try_element_at(fields, id_at), '')"),
            "stance": F.expr("nullif(try_element_at(fields, stance_at), '')"),
        },
    )


def _fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it is malformed."""

    def unquote(field: Column) -> Column:
        return F.replace(
            F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )

    terminated_line = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated_line, F.lit(f"({_CSV_FIELD_PATTERN}),"))
    return F.when(
        terminated_line.rlike(rf"\A(?:(?:{_CSV_FIELD_PATTERN}),)++\z"),
        F.transform(fields, unquote),
    )


def _find_unique_position(names: Column, name: str) -> Column:
    """Return the 1-based index of ``name`` in ``names``, or null unless it occurs exactly once."""
    occurrences = F.array_size(F.filter(names, lambda x: x == name))
    return F.when(occurrences == 1, F.array_position(names, name).cast("int"))
