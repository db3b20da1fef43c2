"""Strict parsing of JSON Lines against an explicit schema of strings and 64-bit integers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from threadtone.sources.screening import validate_lines, drop_blank_lines

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Matches a numeric field value that the parser would reformat, such as 1.50, 1e3 or -0.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*[,}])"
)
# Matches from the end of the previous match through the next such value, skipping string literals.
_NEXT_LOSSY_NUMBER_PATTERN = rf'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+{_LOSSY_NUMBER_PATTERN}))*+:\s*+)({_LOSSY_NUMBER_PATTERN})'


def parse_json_lines(
    lines: DataFrame, schema: str, *, require_id: bool = True
) -> DataFrame:
    """Parse and validate raw lines, accepting those that are exactly one well-formed JSON object.

    ``schema`` must have an ``id``; unless ``require_id`` is false, a record without one is
    rejected. Missing fields are null. String fields keep numbers and booleans as their JSON text.
    Integer fields also accept a string of digits, and any other value becomes null.
    """
    fields = StructType.fromDDL(schema)
    # Using explode stops Spark from re-parsing the line for every downstream filter.
    record = F.explode(F.array(_parse_object(F.col("line"), fields.names)))
    parsed_df = drop_blank_lines(lines).withColumn("record", record)

    columns = {}
    for field in fields:
        value = F.col("record")[field.name]
        columns[field.name] = (
            _parse_integer(value) if isinstance(field.dataType, LongType) else value
        )
    return validate_lines(
        parsed_df, F.col("record.id" if require_id else "record").isNotNull(), columns
    )


def _parse_object(line: Column, field_names: list[str]) -> Column:
    """Parse the given top-level fields as strings; null if the line is not exactly one object.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    parsed in an array between two sentinel objects, which must both hold the line's checksum.
    """
    checksum = F.xxhash64(line).cast("string")
    sentinel = F.concat(F.lit('{"id":"'), checksum, F.lit('"}'))
    items = F.concat_ws(",", sentinel, _quote_lossy_numbers(line), sentinel)
    wrapped = F.concat(F.lit('{"items":['), items, F.lit("]}"))
    item_schema = ", ".join(f"{name}: string" for name in field_names)
    parsed = F.from_json(
        wrapped,
        f"items array<struct<{item_schema}>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_record(document: Column) -> Column:
        before, record, after = (F.get(document["items"], index) for index in range(3))
        sentinels_match = (before["id"] == checksum) & (after["id"] == checksum)
        return F.when(document["corrupt"].isNull() & sentinels_match, record)

    return F.transform(F.array(parsed), extract_record)[0]


def _quote_lossy_numbers(line: Column) -> Column:
    """Quote numbers that the parser would reformat, to preserve their source text."""
    quoted = F.regexp_replace(line, _NEXT_LOSSY_NUMBER_PATTERN, '$1"$2"')
    return F.when(line.rlike(rf":\s*+{_LOSSY_NUMBER_PATTERN}"), quoted).otherwise(line)


def _parse_integer(text: Column) -> Column:
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
