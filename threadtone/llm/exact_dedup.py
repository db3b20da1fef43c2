"""Exact deduplication by most-significant-digit (MSD) radix partitioning of text bytes.

All rows start in one group, and each level splits every group by its members' next digit. A row is
resolved once it is the only row in its group or its text is exhausted, so rows that finish in the
same group are byte-for-byte equal. The result does not depend on hashing.

The first digit is a text's length plus its first few bytes. It resolves most rows, whose texts are
never shuffled. Digit width then grows 16x per level, so even very long texts need few levels.
Groups are only counted, using partial aggregation, and are never collected into a single task.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize, text_or_empty, unique_column_name
from threadtone.operators.joins import skew_safe_join, split_by_keys

FIRST_DIGIT_BYTES = 32
DIGIT_GROWTH = 16

_MAX_DIGIT_BYTES = 1 << 28


def single_spaced(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Callable[[Column], Column] = single_spaced,
    first_digit_bytes: int = FIRST_DIGIT_BYTES,
) -> DataFrame:
    """Add ``normal_text`` and the duplicate group columns ``keep_id``, ``group_size`` and ``kept``.

    ``keep_id`` is the group's smallest ``doc_id``, and ``kept`` flags exactly one row per group,
    even if that id is repeated. A row with a null id is kept only if all ids in its group are null.

    Returns one row per input row, so empty input gives empty output. Null text is treated as empty,
    and texts are compared in full regardless of length. Existing columns are preserved unless they
    share a name with one of the four added columns.
    """
    if first_digit_bytes < 1:
        raise ValueError(f"first_digit_bytes must be positive, got {first_digit_bytes}")
    docs = docs.drop("normal_text", "keep_id", "group_size", "kept")
    digit_col = unique_column_name(docs, "digit")
    row_id_col = unique_column_name(docs, "serial")
    text_bytes = F.col("normal_text").cast("binary")
    keyed = docs.withColumn("normal_text", normalize(text_or_empty())).withColumn(
        digit_col, _radix_key(F.length(text_bytes), text_bytes, first_digit_bytes)
    )
    duplicate_keys = materialize(
        keyed.groupBy(digit_col).count().filter(F.col("count") > 1)
    )
    candidates, unique_docs = (
        df.drop(digit_col) for df in split_by_keys(keyed, duplicate_keys, digit_col)
    )

    candidates = materialize(
        candidates.drop("normal_text").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    candidates = candidates.withColumn("normal_text", normalize(text_or_empty()))
    members = candidates.select(
        F.col(row_id_col).alias("serial"),
        "doc_id",
        F.length(text_bytes).alias("group"),
        text_bytes.alias("rest"),
    )
    assignments = _partition(members, first_digit_bytes).withColumnRenamed(
        "serial", row_id_col
    )
    singleton_cols = {
        "keep_id": F.col("doc_id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    return unique_docs.withColumns(singleton_cols).unionByName(
        candidates.join(assignments.hint("merge"), row_id_col).drop(row_id_col)
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Callable[[Column], Column] = single_spaced
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with their original columns unchanged."""
    packed = docs.select("doc_id", "text", F.struct(docs["*"]).alias("row"))
    return find_exact_duplicates(packed, normalize).filter("kept").select("row.*")


def deduplicate_against_corpus(
    batch: DataFrame,
    corpus: DataFrame,
    normalize: Callable[[Column], Column] = single_spaced,
) -> DataFrame:
    """Deduplicate ``batch`` like ``drop_exact_duplicates``, also dropping texts already in ``corpus``.

    Corpus rows take precedence over incoming rows regardless of id, so appending the result adds no
    duplicates and replaces nothing. Only the corpus's ``text`` is read. Either table may be empty.
    """

    def build_sort_key(is_new: bool, doc_id: Column) -> Column:
        fields = (
            F.lit(is_new).alias("is_new"),
            doc_id.isNull().alias("unnamed"),
            doc_id.alias("id"),
        )
        return F.struct(*fields).alias("doc_id")

    row = F.struct(batch["*"])
    null_id = F.lit(None).cast(batch.schema["doc_id"].dataType)
    incoming = batch.select(
        build_sort_key(True, F.col("doc_id")), "text", row.alias("row")
    )
    combined = incoming.unionByName(
        corpus.select(build_sort_key(False, null_id), "text"), allowMissingColumns=True
    )
    return (
        find_exact_duplicates(combined, normalize)
        .filter("kept AND doc_id.is_new")
        .select("row.*")
    )


def _partition(members: DataFrame, width: int) -> DataFrame:
    """Split groups until every ``rest`` is null, and return the dedup result for each ``serial``."""
    resolved = []
    while not resolved or not members.isEmpty():
        width = min(width * DIGIT_GROWTH, _MAX_DIGIT_BYTES)
        regrouped = materialize(_split(members, width))
        resolved.append(regrouped.filter(F.col("rest").isNull()))
        members = regrouped.filter(F.col("rest").isNotNull())
    is_kept = (F.col("serial") == F.col("group")).alias("kept")
    return reduce(DataFrame.union, resolved).select(
        "serial", "keep_id", "group_size", is_kept
    )


def _split(members: DataFrame, width: int) -> DataFrame:
    """Run one radix pass. Each new ``group`` is identified by the ``serial`` of its canonical row."""
    keyed = members.select(
        "serial",
        "doc_id",
        _radix_key(F.col("group"), F.col("rest"), width).alias("branch"),
        F.substr("rest", F.lit(width + 1)).alias("rest"),
    )
    canonical = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "serial"))
    branches = keyed.groupBy("branch").agg(
        F.count("*").alias("group_size"), canonical.alias("first")
    )
    is_unresolved = (F.col("group_size") > 1) & (F.length("rest") > 0)
    return skew_safe_join(keyed, branches.hint("merge"), "branch").select(
        "serial",
        "doc_id",
        F.col("first.serial").alias("group"),
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        F.when(is_unresolved, F.col("rest")).alias("rest"),
    )


def _radix_key(group: Column, text_bytes: Column, width: int) -> Column:
    return F.struct(
        group.alias("group"), F.substring(text_bytes, 1, width).alias("digit")
    )
