"""Deduplicate repeated runs of lines using a suffix array over line ids.

A run is one or more consecutive lines of a document, ignoring blank lines. A run is a duplicate if
the same lines also start at an earlier position: in a document with a smaller id, or earlier in the
same document. A duplicate is removed if it has at least ``min_chars`` characters, or if all of its
lines are common, i.e. appear in at least ``min_documents`` documents. This removes copied sections
and boilerplate of any length, while a short line that a few documents share by chance is removed
only as part of a longer duplicate. The first occurrence of every line is always kept.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.llm.frames import deduplicate_by_doc_id, let, materialize
from threadtone.llm.prefix_doubling import (
    SLAB_ENTRIES,
    rank_suffixes,
    serial,
    with_longest_repeat,
)
from threadtone.operators.joins import skew_safe_join, sparse_join

MIN_CHARS = 50
MIN_DOCUMENTS = 10


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    slab_entries: int = SLAB_ENTRIES,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and record them in ``removed_runs``.

    Each maximal run is given by its ``first`` and ``last`` zero-based line in the original text.
    Lines are split on line feeds and compared exactly, with no limit on text or line length.
    Null texts, empty texts and rows with a null id pass through unchanged. Rows that share an id
    are deduplicated, keeping the greatest text. Empty input yields empty output. Other columns are
    preserved, but an existing ``removed_runs`` column is overwritten.
    """
    if min_chars < 1:
        raise ValueError(f"min_chars must be positive, got {min_chars}")
    if min_documents < 1:
        raise ValueError(f"min_documents must be positive, got {min_documents}")
    docs = docs.drop("removed_runs")
    unique_docs = deduplicate_by_doc_id(docs)
    suffixes = rank_suffixes(
        materialize(
            _build_suffixes(_find_repeated_lines(unique_docs, min_documents), min_chars)
        )
    )
    runs = materialize(
        _maximal_runs(with_longest_repeat(suffixes, slab_entries), min_chars)
    )

    docs_with_runs = sparse_join(unique_docs, runs, "doc_id", "left")
    docs_with_runs = docs.filter(F.col("doc_id").isNull()).unionByName(
        docs_with_runs, allowMissingColumns=True
    )
    removed_runs = F.col("removed_runs")
    text = F.when(removed_runs.isNull(), F.col("text")).otherwise(
        _remove_line_runs(F.col("text"), removed_runs)
    )
    return docs_with_runs.withColumns(
        {"text": text, "removed_runs": F.coalesce(removed_runs, F.array())}
    )


def _find_repeated_lines(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return every occurrence of each repeated line, with its ``id`` and a ``common`` flag.

    ``line`` is the line's index in the text, and ``place`` is its index among non-blank lines.
    """
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda text, index: F.struct(text.alias("text"), index.alias("line")),
    )
    non_blank_lines = F.filter(
        numbered_lines, lambda entry: entry["text"].rlike(r"[^\x20\x09-\x0D]")
    )
    lines = materialize(
        docs.select(
            "doc_id", F.posexplode(non_blank_lines).alias("place", "entry")
        ).select(
            F.col("doc_id").cast("long"),
            "place",
            "entry.line",
            F.length("entry.text").alias("chars"),
            F.unhex(F.left(F.sha2("entry.text", 256), F.lit(32))).alias("digest"),
        )
    )
    is_common = (F.count_distinct("doc_id") >= min_documents).alias("common")
    line_counts = lines.groupBy("digest").agg(F.count("*").alias("count"), is_common)
    repeated_lines = line_counts.filter(F.col("count") > 1)
    line_ids = materialize(
        repeated_lines.select("digest", "common", serial().alias("id"))
    )
    return skew_safe_join(lines, line_ids, "digest").drop("digest")


def _build_suffixes(lines: DataFrame, min_chars: int) -> DataFrame:
    """Build a truncated suffix at each line, as arrays of line ``ids``, ``numbers`` and ``ends``.

    No repeat can span a unique line, so each suffix stays within its segment of consecutive
    repeated lines. It is truncated once the lines after its first reach ``min_chars``: any longer
    duplicate is a chain of such overlapping runs, so sorting deeper would not change the result.

    ``n_common`` is the number of leading lines in the suffix that are common.
    """
    doc_window = Window.partitionBy("doc_id").orderBy("place")
    segment_window = Window.partitionBy("doc_id", "stretch")
    ordered_segment_window = segment_window.orderBy("end")
    entry = F.struct("id", "line", "end", "common")
    is_removable = (F.sum("chars").over(segment_window) >= min_chars) | F.bool_or(
        "common"
    ).over(segment_window)
    following_lines = F.collect_list("next").over(
        ordered_segment_window.rangeBetween(0, min_chars - 1)
    )
    first_uncommon_pos = F.array_position(F.array_append("ahead.common", False), False)
    return (
        lines.withColumns(
            {
                "stretch": F.col("place") - F.row_number().over(doc_window),
                "end": F.sum("chars").over(doc_window),
            }
        )
        .withColumns(
            {
                "removable": is_removable,
                "next": F.lead(entry).over(ordered_segment_window),
            }
        )
        .filter("removable")
        .withColumn("ahead", F.concat(F.array(entry), following_lines))
        .select(
            "doc_id",
            "place",
            (F.col("end") - F.col("chars")).alias("start"),
            F.col("ahead.id").alias("ids"),
            F.col("ahead.line").alias("numbers"),
            F.col("ahead.end").alias("ends"),
            (first_uncommon_pos - 1).cast("int").alias("n_common"),
        )
    )


def _maximal_runs(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Select long or common duplicates and merge overlapping or adjacent ones into maximal runs."""
    repeat_length = F.col("repeat")
    is_long = F.get("ends", repeat_length - 1) - F.col("start") >= min_chars
    last_index = (
        F.when(is_long, repeat_length).otherwise(F.least(repeat_length, "n_common")) - 1
    )
    duplicates = suffixes.filter(last_index >= 0).select(
        "doc_id",
        F.col("numbers")[0].alias("first"),
        F.get("numbers", last_index).alias("last"),
    )
    doc_window = Window.partitionBy("doc_id").orderBy("first")
    prev_max_line = F.max("last").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("opens", F.col("first") > prev_max_line + 1)
        .withColumn("run", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "run")
        .agg(
            F.struct(F.min("first").alias("first"), F.max("last").alias("last")).alias(
                "lines"
            )
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("lines")).alias("removed_runs"))
    )


def _remove_line_runs(text: Column, runs: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        starts = F.array_prepend(F.transform(runs, lambda run: run["last"] + 1), 0)
        stops = F.array_append(runs["first"], F.size(lines))
        gaps = F.zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return F.array_join(F.flatten(gaps), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)
