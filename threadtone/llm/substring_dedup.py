"""Exact substring deduplication across documents, using a bucketed suffix array.

All suffixes in the corpus are partitioned into buckets of bounded size, so that suffixes sharing
their first ``window`` bytes are co-located (see ``segments``). Deep-shallow sorting each bucket
makes identical windows adjacent. Matches are verified on bytes, never on hashes alone.

The number of buckets and tasks scales with the corpus. Each batch of segments is sorted by bucket
and sliced into blobs using only offsets, so partitioning cost is independent of the bucket count.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from threadtone.llm.buffers import (
    blob_array,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    split_batches,
    sort_key_value_pairs,
)
from threadtone.llm.frames import (
    deduplicate_by_doc_id,
    ids_and_texts,
    let,
    materialize,
    text_or_empty,
)
from threadtone.llm.segments import (
    Layout,
    Segments,
    deduplicate_segment_stream,
    find_duplicate_spans,
)

WINDOW_BYTES = 50
PASSES = 2
BUCKET_SUFFIXES = 3 << 20

# Fraction of all bytes sampled to detect hot anchors, and the maximum number to broadcast.
# Hot anchors only affect how suffixes are partitioned, never the result.
HOT_SAMPLE_FRACTION = 0.01
MAX_HOT_ANCHORS = 1 << 20

_BATCH_BYTES = 6 << 20
_SEGMENTS_PER_LOT = 200_000
_SAMPLE_SPAN_LENGTH = 1024
_BUCKETS_PER_TASK = 4
_MARK_WORDS = 4


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    passes: int = PASSES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    hot_sample: float = HOT_SAMPLE_FRACTION,
) -> DataFrame:
    """Add ``removed_spans`` and ``kept_bytes``, the UTF-8 text with those spans removed.

    A byte is removed if it lies in a substring of ``window`` bytes that also occurs in a document
    with a smaller id. Matches are computed on the original input and never cross document
    boundaries. Spans are maximal, use byte offsets ``start`` and ``end``, and may split a character.

    Buckets are built over ``passes`` passes. Each pass reads all texts but shuffles only a subset
    of the suffixes, so more passes need less scratch space.

    Null texts are treated as empty, and very long texts are distributed across buckets like any
    other. Rows with a null id keep their full text and are excluded from matching. Rows with the
    same id are deduplicated, keeping the maximum text. Empty input returns an empty DataFrame.
    Existing columns with either output name are replaced; all others are preserved.
    """
    layout = Layout(window)
    docs = docs.drop("removed_spans", "kept_bytes")
    unique_docs = deduplicate_by_doc_id(docs)
    texts = ids_and_texts(unique_docs)

    sc = docs.sparkSession.sparkContext
    anchors, load = _estimate_anchor_load(
        texts, layout, hot_sample, bucket_suffixes / 4
    )
    n_buckets = max(math.ceil(load / passes / bucket_suffixes), sc.defaultParallelism)
    hot_anchors = sc.broadcast(anchors)

    marks = [
        materialize(
            _sort_buckets(
                _bucket_segments(
                    texts, layout, hot_anchors, n_buckets, pass_id, passes
                ),
                layout,
                n_buckets,
            )
        )
        for pass_id in range(passes)
    ]
    spans = _aggregate_spans(reduce(DataFrame.union, marks), window, n_buckets)
    docs_with_spans = unique_docs.join(spans, "doc_id", "left")
    return (
        docs.filter(F.col("doc_id").isNull())
        .unionByName(docs_with_spans, allowMissingColumns=True)
        .withColumn("removed_spans", F.coalesce("removed_spans", F.array()))
        .withColumn(
            "kept_bytes",
            _remove_spans(text_or_empty().cast("binary"), F.col("removed_spans")),
        )
    )


def _estimate_anchor_load(
    texts: DataFrame, layout: Layout, fraction: float, hot_threshold: float
) -> tuple[np.ndarray, float]:
    """Return the sorted hot anchors and the total bucket load, estimated from a sample.

    An anchor is hot if it has more than ``hot_threshold`` suffixes. Byte spans are sampled instead
    of documents, so anchors concentrated in a few long texts are still detected. Load is measured
    in suffixes, with each suffix of a hot anchor weighted as a whole segment.
    """

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, _ in _iter_segment_batches(
            batches, layout, np.empty(0, np.uint64)
        ):
            yield pa.record_batch(
                {
                    "anchor": layout.anchors(segments).view(np.int64),
                    "n": segments.counts,
                }
            )

    def sample_spans(data: Column) -> Column:
        starts = F.sequence(F.lit(0), F.length(data), F.lit(_SAMPLE_SPAN_LENGTH))
        selected = F.filter(
            starts, lambda pos: F.xxhash64("doc_id", pos) / 2.0**64 + 0.5 < fraction
        )
        size = F.lit(_SAMPLE_SPAN_LENGTH + layout.window - 1)
        return F.transform(selected, lambda pos: F.substr(data, pos + 1, size))

    sampled = F.explode(let(F.col("text").cast("binary"), sample_spans))
    hot_anchors = (
        texts.select("doc_id", sampled.alias("text"))
        .mapInArrow(count_anchors, "anchor long, n long")
        .groupBy("anchor")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > fraction * hot_threshold)
        .orderBy(F.desc("n"), "anchor")
        .limit(MAX_HOT_ANCHORS)
        .toArrow()
    )
    n_suffixes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_hot_suffixes = (
        min(hot_anchors["n"].to_numpy().sum() / fraction, n_suffixes)
        if len(hot_anchors)
        else 0
    )
    return (
        np.sort(hot_anchors["anchor"].to_numpy().view(np.uint64)),
        n_suffixes + n_hot_suffixes * layout.reach / 2,
    )


def _iter_segment_batches(
    batches: Iterator[pa.RecordBatch],
    layout: Layout,
    hot_anchors: np.ndarray,
    *pass_args: int,
) -> Iterator[tuple[Segments, np.ndarray]]:
    sub_batches = split_batches(batches, _BATCH_BYTES)
    chunks = (
        chunk
        for batch in sub_batches
        for chunk in layout.cut(batch, hot_anchors, *pass_args)
    )
    return deduplicate_segment_stream(chunks, _SEGMENTS_PER_LOT)


def _bucket_segments(
    texts: DataFrame,
    layout: Layout,
    hot_anchors: Broadcast,
    n_buckets: int,
    pass_id: int,
    passes: int,
) -> DataFrame:
    """Pack one pass's segments by ``bucket``, along with marks for duplicates found map-side."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["bucket", "segments", "marks"]
        for segments, marks in _iter_segment_batches(
            batches, layout, hot_anchors.value, pass_id, passes
        ):
            keys, blobs = _pack(
                segments.to_records(),
                layout.routes(segments, hot_anchors.value) % n_buckets,
            )
            yield pa.record_batch(
                [keys, blobs, pa.nulls(len(keys), pa.binary())], names
            )
            keys, blobs = _pack_marks(marks, n_buckets)
            yield pa.record_batch(
                [keys, pa.nulls(len(keys), pa.binary()), blobs], names
            )

    return texts.mapInArrow(assign_buckets, "bucket int, segments binary, marks binary")


def _sort_buckets(bucketed: DataFrame, layout: Layout, n_buckets: int) -> DataFrame:
    """Sort each bucket to find duplicates, and pack all marks by document bucket (``home``)."""

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        marks = [_unpack(bucket["marks"], _MARK_WORDS)]
        segments = Segments.from_records(_unpack(bucket["segments"], 2 + layout.words))
        if len(segments.rows):
            marks += layout.find_copies(segments)
        return pa.table(
            _pack_marks(np.concatenate(marks), n_buckets), ["home", "marks"]
        )

    return _group_round_robin(bucketed, "bucket", n_buckets).applyInArrow(
        sort_bucket, "home int, marks binary"
    )


def _aggregate_spans(packed: DataFrame, window: int, n_buckets: int) -> DataFrame:
    def build_spans(bucket: pa.Table) -> pa.Table:
        marks = _unpack(bucket["marks"], _MARK_WORDS)
        by_document = _rows_by_key(marks[:, 0])
        spans = {
            doc_id: find_duplicate_spans(marks[rows], window)
            for doc_id, rows in by_document
        }
        starts, ends = np.concatenate(list(spans.values())).T
        bounds = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        span_lists = pa.ListArray.from_arrays(
            lengths_to_offsets([len(doc_spans) for doc_spans in spans.values()]), bounds
        )
        return pa.table({"doc_id": list(spans), "removed_spans": span_lists})

    schema = "doc_id long, removed_spans array<struct<start: long, end: long>>"
    return _group_round_robin(packed, "home", n_buckets).applyInArrow(
        build_spans, schema
    )


def _group_round_robin(packed: DataFrame, key: str, n_groups: int) -> GroupedData:
    """Group by ``key``, assigning group ids to partitions round-robin to balance the tasks."""
    parallelism = packed.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_groups / _BUCKETS_PER_TASK), parallelism)
    return packed.repartitionById(n_partitions, key).groupBy(key)


def _pack(records: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct keys and one blob of serialized records per key."""
    keys, order = sort_key_value_pairs(keys.astype(np.int64), np.arange(len(keys)))
    starts = np.flatnonzero(run_start_mask(keys))
    bounds = np.append(starts, len(keys)) * records.shape[1]
    return keys[starts].astype(np.int32), blob_array(
        records.take(order, axis=0).ravel(), bounds
    )


def _pack_marks(marks: np.ndarray, n_buckets: int) -> tuple[np.ndarray, pa.Array]:
    return _pack(marks, mix64(marks[:, 0]) % n_buckets)


def _unpack(blobs: pa.ChunkedArray, words_per_record: int) -> np.ndarray:
    return (
        flat_bytes(blobs.combine_chunks())[0]
        .view(np.int64)
        .reshape(-1, words_per_record)
    )


def _rows_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return zip(keys[order[starts]].tolist(), np.split(order, starts[1:]))


def _remove_spans(data: Column, spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
        stops = F.array_append(spans["start"], F.length(data).cast("long"))
        gaps = F.zip_with(
            starts, stops, lambda pos, stop: F.substr(data, pos + 1, stop - pos)
        )
        # array_join only accepts strings; the casts preserve the underlying bytes.
        return F.array_join(gaps.cast("array<string>"), "").cast("binary")

    return let(data, concat_gaps)
