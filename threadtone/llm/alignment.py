"""Byte-level token alignment across two tokenizers, to transfer labels or logits between models.

A token from A and a token from B are linked if they end at the same byte offset. Links split the
text into groups: the shortest runs of A tokens and B tokens that decode to the same bytes.

Within a task, every step is an Arrow kernel. Id lists are flattened with their parent row indices,
a segmented cumulative sum gives each token's end offset, and a hash join on row and end offset
finds the links. Each task counts its id pairs locally, and Spark sums the partial counts. Tokens
are never shuffled.

For each side, an ``alignment`` holds ``ids``, little-endian unsigned integers of the smallest width
that fits the vocabulary, and ``closes``, one byte per token that is 1 if the token ends a group.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.llm.buffers import (
    blob_array,
    flat_bytes,
    lengths_to_offsets,
    slice_by_bytes,
)
from threadtone.llm.frames import materialize, text_or_empty, with_struct_fields
from threadtone.llm.tokenizer_pair import LoadedPair, TokenizerPair

_SIDE_SCHEMA = "struct<ids: binary, closes: binary>"
_PAIR_COLUMNS = ["a_id", "b_id"]

# Joins are fastest when their hash tables fit in the CPU cache.
_JOIN_BYTES = 64 << 10
_TEXT_BYTES_PER_SLICE = 2 << 20
_TOKENS_PER_SLICE = 1 << 19
_ROW_GROUP_BYTES = 4 << 20


class Tokens(NamedTuple):
    """Flattened token arrays for one side of an alignment column."""

    ids: np.ndarray
    closes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, side: pa.StructArray) -> "Tokens":
        (ids, _), (closes, offsets) = map(flat_bytes, side.flatten())
        width = len(ids) // len(closes) if len(closes) else 1
        return cls(ids.view(f"<u{width}"), closes.view(bool), offsets)


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add each text's ``alignment`` and its token counts, ``n_a`` and ``n_b``.

    Texts are never truncated, and special token strings are treated as plain text. A text has no
    tokens if it is null, is empty or does not round-trip through both tokenizers. Null and
    duplicate ids pass through, and empty input gives empty output. Existing columns are preserved,
    except those with one of the three output names, which are overwritten.
    """

    @F.arrow_udf(f"struct<a: {_SIDE_SCHEMA}, b: {_SIDE_SCHEMA}>")
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts, _TEXT_BYTES_PER_SLICE):
                yield pa.concat_arrays(list(_align(texts[rows], tokenizers.loaded())))
                pa.default_memory_pool().release_unused()

    token_counts = {
        f"n_{side}": F.length(f"alignment.{side}.closes").cast("long") for side in "ab"
    }
    return docs.withColumn("alignment", align(text_or_empty())).withColumns(
        token_counts
    )


def store_alignments(aligned: DataFrame) -> DataFrame:
    """Materialize without ``text`` to avoid retokenizing. Small row groups keep batches small."""
    return materialize(
        aligned.drop("text"), **{"parquet.block.size": str(_ROW_GROUP_BYTES)}
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count each linked (``a_id``, ``b_id``) pair across all rows, including duplicate rows.

    ``is_best`` marks the pairs with the highest ``count`` for their ``b_id``, including ties.

    When two tokens end at the same offset, one is a suffix of the other. The number of pairs is
    therefore bounded by the byte size of the two vocabularies, regardless of corpus size.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _iter_slices(batch["alignment"]):
                pairs = _extract_links(chunk).group_by(_PAIR_COLUMNS, use_threads=False)
                yield from pairs.aggregate([([], "count_all")]).to_batches()

    partial_counts = aligned.select("alignment").mapInArrow(
        count_pairs, "a_id int, b_id int, count_all long"
    )
    counts = partial_counts.groupBy(_PAIR_COLUMNS).agg(
        F.sum("count_all").alias("count")
    )
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return counts.withColumn("is_best", F.col("count") == max_count)


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add per-row link statistics: ``n_links``, ``n_best``, ``count_sum`` and ``groups``.

    ``n_best`` counts the links marked ``is_best``, and ``count_sum`` totals all links' pair counts.
    ``groups`` formats the alignment with decimal ids, such as ``a1,a2|b1;a3|b2,b3``.

    ``counts`` comes from ``count_links``, whose bounded size makes it safe to broadcast. Missing
    pairs count as zero. A row without tokens gets zeros and an empty string. Existing columns are
    preserved, except those with one of the four output names, which are overwritten. Materialize
    ``aligned`` first, or both counting and scoring will tokenize it.
    """
    counts_bc = aligned.sparkSession.sparkContext.broadcast(
        counts.toArrow().combine_chunks()
    )
    field_names = ["n_links", "n_best", "count_sum", "groups"]

    def score_slice(alignments: pa.StructArray) -> pa.StructArray:
        links = _extract_links(alignments).join(
            counts_bc.value, _PAIR_COLUMNS, use_threads=False
        )
        sums = links.group_by("row", use_threads=False).aggregate(
            [([], "count_all"), ("is_best", "sum"), ("count", "sum")]
        )
        sums = sums.take(pc.index_in(np.arange(len(alignments)), value_set=sums["row"]))
        columns = sums.select(["count_all", "is_best_sum", "count_sum"]).columns
        totals = (
            column.cast(pa.int64()).fill_null(0).combine_chunks() for column in columns
        )
        return pa.StructArray.from_arrays(
            [*totals, _format_groups(alignments)], field_names
        )

    @F.arrow_udf("struct<n_links: long, n_best: long, count_sum: long, groups: string>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for alignments in batches:
            yield from map(score_slice, _iter_slices(alignments))

    return with_struct_fields(aligned, score("alignment"))


def _align(texts: pa.Array, tokenizers: LoadedPair) -> Iterator[pa.StructArray]:
    encoded = tokenizers.encode(texts)
    token_sizes = [
        pc.binary_length(token_bytes) for token_bytes in tokenizers.spellings
    ]
    for rows in slice_by_bytes(texts, _JOIN_BYTES):
        sides = [
            (side, ids[rows], sizes)
            for side, ids, sizes in zip("ab", encoded, token_sizes)
        ]
        a, b = (_token_ends(*args) for args in sides)
        links = a.join(b, ["row", "end"], join_type="inner", use_threads=False)
        packed = (_pack(ids, len(sizes), links[side]) for side, ids, sizes in sides)
        yield pa.StructArray.from_arrays(packed, ["a", "b"])


def _token_ends(side: str, ids: pa.ListArray, token_sizes: pa.Array) -> pa.Table:
    """Return each token's ``row``, row-relative ``end`` byte offset and index (column ``side``)."""
    rows = pc.list_parent_indices(ids).cast(pa.int32())
    cumulative = pc.cumulative_sum_checked(token_sizes.take(pc.list_flatten(ids)))
    token_offsets = pc.subtract(ids.offsets, ids.offsets[0])
    row_starts = pa.concat_arrays([pa.array([0], cumulative.type), cumulative]).take(
        token_offsets
    )
    ends = pc.subtract(cumulative, row_starts.take(rows))
    return pa.table(
        {"row": rows, "end": ends, side: np.arange(len(ends), dtype=np.int32)}
    )


def _pack(
    ids: pa.ListArray, vocabulary_size: int, link_indices: pa.ChunkedArray
) -> pa.StructArray:
    values = (
        ids.flatten()
        .to_numpy()
        .astype(np.min_scalar_type(vocabulary_size).newbyteorder("<"))
    )
    closes = np.zeros(len(values), np.uint8)
    offsets = lengths_to_offsets(ids.value_lengths().to_numpy())
    closes[link_indices.to_numpy()] = 1
    blobs = blob_array(values, offsets), blob_array(closes, offsets)
    return pa.StructArray.from_arrays(blobs, ["ids", "closes"])


def _iter_slices(alignments: pa.StructArray) -> Iterator[pa.StructArray]:
    closes = pc.struct_field(alignments, ["a", "closes"])
    return (alignments[rows] for rows in slice_by_bytes(closes, _TOKENS_PER_SLICE))


def _extract_links(alignments: pa.StructArray) -> pa.Table:
    """Return each link's ``row`` and ids by pairing the n-th group-ending token of each side."""
    a, b = map(Tokens.of, alignments.flatten())
    n_links = np.diff(np.searchsorted(np.flatnonzero(a.closes), a.offsets))
    ids = [side.ids[side.closes].astype(np.int32) for side in (a, b)]
    return pa.table(
        [np.repeat(np.arange(len(alignments)), n_links), *ids], ["row", *_PAIR_COLUMNS]
    )


def _format_groups(alignments: pa.StructArray) -> pa.Array:
    a, b = map(Tokens.of, alignments.flatten())
    # Format each token as its id followed by a delimiter.
    ids = np.concatenate([a.ids, b.ids]).astype(np.int32)
    id_strings = pa.array(np.arange(ids.max(initial=0) + 1).repeat(3)).cast(pa.string())
    delimiters = pa.array([",", "|", ";"]).take(np.arange(len(id_strings)) % 3)
    labels = pc.binary_join_element_wise(id_strings, delimiters, "")
    label_indices = 3 * ids + np.concatenate([a.closes, b.closes * np.uint8(2)])

    group_ids = np.concatenate(
        [np.cumsum(side.closes) - side.closes for side in (a, b)]
    )
    data, offsets = flat_bytes(
        labels.take(label_indices[np.argsort(group_ids, kind="stable")])
    )
    return pc.ascii_rtrim(
        blob_array(data, offsets[a.offsets + b.offsets]).cast(pa.string()), ";"
    )
