"""Pack documents into training sequences using first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity, into full-length chunks and one
remainder. Chunks are hash-partitioned into groups of a few thousand, and each group is packed
independently, which keeps tasks small and mixes sources. Token ids are stored as blobs of
little-endian unsigned 32-bit integers.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtone.functions.draws import DEFAULT_SEED
from threadtone.llm.buffers import (
    blob_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from threadtone.llm.frames import ids_and_texts, unique_column_name
from threadtone.llm.tokens import BATCH_BYTES, DocumentEncoder

CAPACITY = 2048

# Limits on the expected number of documents and bytes of text per group.
GROUP_DOCUMENTS = 8192
GROUP_TEXT_BYTES = 12 << 20

_GROUP_SHIFT = 32


def chunk_documents(
    docs: DataFrame, encoder: DocumentEncoder, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Each chunk has a ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids``. Every token
    belongs to exactly one chunk. A null or empty text encodes to just the end token. Each row is
    treated as a separate document, even with a null or duplicate id. Other columns are ignored.
    Empty input yields no chunks.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            token_counts = np.diff(offsets)
            chunk_counts = -(-token_counts // capacity)
            row_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
            starts = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * capacity
            lengths = np.minimum(token_counts[row_indices] - starts, capacity)
            metadata = {
                "start": starts,
                "length": lengths,
                "doc_tokens": token_counts[row_indices],
            }
            blobs = blob_array(token_ids, lengths_to_offsets(lengths))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(row_indices), **metadata, "ids": blobs}
            )

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return ids_and_texts(docs).mapInArrow(chunk_batches, schema)


def estimate_group_count(docs: DataFrame) -> int:
    """Estimate the number of packing groups needed, without tokenizing the documents."""
    n_docs, text_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return max(
        1,
        math.ceil(n_docs / GROUP_DOCUMENTS),
        math.ceil((text_bytes or 0) / GROUP_TEXT_BYTES),
    )


def pack_chunks(
    chunks: DataFrame, groups: int, capacity: int = CAPACITY, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, filling sequences contiguously from 0.

    The result is deterministic: groups are assigned by hash, and ties in length are broken by
    ``doc_id`` and ``start``. Sequence ids are unique but not consecutive. Other columns are
    preserved, but existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    chunks = chunks.drop("sequence_id", "offset")
    group_column = unique_column_name(chunks, "group")
    schema = (
        StructType(list(chunks.schema)).add("sequence_id", "long").add("offset", "long")
    )

    def pack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        order_by = [
            ("length", "descending"),
            ("doc_id", "ascending"),
            ("start", "ascending"),
        ]
        table = table.drop_columns(group_column).sort_by(order_by)
        bins, offsets = np.array(first_fit(table["length"].to_pylist(), capacity)).T
        sequence_ids = (key[0].as_py() << _GROUP_SHIFT) + bins
        return table.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    group_id = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "start", "length"), F.lit(groups)
    )
    return (
        chunks.withColumn(group_column, group_id)
        .groupBy(group_column)
        .applyInArrow(pack_group, schema)
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length to the first bin it fits in, and return the ``(bin, offset)`` pairs.

    Bins are the leaves of a tournament tree in which each node stores the maximum free space in its
    subtree, so finding a bin and updating the tree both take logarithmic time.
    """
    n_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    assignments = []
    for length in lengths:
        if length > capacity:
            raise ValueError(
                f"A piece of {length} tokens exceeds the capacity of {capacity}"
            )
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        assignments.append((node - n_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return assignments


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Build one row per sequence with ``sequence_id``, ``n_tokens``, chunk ``offsets`` and ``ids``.

    A sequence is padded to ``capacity``, unless its length is already a power of two.
    """
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        capacity - F.col("n_tokens")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length.cast("int"))
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        F.concat(token_ids, padding).alias("ids"),
    )
