"""Near-duplicate detection with HyperMinHash, verified against the full shingle sets.

1. Each text is sketched map-side. Texts with identical shingle sets are reduced to one.
2. Sketches that share a band of registers go into the same LSH bucket. Members of hot buckets are
   regrouped by their rarest shingles, which loses no matches but separates documents that only
   share a template.
3. Within each bucket, sketches are linked if their estimated similarity could meet the threshold.
   These links form candidate clusters.
4. Only candidate texts are compared, within their clusters, using exact Jaccard similarity.

Buckets and clusters may be of any size, and no step materializes all their pairs; see
``group_links``. Large clusters of documents just below the threshold are pruned using the
differences between their members; see ``deviations``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.llm import hyperminhash
from threadtone.llm.buffers import (
    flat_bytes,
    lengths_to_offsets,
    run_start_mask,
    slice_by_bytes,
    split_batches,
)
from threadtone.llm.components import connected_components
from threadtone.llm.deviations import link_by_deviations
from threadtone.llm.frames import deduplicate_by_doc_id, ids_and_texts, materialize
from threadtone.llm.group_links import Matches, link_within_groups
from threadtone.llm.hyperminhash import REGISTERS
from threadtone.llm.shingles import hash_shingles, encode_shingles
from threadtone.operators.joins import skew_safe_join, sparse_join

# Approximate limits on the number of documents and bytes of text per block.
BLOCK_DOCUMENTS = 512
BLOCK_TEXT_BYTES = 2 << 20

# A bucket is considered hot if it fills more than this many blocks.
HOT_BUCKET_BLOCKS = 4


@dataclass(frozen=True)
class Similarity:
    """Texts match if their ``words``-word shingles have at least ``percent`` Jaccard similarity."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"Need at least one word and a percentage up to 100, got {self}"
            )

    def plausible(self, block: pa.Table) -> Matches:
        """Return a matcher that estimates similarity from ``registers`` and ``n_shingles``."""
        registers = flat_bytes(block["registers"].combine_chunks())[0]
        registers = registers.view("<u2").reshape(-1, REGISTERS)
        sizes = block["n_shingles"].to_numpy()
        lower_bound = hyperminhash.similarity_lower_bound(self.percent / 100)

        def match_sketches(row: int, candidates: np.ndarray) -> np.ndarray:
            sketch = registers[row], sizes[row]
            return (
                hyperminhash.estimate_similarity(
                    *sketch, registers[candidates], sizes[candidates]
                )
                >= lower_bound
            )

        return match_sketches

    def confirmed(self, block: pa.Table) -> Matches:
        """Return a matcher that verifies ``plausible`` pairs on their texts' full shingle sets."""
        match_sketches = self.plausible(block)
        shingle_sets = list(
            map(
                _sorted_unique,
                encode_shingles(block["text"].combine_chunks(), self.words),
            )
        )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        row_by_shingle = np.full(sizes.sum(), -1, np.int32)

        def match_shingle_sets(row: int, candidates: np.ndarray) -> np.ndarray:
            is_match = match_sketches(row, candidates)
            if len(candidates := candidates[is_match]):
                row_by_shingle[shingle_sets[row]] = row
                is_shared = (
                    row_by_shingle.take(
                        np.concatenate([shingle_sets[i] for i in candidates])
                    )
                    == row
                )
                intersection = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                union = sizes[row] + sizes[candidates] - intersection
                is_match[np.flatnonzero(is_match)] = (
                    100 * intersection >= self.percent * union
                )
            return is_match

        return match_shingle_sets


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_documents: int = BLOCK_DOCUMENTS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is the one
    kept. If ``among`` is given, only documents whose ``doc_id`` appears in it are considered.

    Texts are compared in full, regardless of length. Null texts and texts without words never
    match. Rows that share an id are deduplicated, keeping the greatest text, and rows with a null
    id are omitted. Other columns are ignored. Empty input yields empty output.
    """
    texts = deduplicate_by_doc_id(ids_and_texts(docs))
    sketches = _compute_sketches(texts, similarity.words)
    if among is not None:
        sketches = sketches.join(among.hint("merge"), "doc_id", "semi")
    sketches = materialize(sketches)
    non_empty_sketches = sketches.filter(F.col("n_shingles") > 0)
    representatives = materialize(
        non_empty_sketches.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    unique_sketches = sketches["doc_id", "registers"].join(
        representatives.hint("merge"), "doc_id", "semi"
    )

    buckets = materialize(
        _build_lsh_buckets(
            unique_sketches, hyperminhash.band_width(similarity.percent / 100)
        )
    )
    buckets = _split_hot_buckets(
        buckets, texts, similarity, HOT_BUCKET_BLOCKS * block_documents
    )
    candidate_links = link_within_groups(
        buckets.withColumn("load", F.lit(1 / block_documents)),
        sparse_join(
            sketches.drop("digest"), buckets.select("doc_id").distinct(), "doc_id"
        ),
        similarity.plausible,
    )
    clusters = connected_components(candidate_links)

    group = F.col("component_id").alias("group")
    member_id = F.explode(F.array(*clusters.columns))
    members = materialize(clusters.select(group, member_id.alias("doc_id")).distinct())
    member_texts = sparse_join(texts, members, "doc_id")
    candidates = materialize(
        member_texts.join(sketches.drop("digest").hint("merge"), "doc_id")
    )
    load = F.greatest(
        F.lit(1 / block_documents), F.octet_length("text") / BLOCK_TEXT_BYTES
    )
    verified_links = link_within_groups(
        candidates.select("group", "doc_id", F.least(load, F.lit(0.5)).alias("load")),
        candidates.drop("group"),
        similarity.confirmed,
        subgroups=buckets,
        shortcut=partial(_link_similar_texts, candidates, similarity, block_documents),
    )

    components_by_digest = representatives.join(
        connected_components(verified_links), "doc_id", "left"
    ).select("digest", F.coalesce("component_id", "doc_id").alias("component_id"))
    component_id = F.coalesce("component_id", "doc_id")
    return skew_safe_join(sketches, components_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def find_duplicate_ids(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    among: DataFrame | None = None,
) -> DataFrame:
    """Return the ``doc_id`` of each document that ``find_near_duplicates`` does not keep."""
    clusters = find_near_duplicates(docs, similarity, among=among)
    return materialize(clusters.filter(~F.col("kept")).select("doc_id"))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    known: DataFrame | None = None,
) -> DataFrame:
    """Keep one row per near-duplicate cluster and all rows with a null id, preserving all columns.

    ``known`` lists the ``doc_id`` of duplicates found by other means. They are excluded before
    clustering, so none of them can be chosen as a cluster's representative.
    """
    if known is None:
        duplicate_ids = find_duplicate_ids(docs, similarity)
    else:
        remaining_ids = docs.select("doc_id").distinct().join(known, "doc_id", "anti")
        duplicate_ids = known.union(
            find_duplicate_ids(docs, similarity, among=remaining_ids)
        )
    deduplicated_docs = sparse_join(
        deduplicate_by_doc_id(docs), duplicate_ids, "doc_id", "anti"
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduplicated_docs)


def _link_similar_texts(
    texts: DataFrame, similarity: Similarity, block_documents: int, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    @F.arrow_udf("array<long>")
    def compute_shingle_sets(texts: pa.Array) -> pa.Array:
        batches = (texts[rows] for rows in slice_by_bytes(texts, 1 << 20))
        shingle_hashes = (
            hashes
            for batch in batches
            for hashes in hash_shingles(batch, similarity.words)
        )
        return pa.array(
            [_sorted_unique(hashes).view(np.int64) for hashes in shingle_hashes]
        )

    shingle_sets = members.join(texts.select("doc_id", "text"), "doc_id").select(
        "group", "doc_id", "stray", compute_shingle_sets("text").alias("marks")
    )
    return link_by_deviations(
        materialize(shingle_sets), similarity.percent, block_documents
    )


def _compute_sketches(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each text's ``n_shingles``, 128-bit shingle set ``digest`` and ``registers``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        donor_order = hyperminhash.donor_order()
        for batch in split_batches(batches, 1 << 20):
            shingle_sets = list(
                map(_sorted_unique, hash_shingles(batch["text"], shingle_size))
            )
            registers = [
                hyperminhash.sketch(s, donor_order).tobytes() if len(s) else b""
                for s in shingle_sets
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "registers": registers,
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        sketch_batches, "doc_id long, n_shingles long, digest binary, registers binary"
    )


def _build_lsh_buckets(sketches: DataFrame, band_width: int) -> DataFrame:
    """Return the bucket key (``group``) and ``doc_id`` of sketches that share an LSH band."""
    band_bytes = 2 * band_width
    band_keys = [
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(REGISTERS // band_width)
    ]
    return _distinct_candidate_groups(
        sketches.select(F.explode(F.array(*band_keys)).alias("group"), "doc_id")
    )


def _split_hot_buckets(
    buckets: DataFrame, texts: DataFrame, similarity: Similarity, max_bucket_size: int
) -> DataFrame:
    """Replace hot buckets with groups of their members that share a rare shingle.

    This uses prefix filtering. With shingles sorted rarest first, at most ``100 - percent`` percent
    of either set in a matching pair precedes their first common shingle, so the pair still shares
    a group.
    """
    hot_buckets = materialize(
        buckets.groupBy("group").count().filter(F.col("count") > max_bucket_size)
    )
    if hot_buckets.isEmpty():
        return buckets

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 1 << 20):
            shingle_sets = list(
                map(_sorted_unique, hash_shingles(batch["text"], similarity.words))
            )
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "group": np.concatenate(shingle_sets).view(np.int64),
                    "doc_id": doc_ids,
                }
            )

    members = materialize(
        skew_safe_join(buckets, hot_buckets, "group").select("doc_id").distinct()
    )
    member_texts = sparse_join(texts, members, "doc_id")
    shingles = materialize(
        member_texts.mapInArrow(explode_shingles, "group long, doc_id long")
    )
    doc_window = Window.partitionBy("doc_id")
    set_size = F.count("*").over(doc_window)
    position = F.row_number().over(doc_window.orderBy("count", "group")) - 1
    prefixes = (
        skew_safe_join(shingles, shingles.groupBy("group").count(), "group")
        .withColumns({"size": set_size, "rest": set_size - position})
        .filter(f"count > 1 AND 100 * rest >= {similarity.percent} * size")
    )
    regular_buckets = skew_safe_join(buckets, hot_buckets, "group", "anti")
    return materialize(
        regular_buckets.union(
            _distinct_candidate_groups(
                _apply_positional_filter(prefixes, similarity.percent)
            )
        )
    )


def _apply_positional_filter(prefixes: DataFrame, percent: int) -> DataFrame:
    """Keep members that could have a match whose first common shingle is their ``group`` key.

    Such a pair overlaps by at most the shingles left in either set from that one onward (``rest``),
    which bounds the ``size`` of the sets a member can match. Templated documents just below the
    threshold have no feasible match and are pruned here without being compared.
    """
    max_match_size = F.expr(f"({100 + percent} * rest) div {percent} - size").alias(
        "reach"
    )
    members = materialize(prefixes.select("group", "doc_id", "size", max_match_size))
    bounds = members.groupBy("group").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    return (
        skew_safe_join(members, bounds, "group")
        .filter("least_size <= reach AND size <= most_reach")
        .select("group", "doc_id")
    )


def _distinct_candidate_groups(members: DataFrame) -> DataFrame:
    """Drop singleton groups and deduplicate groups that have identical members."""
    members = materialize(members)
    distinct_groups = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"), F.min("doc_id"), F.bit_xor(F.xxhash64("doc_id"))
        )
        .toDF("group", "size", "least", "members")
        .filter(F.col("size") > 1)
        .groupBy("size", "least", "members")
        .agg(F.min("group").alias("group"))
    )
    return sparse_join(members, materialize(distinct_groups.select("group")), "group")


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
