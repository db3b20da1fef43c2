"""Merkle inclusion proofs for an excerpt of a dataset, verifiable from the root hash alone.

Building the proofs requires the manifest, but none of the dataset's other texts. Only blocks that
contain a row of the excerpt are shuffled and hashed.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize, unique_column_name
from threadtone.llm.manifest import (
    PROOF_SCHEMA,
    Manifest,
    TreeLayout,
    group_by_block,
    build_proof_array,
    parse_proof_slots,
)
from threadtone.operators.joins import skew_safe_join, sparse_join

_DIGEST_CHARS = 64


def attach_proofs(manifest: Manifest, excerpt: DataFrame) -> DataFrame:
    """Add a ``proof`` column with the ``left`` and ``right`` sibling hashes at each tree level.

    The proof is null for rows with no exact match in the manifest. Null fields and texts of any
    length are supported, and duplicate rows share the proof of their first manifest entry. Empty
    input produces empty output. Other columns are preserved; an existing ``proof`` is replaced.
    """
    leaf_col = unique_column_name(excerpt, "leaf")
    keyed = excerpt.withColumn(leaf_col, manifest.layout.leaf()).drop("proof")
    requested_digests = materialize(
        keyed.select(F.col(leaf_col).alias("digest")).distinct()
    )
    proofs = _build_proofs(manifest, requested_digests).withColumnRenamed(
        "digest", leaf_col
    )
    return skew_safe_join(keyed, proofs.hint("merge"), leaf_col, "left").drop(leaf_col)


def verify_proofs(
    excerpt: DataFrame, root: str | None, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Add a ``verified`` column that is true if a row's fields and ``proof`` hash to ``root``.

    Rows are verified independently, without a shuffle. A null proof or root fails verification.
    Siblings must be complete digests; otherwise a text containing a forged row's leaf hash could be
    accepted as its parent node. Other columns are preserved; an existing ``verified`` is replaced.
    """

    def are_digests(siblings: Column) -> Column:
        return ~siblings.rlike("[^0-9a-f]") & (F.length(siblings) % _DIGEST_CHARS == 0)

    def hash_parent(node: Column, level: Column) -> Column:
        return F.sha2(F.concat(level["left"], node, level["right"]), 256)

    is_well_formed = F.forall(
        "proof", lambda x: are_digests(x["left"]) & are_digests(x["right"])
    )
    matches_root = F.aggregate("proof", layout.leaf(), hash_parent) == F.lit(root)
    return excerpt.withColumn(
        "verified", F.coalesce(is_well_formed & matches_root, F.lit(False))
    )


def _build_proofs(manifest: Manifest, requested_digests: DataFrame) -> DataFrame:
    """Build the ``proof`` for each requested ``digest`` that is in the manifest."""
    layout = manifest.layout
    matched = sparse_join(manifest.entries, requested_digests, "digest", "semi")
    first_entries = matched.groupBy("digest").agg(
        F.min(F.struct("tree", "position")).alias("first")
    )
    offsets = F.collect_list(F.col("position") % layout.block_nodes).alias("places")
    offsets_by_block = group_by_block(first_entries.select("first.*"), layout).agg(
        offsets
    )
    blocks = materialize(
        manifest.blocks.join(offsets_by_block.hint("merge"), ["tree", "block"])
    )

    def prove_block(block: pa.Table, block_metadata: pa.Table) -> pa.Table:
        block, tree = layout.hash_block(block)
        (metadata,) = block_metadata.to_pylist()
        paths = tree.paths(parse_proof_slots(metadata["above"]))
        proofs = build_proof_array([paths[offset] for offset in metadata["places"]])
        return (
            block.select(["digest"])
            .take(metadata["places"])
            .append_column("proof", proofs)
        )

    join_key = F.struct("tree", "block").alias("key")
    entries = manifest.entries.withColumn("block", layout.block()).select("*", join_key)
    entry_groups = group_by_block(
        sparse_join(entries, blocks.select(join_key), "key", "semi"), layout
    )
    block_groups = blocks.toDF(*blocks.columns).groupBy("tree", "block")
    return entry_groups.cogroup(block_groups).applyInArrow(
        prove_block, f"digest string, proof {PROOF_SCHEMA}"
    )
