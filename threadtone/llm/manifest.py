"""Merkle manifests: a root hash that verifies a dataset, and an inclusion proof for every row.

A row's leaf hash is the SHA-256 of its fields. The leaves of each partition (e.g. a language) are
sorted by ``doc_id`` and form a tree whose root is the partition's subroot. The subroots, sorted in
partition byte order with the null partition first, form the top-level tree that yields the root.

Trees are built in tiers. Each task hashes one block of consecutive nodes, and the block roots
become the nodes of the next tier. Proof paths are propagated back down the same way, so a partition
of any size is spread over many tasks, and document text is never shuffled.

A manifest directory contains ``entries`` (each leaf and its position), ``blocks`` (the path from
each block of leaves to the root) and ``manifest.json`` (the root and the layout).
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize
from threadtone.llm.midstates import MidstateTree, Slot, fold, height
from threadtone.operators.ranking import with_running_totals
from threadtone.runtime import releasing_tables
from threadtone.sources.files import Location

INTACT = "intact"
CHANGED = "changed"
MISSING = "missing"
ADDED = "added"

_COPIES_PER_LOT = 1 << 16

PROOF_SCHEMA = "array<struct<left: string, right: string>>"
_PROOF_TYPE = pa.list_(pa.struct({"left": pa.string(), "right": pa.string()}))
_ENTRIES_SCHEMA = "tree string, position long, size long, doc_id long, digest string"
_BLOCKS_SCHEMA = f"tree string, block long, top string, above {PROOF_SCHEMA}"
_AUDIT_SCHEMA = f"doc_id long, leaf string, subroot string, proof {PROOF_SCHEMA}, found string, folded_root string"


@dataclass(frozen=True)
class TreeLayout:
    """The columns a manifest covers and the shape of its trees.

    Attributes:
        fields: Columns included in each leaf hash, in order.
        partition: Partition column. Each distinct value gets its own subroot.
        fanout: Maximum number of children per parent node.
        block_levels: Number of tree levels hashed per task. Does not affect any digest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    partition: str = "lang"
    fanout: int = 2
    block_levels: int = 10

    def __post_init__(self) -> None:
        if self.fanout < 2 or not 2 <= self.block_nodes <= 1 << 16:
            raise ValueError(
                f"Need a fanout of two or more and 2 to 65,536 nodes a block: {self}"
            )

    @property
    def block_nodes(self) -> int:
        return self.fanout**self.block_levels

    def leaf(self) -> Column:
        """Hash a row, encoding each field as ``<byte length>:<value>``, or ``-`` if it is null."""
        values = (F.col(name).cast("string") for name in self.fields)
        length_prefixed = (
            F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
        )

    def block(self) -> Column:
        """Return the index of a node's block within its tree."""
        return F.expr(f"position div {self.block_nodes}")

    def hash_block(self, block: pa.Table) -> tuple[pa.Table, MidstateTree]:
        """Return the block's rows sorted by position, and the subtree built from them."""
        block = block.sort_by("position")
        levels = min(height(block["size"][0].as_py(), self.fanout), self.block_levels)
        return block, MidstateTree(
            _to_digest_list(block["digest"]), self.fanout, levels
        )


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. ``root`` is None for an empty dataset."""

    root: str | None
    layout: TreeLayout
    entries: DataFrame
    blocks: DataFrame


def write_manifest(
    docs: DataFrame, path: str, layout: TreeLayout = TreeLayout()
) -> Manifest:
    """Hash all rows and write their manifest to ``path``, which must not exist.

    Every row becomes a leaf, regardless of null fields or length. Rows with a null id sort first,
    and rows that share an id are ordered by leaf hash. Columns outside the layout are ignored. The
    write is staged, so the directory appears only once it is complete.
    """
    spark = docs.sparkSession
    leaves = _compute_leaf_hashes(docs, layout).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    with Location(spark, path).staged() as staging_dir, releasing_tables(spark):
        entries = _with_tree_positions(
            materialize(leaves), "doc_id", "digest", "serial"
        ).drop("serial")
        entries.write.parquet((staging_dir / "entries").path)
        blocks = _block_paths(
            _read_table(staging_dir / "entries", _ENTRIES_SCHEMA), layout
        )
        blocks.write.parquet((staging_dir / "blocks").path)

        first_block = _read_table(staging_dir / "blocks", _BLOCKS_SCHEMA).first()
        root = (
            first_block
            and fold(
                first_block.top.encode(), parse_proof_slots(first_block.above)
            ).decode()
        )
        (staging_dir / "manifest.json").write_json(
            {"root": root, "layout": asdict(layout)}
        )
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    manifest_dir = Location(spark, path)
    metadata = (manifest_dir / "manifest.json").read_json()
    tables = _read_table(manifest_dir / "entries", _ENTRIES_SCHEMA), _read_table(
        manifest_dir / "blocks", _BLOCKS_SCHEMA
    )
    return Manifest(metadata["root"], TreeLayout(**metadata["layout"]), *tables)


def audit_documents(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Verify a dataset against its manifest, row by row.

    Each manifest entry yields its ``doc_id``, ``leaf``, ``subroot``, ``root`` and a ``proof``
    listing its ``left`` and ``right`` siblings at each level. ``found`` is the leaf hash of the
    current row with that id, ``folded_root`` is the root recomputed from that hash, and
    ``verified`` is whether it matches ``root``. ``status`` is intact, changed or missing. A row
    with no matching entry is reported as added, even if it duplicates an id or an entire row in
    the manifest.

    Entries and rows are matched one to one. Within each id, including null, equal leaf hashes are
    matched first and the rest in ascending order. All rows therefore verify only if the dataset
    matches the manifest exactly. An empty manifest and an empty dataset yield an empty result.
    """
    layout = manifest.layout
    changes = materialize(
        _changes(manifest.entries, _compute_leaf_hashes(docs, layout))
    )
    added_rows = changes.filter(F.col("position").isNull()).select("doc_id", "found")
    replacements = changes.select("tree", "position", F.struct("found").alias("now"))
    current_digest = F.when(F.col("now").isNull(), F.col("digest")).otherwise(
        F.col("now.found")
    )
    joined_entries = manifest.entries.join(
        replacements.hint("merge"), ["tree", "position"], "left"
    )
    joined_entries = joined_entries.withColumn("found", current_digest).drop("now")

    def audit_block(block: pa.Table, block_path: pa.Table) -> pa.Table:
        block, tree = layout.hash_block(block)
        paths = tree.paths(parse_proof_slots(block_path["above"][0].as_py()))
        subroot_path = paths[0][: height(block["size"][0].as_py(), layout.fanout)]
        subroot = fold(block["digest"][0].as_py().encode(), subroot_path).decode()
        recomputed_roots = [
            leaf and fold(leaf, path)
            for leaf, path in zip(_to_digest_list(block["found"]), paths)
        ]
        columns = {
            "doc_id": block["doc_id"],
            "leaf": block["digest"],
            "subroot": [subroot] * len(block),
            "proof": build_proof_array(paths),
            "found": block["found"],
            "folded_root": pa.array(recomputed_roots, pa.string()),
        }
        return pa.table(columns)

    cogrouped = group_by_block(joined_entries, layout).cogroup(
        manifest.blocks.groupBy("tree", "block")
    )
    root = F.lit(manifest.root).cast("string")
    status = (
        F.when(F.col("leaf").isNull(), ADDED)
        .when(F.col("found").isNull(), MISSING)
        .when(F.col("verified"), INTACT)
        .otherwise(CHANGED)
    )
    return (
        cogrouped.applyInArrow(audit_block, _AUDIT_SCHEMA)
        .unionByName(added_rows, allowMissingColumns=True)
        .withColumn("root", root)
        .withColumn("verified", F.coalesce(F.col("folded_root") == root, F.lit(False)))
        .withColumn("status", status)
    )


def _compute_leaf_hashes(docs: DataFrame, layout: TreeLayout) -> DataFrame:
    tree_key = F.coalesce(
        F.concat(F.lit("="), F.col(layout.partition).cast("string")), F.lit("")
    )
    columns = tree_key, F.col("doc_id").cast("long"), layout.leaf()
    return docs.select(*columns).toDF("tree", "doc_id", "digest")


def _changes(entries: DataFrame, leaves: DataFrame) -> DataFrame:
    """Pair unmatched manifest entries with unmatched dataset leaves by ``doc_id``.

    Each pair has the entry's ``tree`` and ``position``, and the current leaf hash as ``found``.
    Either side may be null.
    """
    unmatched = _find_unmatched_leaves(entries, leaves).withColumn(
        "key", F.struct("doc_id", "is_entry")
    )
    order_by = [F.col("digest"), F.col("tree"), F.col("copy")]
    ranked = with_running_totals(unmatched, ["key"], order_by, {"rows": F.lit(1)})
    is_entry = F.col("is_entry")
    return ranked.groupBy("doc_id", "running_rows").agg(
        F.max(F.when(is_entry, F.col("tree"))).alias("tree"),
        F.max(F.when(is_entry, F.col("last") - F.col("copy"))).alias("position"),
        F.max(F.when(~is_entry, F.col("digest"))).alias("found"),
    )


def _find_unmatched_leaves(entries: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return one row, numbered by ``copy``, per surplus occurrence of a leaf on either side.

    Identical entries are adjacent, so their positions can be derived from the ``last`` one.
    Duplicates are counted first and then exploded in batches, so that no single task has to
    process every copy of a heavily duplicated row.
    """
    surplus = F.sum(F.when(F.col("position").isNull(), -1).otherwise(1))
    count_diffs = (
        entries.unionByName(leaves, allowMissingColumns=True)
        .groupBy(leaves.columns)
        .agg(surplus.alias("surplus"), F.max("position").alias("last"))
    )
    last_index = F.abs("surplus") - 1
    batch_starts = F.sequence(F.lit(0), last_index, F.lit(_COPIES_PER_LOT))
    copy_indices = F.sequence(
        "lot", F.least(F.col("lot") + _COPIES_PER_LOT - 1, last_index)
    )
    return (
        materialize(count_diffs.filter("surplus != 0"))
        .withColumn("lot", F.explode(batch_starts))
        .repartition("digest", "lot")
        .withColumn("is_entry", F.col("surplus") > 0)
        .select(
            *leaves.columns, "last", "is_entry", F.explode(copy_indices).alias("copy")
        )
    )


def _block_paths(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Return the root digest (``top``) and proof path (``above``) of each block in a tier."""

    def compute_block_root(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        digest = layout.hash_block(block)[1].top.decode()
        n_blocks = -(-block["size"][0].as_py() // layout.block_nodes)
        return pa.table([[key[0]], [key[1]], [n_blocks], [digest]], column_names)

    column_names = ["tree", "position", "size", "digest"]
    block_roots = group_by_block(nodes.select(column_names), layout).applyInArrow(
        compute_block_root, "tree string, position long, size long, digest string"
    )
    origin = F.struct("tree", F.col("position").alias("block"))
    roots_with_paths = _with_paths(
        materialize(block_roots.withColumn("origin", origin)), layout
    )
    return roots_with_paths.select("origin.*", F.col("digest").alias("top"), "above")


def _with_paths(nodes: DataFrame, layout: TreeLayout) -> DataFrame:
    """Add each node's proof path to the root as ``above``.

    Once every tree is reduced to a single node, those nodes form the top-level tree.
    """
    n_nodes, max_tree_size = nodes.agg(F.count("*"), F.max("size")).first()
    if n_nodes <= 1:
        return nodes.withColumn("above", F.array().cast(PROOF_SCHEMA))
    if max_tree_size == 1:
        nodes = materialize(
            _with_tree_positions(nodes.withColumn("tree", F.lit("")), "origin.tree")
        )

    def propagate_paths(block: pa.Table, block_path: pa.Table) -> pa.Table:
        block, tree = layout.hash_block(block)
        paths = tree.paths(parse_proof_slots(block_path["above"][0].as_py()))
        return block.select(["origin", "digest"]).append_column(
            "above", build_proof_array(paths)
        )

    block_paths = materialize(_block_paths(nodes, layout)).groupBy("tree", "block")
    schema = (
        f"origin struct<tree: string, block: long>, digest string, above {PROOF_SCHEMA}"
    )
    return (
        group_by_block(nodes, layout)
        .cogroup(block_paths)
        .applyInArrow(propagate_paths, schema)
    )


def _with_tree_positions(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Set each node's ``position`` in its tree, and the ``size`` of that tree."""
    ranked = with_running_totals(
        nodes, ["tree"], list(map(F.col, order_by)), {"nodes": F.lit(1)}
    )
    position_columns = {
        "position": F.col("running_nodes") - 1,
        "size": F.col("total_nodes"),
    }
    return ranked.withColumns(position_columns).drop("running_nodes", "total_nodes")


def group_by_block(nodes: DataFrame, layout: TreeLayout) -> GroupedData:
    return nodes.withColumn("block", layout.block()).groupBy("tree", "block")


def _read_table(location: Location, schema: str) -> DataFrame:
    return location.spark.read.schema(schema).parquet(location.path)


def _to_digest_list(column: pa.ChunkedArray) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def parse_proof_slots(path: Sequence[Mapping[str, str]]) -> list[Slot]:
    return [
        Slot.between(step["left"].encode(), step["right"].encode()) for step in path
    ]


def build_proof_array(paths: Sequence[Sequence[Slot]]) -> pa.Array:
    return pa.array([[slot[:2] for slot in path] for path in paths], _PROOF_TYPE)
