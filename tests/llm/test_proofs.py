"""Tests for Merkle inclusion proofs on corpus subsets. Forged rows and proofs are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.test_manifest import EDGE_CASE_ROWS, REGULAR_ROWS, table
from threadtone.llm.manifest import PROOF_SCHEMA, TreeLayout, write_manifest
from threadtone.llm.proofs import attach_proofs, verify_proofs

FORGED_ROW = (5, "web", "en", 5, "never written")


def test_subset_proofs_match_reference_tree(spark, tmp_path):
    layout = TreeLayout(fanout=3, block_levels=2)
    selected_rows = [REGULAR_ROWS[0], REGULAR_ROWS[20], *EDGE_CASE_ROWS]
    manifest = write_manifest(
        table(spark, REGULAR_ROWS + EDGE_CASE_ROWS), str(tmp_path / "manifest"), layout
    )
    subset = table(spark, [*selected_rows, FORGED_ROW]).withColumn(
        "proof", F.lit("old")
    )
    result = verify_proofs(attach_proofs(manifest, subset), manifest.root, layout)
    assert result.columns == [*subset.columns, "verified"]

    first_proof_by_leaf = {
        entry[1]: entry[4]
        for entry in reversed(brute_force.manifest(REGULAR_ROWS + EDGE_CASE_ROWS, 3))
    }
    expected = [
        (row[0], first_proof_by_leaf[brute_force.manifest([row])[0][1]], True)
        for row in selected_rows
    ]
    assert_rows(
        result.select("doc_id", "proof", "verified"), [*expected, (5, None, False)]
    )


def test_rejects_forged_leaf_embedded_in_document_text(spark):
    leaf = brute_force.manifest([FORGED_ROW])[0][1]
    valid_row = (1, "web", "en", 5, leaf)
    root = brute_force.manifest([valid_row])[0][3]
    level = F.struct(
        F.lit("1:13:web2:en1:564:").alias("left"), F.lit("").alias("right")
    )
    forged = table(spark, [FORGED_ROW]).withColumn("proof", F.array(level))
    assert (
        forged.select(F.sha2(F.concat(level["left"], F.lit(leaf)), 256)).first()[0]
        == root
    )

    docs = forged.union(
        table(spark, [valid_row]).withColumn("proof", F.array().cast(PROOF_SCHEMA))
    )
    assert_rows(
        verify_proofs(docs, root).select("doc_id", "verified"), [(5, False), (1, True)]
    )
    assert_rows(verify_proofs(docs, "0" * 64).select("verified"), [(False,), (False,)])


@pytest.mark.parametrize(
    ("listed", "asked"), [([], REGULAR_ROWS[:1]), (REGULAR_ROWS[:1], [])]
)
def test_no_rows_are_verified_when_either_table_is_empty(
    spark, tmp_path, listed, asked
):
    manifest = write_manifest(table(spark, listed), str(tmp_path / "manifest"))
    result = verify_proofs(attach_proofs(manifest, table(spark, asked)), manifest.root)
    assert_rows(result.select("proof", "verified"), [(None, False)] * len(asked))
