"""Tests for manifest writing and auditing, using synthetic changed and missing rows."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from threadtone.llm.manifest import (
    TreeLayout,
    audit_documents,
    read_manifest,
    write_manifest,
)
from threadtone.llm.midstates import MidstateTree, fold

REGULAR_ROWS = [(n, "web", "en", 5, generate_text(n, 3)) for n in range(21)]
EDGE_CASE_ROWS = [
    *((-n, None, None, None, text) for n, text in enumerate(EDGE_CASE_TEXTS, 1)),
    *(
        (100 + n, "", lang, -1, "-")
        for n, lang in enumerate(["", "é", "～", "😀", "Z", "de"])
    ),
    *[(None, "web", "de", 0, "no id"), (7, "web", "de", 0, "twice")] * 2,
    (7, "web", "de", 0, generate_text("long", 100_000)),
]


def table(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    conflicting = {
        name: F.lit("mine") for name in ("tree", "digest", "key", "found", "position")
    }
    return spark.createDataFrame(rows, schema).withColumns(conflicting)


@pytest.mark.parametrize(
    ("rows", "fanout", "block_levels"),
    [
        (REGULAR_ROWS + EDGE_CASE_ROWS, 2, 2),
        (REGULAR_ROWS + EDGE_CASE_ROWS, 3, 2),
        (REGULAR_ROWS[:16], 2, 2),
        (REGULAR_ROWS[:1], 2, 10),
    ],
)
def test_digests_and_proofs_match_reference_tree(
    spark, tmp_path, rows, fanout, block_levels
):
    docs = table(spark, rows[::-1])
    layout = TreeLayout(fanout=fanout, block_levels=block_levels)
    audit = audit_documents(
        write_manifest(docs, str(tmp_path / "manifest"), layout), docs
    )
    assert_rows(
        audit.select(
            "doc_id", "leaf", "subroot", "root", "proof", "folded_root", "status"
        ),
        [(*entry, entry[3], "intact") for entry in brute_force.manifest(rows, fanout)],
    )


def test_audit_detects_changed_missing_and_added_rows(spark, tmp_path):
    path = str(tmp_path / "manifest")
    write_manifest(table(spark, REGULAR_ROWS), path)
    with pytest.raises(FileExistsError):
        write_manifest(table(spark, REGULAR_ROWS), path)

    edited_row = (0, "web", "en", 5, "edited")
    updated_docs = table(
        spark, [edited_row, *REGULAR_ROWS[2:], (99, "web", "en", 3, "new")]
    )
    failed = audit_documents(read_manifest(spark, path), updated_docs).filter(
        "NOT verified"
    )
    root_with_edit = brute_force.manifest([edited_row, *REGULAR_ROWS[1:]])[0][3]
    assert_rows(
        failed.select("doc_id", "status", "folded_root"),
        [(0, "changed", root_with_edit), (1, "missing", None), (99, "added", None)],
    )


def test_rows_with_duplicate_ids_match_entries_one_to_one(spark, tmp_path, monkeypatch):
    def make_docs(texts):
        rows = [
            (doc_id, "web", "en", 1, text) for doc_id in texts for text in texts[doc_id]
        ]
        return table(spark, rows)

    monkeypatch.setattr("threadtone.llm.manifest._COPIES_PER_LOT", 2)
    before = {1: "a", 2: "a", 3: "aaaaaa", 4: "ab", 5: "abc", None: "aab"}
    after = {1: "ax", 2: "aaaa", 3: "a", 4: "a", 5: "axy", None: "abxx"}
    manifest = write_manifest(make_docs(before), str(tmp_path / "manifest"))
    audit = audit_documents(manifest, make_docs(after)).collect()
    assert Counter((row.doc_id, row.status) for row in audit if not row.verified) == {
        (1, "added"): 1,
        (2, "added"): 3,
        (3, "missing"): 5,
        (4, "missing"): 1,
        (5, "changed"): 2,
        (None, "changed"): 1,
        (None, "added"): 1,
    }
    expected = Counter(
        leaf for (leaf,) in make_docs(after).select(TreeLayout().leaf()).collect()
    )
    assert Counter(row.found for row in audit if row.found) == expected


def test_empty_manifest_has_no_root(spark, tmp_path):
    manifest = write_manifest(table(spark, []), str(tmp_path / "manifest"))
    assert manifest.root is None
    assert_rows(audit_documents(manifest, table(spark, [])), [])
    assert_rows(
        audit_documents(manifest, table(spark, REGULAR_ROWS[:1])).select("status"),
        [("added",)],
    )


def test_fold_resumes_from_midstate_without_reading_left_siblings():
    nodes = [sha256(bytes([n])).hexdigest() for n in range(14)]
    tree = MidstateTree([node.encode() for node in nodes], fanout=4, levels=2)
    for i, path in enumerate(tree.paths([])):
        path_without_left = [slot._replace(left=None) for slot in path]
        modified_root = brute_force.build_merkle_tree(
            [*nodes[:i], nodes[0], *nodes[i + 1 :]], 4
        )[0]
        assert fold(nodes[0].encode(), path_without_left).decode() == modified_root
        assert fold(nodes[i].encode(), path_without_left) == tree.top
