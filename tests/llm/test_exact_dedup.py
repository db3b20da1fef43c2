import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm import exact_dedup
from threadtone.llm.exact_dedup import (
    drop_exact_duplicates,
    deduplicate_against_corpus,
    find_exact_duplicates,
)


@pytest.mark.parametrize("first_digit_bytes", [1, 32])
def test_duplicate_groups_match_in_memory_grouping(spark, first_digit_bytes):
    rng = Random(0)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "a\t\n b",
        " a b",
        "a b ",
        "A b",
        "a b",
        long_text,
        long_text,
    ]
    # These texts diverge at each byte near the radix digit boundaries, including mid-character.
    texts += [
        f"{'x' * pos}{char}{'x' * (520 - pos)}"
        for pos in range(520)
        for char in "éè"[: pos % 3]
    ]
    texts += ["x" * size for size in (15, 16, 17, 511, 512, 513)] * 2 + [
        f"{long_text[:-1]}?"
    ]
    texts += ["".join(rng.choices("ab \n", k=5)) for _ in range(300)] + ["hot"] * 400
    docs = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))

    groups = defaultdict(list)
    for doc_id, text in docs.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    result_df = find_exact_duplicates(
        documents(spark, docs), first_digit_bytes=first_digit_bytes
    )
    assert_rows(
        result_df.select("doc_id", "normal_text", "keep_id", "group_size", "kept"),
        [
            (n, text, min(ids), len(ids), n == min(ids))
            for text, ids in groups.items()
            for n in ids
        ],
    )


def test_counts_all_rows_and_keeps_one_per_group(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
        (None, "d"),
    ]
    conflicting_columns = dict.fromkeys(
        ["kept", "_serial", "_digit", "rest", "a.b"], "mine"
    )
    docs = documents(spark, rows, **conflicting_columns)
    expected_results = [(1, 2, True), (1, 2, False)] * 2 + [
        (None, 2, True),
        (None, 2, False),
    ]
    assert_rows(
        find_exact_duplicates(docs).drop("normal_text"),
        [
            (*row, *["mine"] * 4, *result)
            for row, result in zip(rows, [*expected_results, (None, 1, True)])
        ],
    )
    assert_rows(
        drop_exact_duplicates(docs),
        [(*row, *conflicting_columns.values()) for row in rows[::2]],
    )


def test_supports_custom_normalization(spark):
    docs = documents(spark, [(1, "Same"), (2, "SAME"), (3, "same ")])
    assert_rows(drop_exact_duplicates(docs, F.upper), [(1, "Same"), (3, "same ")])


def test_texts_with_unique_prefixes_skip_later_levels(spark, monkeypatch):
    def split_spy(members, width):
        row_counts.append(members.count())
        return original_split(members, width)

    row_counts = []
    original_split = exact_dedup._split
    monkeypatch.setattr(exact_dedup, "_split", split_spy)
    find_exact_duplicates(
        documents(spark, [(n, generate_text(max(n, 2), 200)) for n in range(500)])
    )
    assert row_counts == [3, 3]


def test_empty_input_returns_no_rows(spark):
    assert_rows(find_exact_duplicates(documents(spark, [])), [])


def test_deduplicates_batch_against_corpus_regardless_of_ids(spark):
    long_text = generate_text("long", 1000)
    corpus_df = documents(
        spark, [(90, "a b"), (91, "a b"), (None, None), (92, long_text), (93, "alone")]
    )
    new_rows = [(4, "new"), (90, "other"), (None, "no id"), (6, f"{long_text[:-1]}?")]
    duplicate_rows = [
        (1, "a\n b"),
        (2, ""),
        (3, long_text),
        (4, "new"),
        (5, "new"),
        (None, "new"),
    ]
    batch_df = documents(spark, duplicate_rows + new_rows, row="mine", kept="mine")
    expected = [(*row, "mine", "mine") for row in new_rows]
    assert_rows(
        deduplicate_against_corpus(batch_df, corpus_df.select("text")), expected
    )


def test_handles_empty_batch_or_corpus(spark):
    docs = documents(spark, [(2, "a"), (1, "a")])
    empty_df = documents(spark, [])
    assert_rows(deduplicate_against_corpus(docs, empty_df), [(1, "a")])
    assert_rows(deduplicate_against_corpus(empty_df, docs), [])
