from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from threadtone.llm.line_dedup import remove_repeated_lines
from threadtone.llm.prefix_doubling import (
    _common_prefix_length,
    _iter_lcp_repeats,
    rank_suffixes,
)


@pytest.mark.parametrize(
    "min_documents", [10, 55, 1000], ids=["common", "mixed", "rare"]
)
def test_overlapping_runs_match_brute_force_across_slabs(spark, min_documents):
    rng = Random(3)
    lines = ["a", "b", "cc", "ddd", "long line", "", " "]
    texts = ["\n".join(rng.choices(lines + [f"only {n}"], k=n % 25)) for n in range(80)]
    docs = dict(enumerate([*texts, *EDGE_CASE_TEXTS, texts[24], "a\n" * 20], -5))
    rows = remove_repeated_lines(
        documents(spark, docs),
        min_chars=7,
        slab_entries=16,
        min_documents=min_documents,
    ).collect()
    actual = {
        row.doc_id: (row.text, list(map(tuple, row.removed_runs))) for row in rows
    }
    assert actual == brute_force.naive_line_dedup(docs, 7, min_documents)


def test_frequent_short_line_is_kept_only_in_first_document(spark):
    banner = "Subscribe to our made-up news!"
    docs = {n: f"above {n}\n{banner}\nbelow {n}" for n in range(30)}
    deduped_rows = [(n, f"above {n}\nbelow {n}", [(1, 1)]) for n in range(1, 30)]
    assert len(banner) == 30
    assert_rows(
        remove_repeated_lines(documents(spark, docs)), [(0, docs[0], []), *deduped_rows]
    )


def test_short_lines_are_removed_by_document_frequency_not_occurrence_count(spark):
    docs = {n: f"x\n\ny\nrare\nonly {n}\nrare" for n in range(9)}
    rows = [*docs.items(), (8, docs[8]), (None, "rare"), (9, "y\n\nx")]
    deduped_rows = [(n, f"rare\nonly {n}\nrare", [(0, 2)]) for n in range(1, 9)]
    assert_rows(
        remove_repeated_lines(documents(spark, rows)),
        [
            (None, "rare", []),
            (0, docs[0], []),
            *deduped_rows,
            (9, "", [(0, 0), (2, 2)]),
        ],
    )


def test_handles_null_and_duplicate_ids_long_texts_and_extra_columns(spark):
    line = "a banner that is repeated on every page of this made-up site"
    rows = [(None, line), (1, line), (1, line), (2, "a"), (2, f"{line}\nrest")]
    rows.append((3, "\n".join([line.upper()] * 20_000)))
    assert_rows(
        remove_repeated_lines(documents(spark, rows, removed_runs="old", rank="mine")),
        [
            (None, line, "mine", []),
            (1, line, "mine", []),
            (2, "rest", "mine", [(0, 0)]),
            (3, line.upper(), "mine", [(1, 19_999)]),
        ],
    )


def test_handles_empty_input_and_rejects_invalid_thresholds(spark):
    assert_rows(remove_repeated_lines(documents(spark, [])), [])
    with pytest.raises(ValueError, match="min_chars"):
        remove_repeated_lines(documents(spark, []), min_chars=0)
    with pytest.raises(ValueError, match="min_documents"):
        remove_repeated_lines(documents(spark, []), min_documents=0)


def test_suffixes_are_ranked_in_lexicographic_order(spark):
    words = ["banana", "bandana", "ana"]
    rows = [
        (doc_id, position, list(word[position:].encode()))
        for doc_id, word in enumerate(words)
        for position in range(len(word))
    ]
    ranked = rank_suffixes(
        spark.createDataFrame(rows, "doc_id long, place int, ids array<long>")
    )
    entries = sorted({(row.rank, bytes(row.ids)) for row in ranked.collect()})
    assert [suffix for _, suffix in entries] == sorted(
        {bytes(ids) for _, _, ids in rows}
    )


@given(st.text("ab", max_size=30))
def test_lcp_sweep_finds_longest_previous_match(text):
    order = sorted(range(len(text)), key=lambda start: text[start:])
    lcps = [_common_prefix_length(text[a:], text[b:]) for a, b in zip(order, order[1:])]
    actual = dict(_iter_lcp_repeats(order, lcps))
    for start in range(len(text)):
        matches = (
            _common_prefix_length(text[start:], text[prev:]) for prev in range(start)
        )
        assert actual.get(start, 0) == max(matches, default=0)
