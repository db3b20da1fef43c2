from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_rows, list_intermediate_tables
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm.automaton import Automaton
from threadtone.llm.benchmark_index import BenchmarkIndex
from threadtone.llm.decontamination import MAX_AUTOMATON_BYTES, find_contamination


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(13, MAX_AUTOMATON_BYTES), (8, 300)]
)
def test_contamination_matches_brute_force(spark, window, automaton_bytes):
    rng = Random(window)

    def random_text(num_words):
        separators = [" ", "_", ",\n"]
        return "".join(
            rng.choice("aAé") + rng.choice(separators) for _ in range(num_words)
        )

    items = [
        (n, random_text(size))
        for n, size in enumerate([7, 12, 13, 14, 20, 21, 40, 60], 5)
    ]
    items += [
        items[0],
        (5, random_text(9)),
        (None, random_text(9)),
        (1, None),
        (2, "?!"),
    ]
    docs = dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *map(random_text, range(150)), random_text(50_000)]
        )
    )
    input_dfs = documents(spark, docs), benchmark(spark, items)
    result_df = find_contamination(
        *input_dfs, window=window, max_automaton_bytes=automaton_bytes
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in result_df.collect()
    }
    assert actual == brute_force.contamination(docs, items, window)


def test_question_and_answer_matches_report_original_offsets(spark):
    columns = ["item_id", "question", "answer"]
    benchmark_df = spark.createDataFrame([("q1", "Who is Zoë?", "A pilot")], columns)
    text = "😀 -- WHO,  is\nZoë? Not a (pilot)."
    rows = [
        (None, text),
        (None, text),
        (1, "a pilot" + " x" * 38),
        (2, "a pilot" + " x" * 39),
    ]
    docs = documents(spark, rows, n_hit="old", _hits="mine")
    results = (
        find_contamination(docs, benchmark_df, ["question", "answer"])
        .orderBy("doc_id")
        .collect()
    )
    assert [text[p.start : p.end] for p in results[0].passages] == [
        "WHO,  is\nZoë",
        "a (pilot",
    ]
    assert [row.contaminated for row in results] == [True, True, True, False]
    assert {row["_hits"] for row in results} == {"mine"}


def test_shared_template_matches_only_with_item_specific_text(spark):
    template = "which of the following statements is the most"
    items = [(n, f"{template} case{n} {generate_text(n, 10)}") for n in range(5000)]
    docs = documents(spark, [(1, f"{template} likely? " * 20_000 + items[7][1])])
    (row,) = find_contamination(docs, benchmark(spark, items)).collect()
    assert (row.n_hit, row.item_ids, row.contaminated) == (19, ["7"], False)


@given(
    st.lists(st.lists(st.integers(0, 2), min_size=1, max_size=9), min_size=1),
    st.integers(),
)
@settings(deadline=None)
def test_automaton_finds_all_occurrences_of_nested_patterns(patterns, seed):
    text = Random(seed).choices([-1, 0, 0, 0, 1, 1, 2], k=400)
    lengths = list(map(len, patterns))
    pattern_arrays = (
        np.concatenate(patterns),
        np.cumsum(lengths) - lengths,
        np.array(lengths),
    )
    matches = Automaton.build(*pattern_arrays).scan(np.array(text))
    expected = {
        (n, len(p)) for p in patterns for n in range(400) if text[n : n + len(p)] == p
    }
    assert sorted(zip(*matches)) == sorted(expected)


def test_multi_megabyte_benchmark_writes_no_intermediate_tables(spark):
    rng = Random(0)
    words = generate_text("words", 50_000).split()
    items = [(n, " ".join(rng.choices(words, k=60))) for n in range(15_000)]
    docs = {
        n: f"{generate_text(n, 20)} {items[7 * n][1][n:]} {generate_text(-n, 5)}"
        for n in range(400)
    }
    tables_before = list_intermediate_tables(spark)
    result_df = find_contamination(documents(spark, docs), benchmark(spark, items))
    actual = {
        row.doc_id: (row.n_words, row.n_hit, row.item_ids)
        for row in result_df.collect()
    }
    assert actual == brute_force.contamination(docs, items)
    assert list_intermediate_tables(spark) == tables_before


def test_hash_collision_triggers_rehash_with_new_seed(monkeypatch):
    original_hash = BenchmarkIndex._hash
    monkeypatch.setattr(
        BenchmarkIndex,
        "_hash",
        lambda self, rows: original_hash(self, rows) * self.seed,
    )
    assert BenchmarkIndex.build(pa.array(["a b", "A, b", "b a"]), 13).seed == 1


def test_handles_empty_documents_or_benchmark(spark):
    assert_rows(
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])), []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert_rows(result_df, [(1, "a b", 2, 0, [], [], False)])
