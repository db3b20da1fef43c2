from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, pack_token_ids, documents, generate_text
from threadtone.llm.grammar import compress, extract, pack, unpack
from threadtone.llm.re_pair import MIN_COUNT
from threadtone.llm.token_files import (
    fetch_documents,
    read_documents,
    read_range,
    write_token_files,
)

VOCABULARY_SIZES = st.sampled_from([1, 2, 30, 61_440, 70_000])


def pair_counts(symbols):
    """Count the non-overlapping occurrences of each pair of adjacent symbols."""
    counts = Counter()
    for pair, run in groupby(pairwise(map(int, symbols))):
        counts[pair] += (len(list(run)) + 1) // 2
    return counts


@given(st.integers(0, 99), st.integers(1, 9000), VOCABULARY_SIZES, st.data())
@settings(deadline=None, max_examples=60)
def test_compression_round_trips_any_range(seed, size, terminals, data):
    ids = np.random.default_rng(seed).integers(max(terminals - 30, 0), terminals, size)
    grammar = compress(ids, terminals)
    start, stop = sorted(data.draw(st.integers(0, size)) for _ in range(2))
    assert extract(grammar, 0, size).tolist() == ids.tolist()
    assert extract(grammar, start, stop).tolist() == ids[start:stop].tolist()
    assert max(pair_counts(unpack(grammar.symbols)).values(), default=0) < MIN_COUNT


def test_rules_nest_and_record_their_expansion_lengths():
    rules, rule_lengths, symbols, _ = map(
        unpack, compress(np.tile([3, 1, 4, 2], 1000), 5)[1:]
    )
    assert len(symbols) + len(rules) < 60
    lengths = np.concatenate([np.ones(5), rule_lengths])
    assert (lengths[rules].reshape(-1, 2).sum(axis=1) == rule_lengths).all()
    assert lengths[symbols].sum() == 4000


def test_symbol_width_grows_with_rule_count():
    ids = np.tile(np.random.default_rng(0).integers(0, 61_440, 80_000), 6)
    grammar = compress(ids, 61_440)
    assert unpack(grammar.rules).max() > 1 << 17
    assert max(pair_counts(unpack(grammar.symbols)).values()) < MIN_COUNT
    assert (extract(grammar, 0, len(ids)) == ids).all()


def test_compression_replaces_all_frequent_pairs_in_sample_shard(encoder, sample_texts):
    ids, _ = encoder.encode(pa.array(sample_texts.values()))
    grammar = compress(ids, encoder.id_count)
    assert max(pair_counts(unpack(grammar.symbols)).values()) < MIN_COUNT
    assert sum(map(len, grammar[1:])) < 0.6 * 2 * len(ids)


def test_batched_passes_compress_as_well_as_sequential_re_pair(ids_of):
    symbols, n_rules = ids_of(generate_text("small", 2000)), 0
    grammar = compress(np.array(symbols), 1 << 16)
    while (most_frequent := pair_counts(symbols).most_common(1)[0])[1] >= MIN_COUNT:
        text, pair = (
            "".join(map(chr, sequence)) for sequence in (symbols, most_frequent[0])
        )
        symbols, n_rules = (
            list(map(ord, text.replace(pair, chr(65_536 + n_rules)))),
            n_rules + 1,
        )
    grammar_size = len(unpack(grammar.symbols)) + len(unpack(grammar.rules))
    assert grammar_size < 1.02 * (len(symbols) + 2 * n_rules)


@given(st.lists(st.integers(0, 2**56 - 1)), st.integers(0, 9), st.integers(0, 9))
def test_array_packing_round_trips_any_slice(values, start, stop):
    assert (
        unpack(pack(np.array(values, np.int64)), start, stop).tolist()
        == values[start:stop]
    )


def test_token_files_round_trip_documents_and_ranges(spark, encoder, ids_of, tmp_path):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -2),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [
        (8, generate_text(8, 30_000)),
        *((n, generate_text(n, 50)) for n in range(9, 40)),
    ]
    path = str(tmp_path / "tokens")
    docs = documents(spark, rows[::-1], shard="mine")
    write_token_files(docs, encoder, path, shard_text_bytes=1000)

    expected, corpus = [], []
    for doc_id, text in rows:
        expected.append(
            (doc_id, len(corpus), len(ids := ids_of(text)), pack_token_ids(ids))
        )
        corpus += ids
    assert_rows(read_documents(spark, path), expected)
    for start, stop in [
        (3, 9),
        (50_000, len(corpus) - 700),
        (len(corpus), len(corpus) + 5),
    ]:
        parts = sorted(read_range(spark, path, start, stop).collect())
        assert b"".join(part.ids for part in parts) == pack_token_ids(
            corpus[start:stop]
        )
    with pytest.raises(FileExistsError):
        write_token_files(docs, encoder, path)


@pytest.mark.parametrize(
    "asked", [[], [None, -2, 7, 7, 8, 300, 302, 9999], range(-2, 900, 3)]
)
def test_documents_are_fetched_by_id(spark, encoder, ids_of, tmp_path, asked):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -2),
        (7, "twice"),
        (7, "twice"),
    ]
    rows += [
        (8, generate_text(8, 5000)),
        *((n, generate_text(n, 20)) for n in range(9, 900)),
    ]
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows), encoder, path, shard_text_bytes=9000)

    expected, start = [], 0
    for doc_id, text in rows:
        ids = ids_of(text)
        if doc_id is not None and doc_id in asked:
            expected.append((doc_id, start, len(ids), pack_token_ids(ids)))
        start += len(ids)
    requested_docs = documents(spark, [(doc_id, None) for doc_id in asked], part="mine")
    assert_rows(fetch_documents(path, requested_docs), expected)


def test_empty_input_produces_empty_token_files(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), encoder, str(tmp_path / "tokens"))
    assert_rows(read_documents(spark, str(tmp_path / "tokens")), [])
