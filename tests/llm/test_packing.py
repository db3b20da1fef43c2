import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    pack_token_ids,
    assert_contiguous,
    documents,
    generate_text,
)
from threadtone.llm.packing import (
    assemble_sequences,
    chunk_documents,
    first_fit,
    estimate_group_count,
    pack_chunks,
)
from threadtone.llm.tokens import DocumentEncoder


@given(st.lists(st.text() | st.text(" \n\t\x1f\x85́'sΣ.!)1aJÉ"), max_size=5))
@settings(deadline=None)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(ids_of, texts)
    )


def test_per_word_encoding_matches_full_text_for_latin_characters(encoder, ids_of):
    text = " ".join(
        f"{letter} x{letter}é{letter}," for letter in map(chr, range(0x21, 0x180))
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_full_word_cache_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr("threadtone.llm.word_cache.CACHE_BYTES", 500)
    for seed in range(8):
        text = generate_text(seed % 3, 100)
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_rejects_per_word_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        DocumentEncoder(spark, path, 50256, by_word=True)
    ids, _ = DocumentEncoder(spark, path, 50256).encode(pa.array(["Hello world"]))
    assert ids.tolist() == [15496, 995, 50256]


@given(st.lists(st.integers(1, 10), max_size=40))
def test_first_fit_selects_first_bin_with_enough_capacity(lengths):
    bin_loads = [0] * len(lengths)
    for length, placement in zip(lengths, first_fit(lengths, 10), strict=True):
        expected_bin = next(
            n for n, load in enumerate(bin_loads) if load + length <= 10
        )
        assert placement == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_packing_preserves_all_tokens_of_edge_case_rows(spark, encoder, ids_of):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "word"), (None, "no id"), (8, "a " * 63)]
    rows.append((9, generate_text(9, 20_000)))
    docs = documents(spark, rows, start="mine", ids="mine")
    packed = pack_chunks(
        chunk_documents(docs, encoder, capacity=64), groups=3, capacity=64
    )
    chunks = packed.collect()
    expected = [
        (doc_id, start, len(ids), pack_token_ids(ids[start : start + 64]))
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids) for chunk in chunks
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert_contiguous(chunks, 64)

    sequences = {
        row[0]: row
        for row in assemble_sequences(packed, pad_id=7, capacity=64).collect()
    }
    for chunk in chunks:
        assert sequences[chunk.sequence_id].ids.startswith(chunk.ids, 4 * chunk.offset)
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else 64 - row.n_tokens
        assert row.ids[4 * row.n_tokens :] == pack_token_ids([7] * padding)


def test_empty_input_produces_no_chunks(spark, encoder):
    docs = documents(spark, [])
    assert pack_chunks(
        chunk_documents(docs, encoder), estimate_group_count(docs)
    ).isEmpty()
