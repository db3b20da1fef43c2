import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm.alignment import align_tokens, count_links, score_links
from threadtone.llm.frames import materialize
from threadtone.llm.queries import load_tokenizer_pair

SPACES = " \n\r\t\x1c\x85\xa0 ᠎    　﻿"
TEXT_FRAGMENTS = st.sampled_from(
    [*SPACES, " ", " ", "the", "'s", "42", ");", "à", "中", "😀", "<s>", "\0"]
)


@pytest.fixture(scope="module")
def pair(spark):
    return load_tokenizer_pair(spark)


@given(
    st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=300)
def test_cached_word_encoding_matches_full_text_encoding(pair, plain_tokenizers, texts):
    for text, *encodings in zip(texts, *pair.loaded().encode(pa.array(texts))):
        groups = brute_force.token_groups(text, *plain_tokenizers)
        for tokenizer_idx, ids in enumerate(encodings):
            assert ids.as_py() == [
                token_id for group in groups for token_id in group[tokenizer_idx]
            ]


def test_groups_and_counts_match_brute_force(spark, pair, plain_tokenizers):
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "lost ▁ mark",
        "</s><unk><0x41>",
        generate_text("long", 40_000),
    ]
    texts += [generate_text(n % 20, 30) for n in range(30)]
    rows = [(n // 2 or None, text) for n, text in enumerate(texts)]
    docs = documents(spark, rows, n_a="old", n_best="old", row="mine").repartition(3)
    aligned_df = materialize(align_tokens(docs, pair))
    scored_df = score_links(aligned_df, count_links(aligned_df))
    count_columns = "n_a", "n_b", "n_links", "n_best", "count_sum"
    expected = brute_force.alignments(texts, *plain_tokenizers)
    assert expected[0] == expected[1] == expected[8] == (0, 0, 0, 0, 0, "")
    assert_rows(
        scored_df.select("doc_id", "row", *count_columns, "groups"),
        [
            (doc_id, "mine", *alignment)
            for (doc_id, _), alignment in zip(rows, expected)
        ],
    )


def test_tied_pairs_are_all_best_and_unseen_pairs_count_zero(spark, pair):
    # Tokenizer B ends both texts with its newline token; A has a separate token for two newlines.
    counts_df = count_links(
        align_tokens(documents(spark, [(1, "a\n"), (2, "a\n\n")]), pair)
    )
    assert_rows(counts_df.select("count", "is_best"), [(2, True), (1, True), (1, True)])
    assert counts_df.select("b_id").distinct().count() == 2
    scored_df = score_links(
        align_tokens(documents(spark, [(3, "a cat")]), pair), counts_df
    )
    assert_rows(scored_df.select("n_links", "n_best", "count_sum"), [(2, 1, 2)])


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_tokens_produces_no_links(spark, pair, rows):
    aligned_df = align_tokens(documents(spark, rows), pair)
    scored_df = score_links(aligned_df, count_links(aligned_df))
    assert_rows(scored_df.select("count_sum", "groups"), [(0, "")] * len(rows))
