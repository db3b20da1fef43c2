"""Tests for cleaning, n-grams and term lookups. All texts, even malformed ones, are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.checks import assert_matches_sql
from tests.forum import comment, make_comments_df, write_archive
from threadtone.functions.term_index import TermIndex, _Lookup, _rebatch_by_bytes
from threadtone.functions.text import TextOptions
from threadtone.operators.text import sanitize, with_clean_text, with_terms
from threadtone.plans import text as plans

# Each case holds an input text and its expected parsed view, bigrams and trigrams.
CASES = [
    (
        "A fox, blue sky now.",
        "a fox , blue sky now .",
        "a_fox blue_sky sky_now",
        "blue_sky_now",
    ),
    ("What?! No...", "what ? ! no . . .", "", ""),
    ("pi is 3.14 ok", "pi is 314 . ok", "pi_is is_314", "pi_is_314"),
    ("the U.S.A. won", "the usa . won", "the_usa", ""),
    ("pay 1,000.50 now", "pay 1000.50 , now", "", ""),
    (",.a!,", "a! , .", "", ""),
    (
        "see [the docs](https://a.b/c). Go",
        "see the docs . go",
        "see_the the_docs",
        "see_the_docs",
    ),
    (
        "[docs](http://a.b), then go",
        "docs then go",
        "docs_then then_go",
        "docs_then_go",
    ),
    ("HTTP://A", "http//a :", "", ""),
    ("go www.a.com now", "go wwwacom . now", "go_wwwacom", ""),
    ("/r/news /u/bob", "r/news /u/bob", "r/news_/u/bob", ""),
    ("and/or /r/news", "andor /r/news", "andor_/r/news", ""),
    ("left/right", "leftright", "", ""),
    ("a/r /s", "a/r /s", "a/r_/s", ""),
    ("it's well-known: 50% #1", "it's well-known : 50 1", "it's_well-known 50_1", ""),
    ("a &amp; b", "a amp ; b", "a_amp", ""),
    ("a & b", "a b", "a_b", ""),
    ("one\\ntwo", "one two", "one_two", ""),
    ("end.\nNext one", "end . next one", "next_one", ""),
    ("a\tb\u00a0\u2028c", "a b c", "a_b b_c", "a_b_c"),
    ("a\u200bb\x1fc", "a\u200bb\x1fc", "", ""),
    ("ÉTÉ ΟΔΟΣ", "été οδος", "été_οδος", ""),
    ("  ", "", "", ""),
    ("", "", "", ""),
    (None, None, None, None),
]

CHARACTERS = "aB_'|+[]()&#\\/.,!?;: \n\té🙂\u2003"
FRAGMENTS = [*CHARACTERS, "  ", "\\n", "/r", "/u", "http://", "https://", ")."]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)


def make_comments_from_texts(spark, texts):
    return make_comments_df(
        spark, *(comment(str(i), text) for i, text in enumerate(texts))
    )


def make_terms_df(spark, texts, options):
    return with_terms(
        with_clean_text(make_comments_from_texts(spark, texts), "body", options),
        options,
    )


@pytest.fixture(scope="module")
def views(spark):
    sanitized_df = sanitize(
        make_comments_from_texts(spark, [case[0] for case in CASES])
    )
    return {row.body: row for row in sanitized_df.collect()}


@pytest.mark.parametrize(("text", "parsed", "bigrams", "trigrams"), CASES)
def test_sanitize_produces_expected_views(views, text, parsed, bigrams, trigrams):
    row = views[text]
    assert (row.parsed, row.bigrams, row.trigrams) == (parsed, bigrams, trigrams)
    expected_unigrams = parsed and " ".join(
        t for t in parsed.split(" ") if not set(t) & set("!?;:.,")
    )
    assert row.unigrams == expected_unigrams


def test_term_bag_contains_all_four_views_in_order(spark):
    term_bags = [
        row.terms
        for row in make_terms_df(spark, ["Red fox, go", None], TextOptions()).collect()
    ]
    assert term_bags == ["red fox , go red fox go red_fox".split(), []]


def test_raw_whitespace_keeps_line_breaks_inside_tokens(spark):
    terms = (
        make_terms_df(spark, ["end.\nNext one"], TextOptions(raw_whitespace=True))
        .first()
        .terms
    )
    assert terms == "end next . one end next one".split()


def test_unknown_view_raises():
    with pytest.raises(ValueError):
        TextOptions(views=("fourgrams",))


def test_long_texts_are_not_truncated(spark):
    texts = ["ab " * 100_000, "!" * 100_000, "a.b," * 50_000]
    sizes = (
        make_terms_df(spark, texts, TextOptions()).selectExpr("size(terms)").collect()
    )
    assert [size for (size,) in sizes] == [400_000 - 3, 100_000, 2]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXTS, min_size=60, max_size=60))
def test_random_texts_match_reference_sql(spark, tmp_path_factory, texts):
    comments = [comment(str(i), text) for i, text in enumerate(texts)]
    folder = write_archive(tmp_path_factory.mktemp("texts"), forum_comments=comments)
    assert_matches_sql(
        plans.sanitize_comments(spark, folder), folder, plans.SANITIZE_COMMENTS_SQL
    )
    raw_terms_df = plans.term_bag_raw_whitespace(spark, folder)
    assert_matches_sql(raw_terms_df, folder, plans.TERM_BAG_RAW_WHITESPACE_SQL)


@pytest.mark.parametrize(
    "options",
    [
        TextOptions(),
        TextOptions(raw_whitespace=True),
        TextOptions(("unigrams", "bigrams")),
    ],
)
@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(st.none() | TEXTS, min_size=60, max_size=60))
def test_term_index_counts_match_term_bag(spark, options, texts):
    terms_df = make_terms_df(spark, texts, options)
    vocabulary = sorted({term for row in terms_df.collect() for term in row.terms})[::2]
    index = TermIndex(spark, pa.chunked_array([vocabulary], pa.string()), options)
    for terms, vector, sizes in terms_df.select(
        "terms", index.counts("clean_text"), index.sizes("clean_text")
    ).collect():
        expected = Counter(term for term in terms if term in vocabulary)
        assert {
            vocabulary[i]: n for i, n in zip(vector.indices, vector.values)
        } == expected
        assert tuple(sizes) == (len(terms), expected.total())


def test_batch_size_stays_bounded_with_large_vocabulary(spark):
    terms = pa.chunked_array([[f"w{n}" for n in range(1 << 18)]])
    texts_df = spark.range(6_000, numPartitions=1).selectExpr(
        "repeat('w7 ', 333) AS text"
    )

    def measure_batch_bytes(lookup, batch):
        return pa.array([batch.nbytes] * len(batch))

    batch_bytes_col = TermIndex(spark, terms, TextOptions())._apply(
        measure_batch_bytes, "text", "bigint"
    )
    sizes = [size for (size,) in texts_df.select(batch_bytes_col).collect()]
    assert len(sizes) == 6_000 and max(sizes) < 1_100_000


@given(st.lists(st.lists(st.none() | st.text(max_size=60), max_size=20), max_size=6))
@settings(deadline=None, database=None, derandomize=True)
def test_rebatching_preserves_texts_and_order(batches):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("threadtone.functions.term_index._LOT_BYTES", 40)
        rebatched = [
            batch.to_pylist()
            for batch in _rebatch_by_bytes(
                pa.array(texts, pa.string()) for texts in batches
            )
        ]
    assert sum(rebatched, []) == sum(batches, []) and all(rebatched)
    sizes_by_batch = [
        [len((text or "").encode()) + 8 for text in batch] for batch in rebatched
    ]
    assert all(sum(sizes[:-1]) < 40 for sizes in sizes_by_batch) and all(
        sum(sizes) >= 40 for sizes in sizes_by_batch[:-1]
    )


@pytest.mark.parametrize(
    "options",
    [TextOptions(), TextOptions(("unigrams",)), TextOptions(("unigrams", "bigrams"))],
)
def test_batch_lookup_hashes_only_candidate_terms(spark, monkeypatch, options):
    terms = pa.chunked_array([[f"w{n}" for n in range(1 << 18)]])
    lookup = _Lookup(*TermIndex(spark, terms, options)._shared.value)
    value_set_sizes = []
    original_index_in = pc.index_in

    def spy_index_in(values, value_set):
        value_set_sizes.append(len(value_set))
        return original_index_in(values, value_set=value_set)

    monkeypatch.setattr(pc, "index_in", spy_index_in)
    row_indices, term_indices = lookup.known_entries(
        pa.array(["w7 other", None, "w200000"])
    )
    assert set(zip(row_indices, term_indices)) == {(0, 7), (2, 200_000)}
    assert max(value_set_sizes) < 10


def test_distinguishes_terms_with_same_prefix_and_suffix(spark):
    known_term, colliding_term, unknown_term = (
        f"{'a' * 9}{middle}{'z' * 9}" for middle in "123"
    )
    index = TermIndex(
        spark,
        pa.chunked_array([["b", known_term, colliding_term]]),
        TextOptions(("unigrams",)),
    )
    assert list(_Lookup(*index._shared.value).candidates(pa.array([unknown_term]))) == [
        1,
        2,
    ]
    texts_df = spark.createDataFrame(
        [(f"{known_term} {unknown_term}",), (unknown_term,), ("",)], "text string"
    )
    sizes = texts_df.select(index.sizes("text")).collect()
    assert [tuple(size) for (size,) in sizes] == [(2, 1), (1, 0), (0, 0)]


@pytest.mark.parametrize("terms", [[], [""], ["é", "so_it"]])
def test_empty_vocabularies_and_empty_batches_have_no_candidates(spark, terms):
    index = TermIndex(spark, pa.chunked_array([terms], pa.string()), TextOptions())
    lookup = _Lookup(*index._shared.value)
    assert not len(lookup.candidates(pa.array([], pa.string())))
    for texts in ([None], ["", " "], ["other words"]):
        row_indices, term_indices = lookup.known_entries(pa.array(texts, pa.string()))
        assert len(row_indices) == len(term_indices) == 0
