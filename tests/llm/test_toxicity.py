"""Tests for the toxicity models. All texts, including the insults, are synthetic."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm.calibration import calibrate, sigmoid
from threadtone.llm.class_models import MAX_BROADCAST_KEYS, with_margins
from threadtone.llm.kneser_ney import (
    DISCOUNT,
    SYMBOLS,
    TRIGRAMS,
    encode_words,
    interpolate,
    shared_backoff,
    word_grams,
)
from threadtone.llm.toxicity import score_toxicity, train_toxicity
from threadtone.runtime import create_small_dataframe

INSULTS = "you wretched jerk, you worthless churl"


def labels(spark, pairs):
    rows = ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs)
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


def sample_text(n):
    """Generate text ``n``. Every third text has a toxic stem or a toxic phrase of common words."""
    # Every character 5-gram of the toxic stem is also common in the non-toxic stems.
    stem = ["quizwoxy", "quizwoch", "vaizwoxy"][n % 3]
    suffixed = [stem + suffix for suffix in generate_text(f"ending{n}", 4).split()]
    words = generate_text(n, 40).split()
    phrase = "nobody would miss you if you were gone".split()
    if n % 6 == 3:
        return " ".join(words[:20] + phrase + words[20:])
    words += suffixed if n % 6 < 3 else phrase
    return " ".join(Random(n).sample(words, len(words)))


@pytest.fixture(scope="module")
def trained(spark):
    examples = [(sample_text(n), int(n % 3 == 0)) for n in range(300)]
    texts, toxic = map(enumerate, zip(*examples))
    return (
        train_toxicity(documents(spark, texts).repartition(3), labels(spark, toxic)),
        examples,
    )


def extract_ngrams(text):
    return word_grams(encode_words(pa.array([text]))[0])[0]


def test_each_class_model_is_a_distribution_with_shared_backoff():
    backoff = shared_backoff(
        np.bincount(extract_ngrams("ab xy") % TRIGRAMS, minlength=TRIGRAMS)
    )
    backoff = backoff.reshape(-1, SYMBOLS)
    assert np.allclose(backoff.sum(axis=1), 1) and backoff.min() > 0
    x, y = divmod(extract_ngrams("xy")[1], SYMBOLS)
    # This context is unseen in the first class, so only the shared backoff contributes.
    first = interpolate(np.zeros(SYMBOLS), 0, 0, backoff[x])
    second = interpolate(np.eye(SYMBOLS)[y], 1, 1, backoff[x])
    assert (first.sum(), second.sum()) == pytest.approx((1, 1))
    assert second[y] == pytest.approx(1 - DISCOUNT + DISCOUNT * first[y])
    assert first[y] > 0.25


def test_encode_words_splits_on_punctuation_and_symbols_and_ignores_case():
    words, codes, rows = encode_words(pa.array(["«Да»—да, ab", "", " ", "AB😀нет"]))
    assert (len(words), list(codes), list(rows)) == (
        3,
        [0, 0, 1, 1, 2],
        [0, 0, 0, 3, 3],
    )


def test_margins_match_brute_force_with_and_without_broadcast(spark, trained):
    model, examples = trained
    texts = [sample_text(n) for n in range(1000, 1012)] + [
        examples[0][0],
        "",
        "zzz",
        "you",
    ] * 2
    docs = documents(spark, enumerate(texts), _digest="mine")
    expected = brute_force.toxicity_margins(examples, texts)
    for broadcast_keys in (MAX_BROADCAST_KEYS, 0):
        actual = with_margins(docs, model.models, "margin", broadcast_keys).drop("text")
        assert_rows(actual, [(n, "mine", margin) for n, margin in enumerate(expected)])


def test_flags_toxic_phrases_and_stems_with_unseen_suffixes(spark, trained):
    unseen = documents(spark, [(n, sample_text(n)) for n in range(6000, 6600)])
    flagged = score_toxicity(unseen, trained[0]).filter("predicted = 1").collect()
    by_kind = Counter(row.doc_id % 6 for row in flagged)
    assert by_kind.pop(0) >= 95 and by_kind.pop(3) >= 95 and by_kind.total() <= 4


def test_downsampling_preserves_class_prior(spark):
    docs = documents(spark, [(n, "all alike") for n in range(1000)])
    labels_df = labels(spark, [(n, int(n < 100)) for n in range(1000)])
    model = train_toxicity(docs, labels_df, max_documents_per_class=100)
    assert score_toxicity(docs, model).first().score == pytest.approx(0.1)


def test_calibration_recovers_a_known_curve():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    curve = calibrate(margins, rng.random(20_000) < sigmoid(2 * margins - 1))
    assert (curve.slope, curve.intercept) == pytest.approx((2, -1), abs=0.1)


def test_scores_depend_only_on_full_text(spark):
    training = [
        (n, f"{generate_text(n, 60)} {INSULTS * (n % 5 == 0)}") for n in range(300)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, [*training, training[0], (7, None)])
    model = train_toxicity(docs, labels(spark, label_rows))

    long_text = generate_text("long", 50_000)
    clean = [generate_text("new", 60), long_text, None, ""]
    toxic = [
        f"{generate_text('new', 60)} {INSULTS.upper()}",
        f"{long_text} {INSULTS * 1000}",
    ]
    rows = [(None, text) for text in clean + toxic + EDGE_CASE_TEXTS] * 2
    scored = score_toxicity(
        documents(spark, rows, score="old", lang="xx"), model
    ).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.lang for row in scored
    )
    assert len({(row.text, row.score) for row in scored}) == len(
        {text for _, text in rows}
    )
    predicted = {row.text: row.predicted for row in scored}
    assert [predicted[text] for text in clean + toxic] == [0, 0, 0, 0, 1, 1]


@pytest.mark.parametrize("known", [[], [(n, 0) for n in range(9)]])
def test_flags_nothing_without_toxic_labels(spark, known):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(9)])
    model = train_toxicity(docs, labels(spark, known))
    (row,) = (
        score_toxicity(docs, model).select("score", "predicted").distinct().collect()
    )
    assert row.predicted == 0
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_training_on_empty_table_returns_constant_model(spark):
    assert (
        train_toxicity(documents(spark, []), labels(spark, [(1, 1)])).calibration.slope
        == 0
    )


def test_training_on_texts_without_words_returns_constant_model(spark):
    docs = documents(spark, [(1, None), (2, "?!")])
    assert train_toxicity(docs, labels(spark, [(1, 1), (2, 0)])).calibration.slope == 0
