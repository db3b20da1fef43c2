"""Tests for secret scanning. All credentials here are fake and grant no access."""

import string
from dataclasses import replace
from random import Random

import numpy as np
import pytest

from tests.checks import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm.char_cnn import (
    _balanced_batches,
    init_network,
    loss_gradients,
    predict_margins,
)
from threadtone.llm.key_families import KEY_FAMILIES, NON_SECRET_TEMPLATES
from threadtone.llm.secret_model import _prepare_labelled_examples, train_secret_model
from threadtone.llm.secret_scan import label_by_rules, scan_secrets

HEX = "0123456789abcdef" * 2


def random_key(seed, alphabet=string.ascii_letters + string.digits, size=30):
    return "".join(Random(seed).choices(alphabet, k=size))


def harmless_value(seed):
    number = random_key(seed, string.digits, 16)
    email = f"{generate_text(seed, 1)}.{seed}@mail.example.org"
    ip_address = f"192.168.{seed % 99 + 100}.55"
    return [number, email, ip_address][seed % 3]


@pytest.fixture(scope="module")
def model(spark):
    values = [f"token={random_key(n, '0123456789abcdef', 20)}" for n in range(100)]
    values += map(harmless_value, range(200))
    texts = [
        f"{generate_text(n, 6)} {value} {generate_text(-n, 3)}"
        for n, value in enumerate(values)
    ]
    return train_secret_model(
        label_by_rules(documents(spark, enumerate([*texts, *EDGE_CASE_TEXTS])))
    )


def test_pattern_spans_use_code_point_offsets(spark, model):
    cases = {
        f"é😀 API_key\" :  '{HEX}'": [("assign", 16, 48), ("hex", 16, 48)],
        "passwd=abcdefgh secret=abcdefg": [("assign", 7, 15)],
        "token=token: abcdefghij": [],
        "ſecret=abcdefghij": [],
        f"AKIA{'X' * 12} AKIA{'X' * 11}": [("access", 0, 16)],
        f"{'f' * 32} {'f' * 31}": [("hex", 0, 32)],
        f"{'x ' * 500_000}{HEX}": [("hex", 1_000_000, 1_000_032)],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    docs = documents(
        spark, [(None, text) for text in cases] * 2, findings="old", kind="mine"
    )
    rows = scan_secrets(docs, replace(model, threshold=2)).collect()
    assert len(rows) == 2 * len(cases) and {row.kind for row in rows} == {"mine"}
    assert {
        row.text: [finding[:3] for finding in row.findings] for row in rows
    } == cases


def test_model_detects_unseen_keys_and_ignores_non_secrets(spark, model):
    seeds = range(500, 700)
    values = [*map(random_key, seeds), *map(harmless_value, seeds), "token=passphrase"]
    texts = (
        f"{generate_text(n, 5)} {value} {generate_text(n, 2)}"
        for n, value in enumerate(values)
    )
    docs = documents(spark, enumerate(texts))
    flagged_ids = {
        row.doc_id for row in scan_secrets(docs, model).collect() if row.findings
    }
    assert len(flagged_ids & set(range(200))) >= 190
    assert len(flagged_ids & set(range(200, 400))) <= 2
    assert 400 in flagged_ids


def test_detects_key_adjacent_to_pattern_match(spark, model):
    # Fake credentials.
    access_key = f"AKIA{'X' * 16}"
    secret_key = random_key(900, size=40)
    cases = {
        f"use {access_key}/{secret_key} here": [("access", 4, 24), ("learned", 25, 65)],
        f"use {HEX}.{secret_key} here": [("hex", 4, 36), ("learned", 37, 77)],
    }
    rows = scan_secrets(documents(spark, enumerate(cases)), model).collect()
    assert {
        row.text: [finding[:3] for finding in row.findings] for row in rows
    } == cases


def test_scores_all_fragments_outside_pattern_matches(spark, model):
    # Fake credentials. With a threshold of zero, every scored fragment becomes a finding.
    cases = {
        f"/up_{HEX}.x-{HEX}/down/": ["/up", "x", "down/"],
        f"Zz{HEX}Qq==": ["Zz", "Qq=="],
        "token=abcdefgh1@Rest": ["Rest"],
        f"{HEX}/{HEX}": [],
        HEX: [],
    }
    rows = scan_secrets(
        documents(spark, enumerate(cases)), replace(model, threshold=0)
    ).collect()
    fragments = {
        row.text: [
            row.text[start:end]
            for kind, start, end, _ in row.findings
            if kind == "learned"
        ]
        for row in rows
    }
    assert fragments == cases


def test_held_out_families_have_high_recall_and_low_false_positive_rate(model):
    recall, false_positive_rate = (
        np.mean([model.flagged_shares[name] for name in families])
        for families in (KEY_FAMILIES, NON_SECRET_TEMPLATES)
    )
    assert recall > 0.98 and false_positive_rate < 0.02


def test_trains_usable_model_on_corpus_without_findings(spark):
    empty_docs = documents(spark, [])
    model = train_secret_model(label_by_rules(empty_docs))
    assert scan_secrets(empty_docs, model).isEmpty()

    # These fake key formats do not appear in any training family.
    templates = ["tt.{}", "Key-{}-eu", "v2/{}", "X9_{}=="]
    keys = [templates[n % 4].format(random_key(n, size=24 + n % 9)) for n in range(100)]
    non_secrets = """
        XMLHttpRequest IMG_20190412.jpg getElementById NullPointerException iPhone12ProMax
        python3.11-minimal x86_64-linux-gnu UTF8StringBuilder README_v2.markdown JavaScriptCore
        WebGL2RenderingContext kubectl-v1.28.2 PostgreSQL15Server 2021-03-04T10
    """.split()
    docs = documents(
        spark,
        [(n, f"we then used {v} for it") for n, v in enumerate(keys + non_secrets)],
    )
    flagged_ids = {
        row.doc_id for row in scan_secrets(docs, model).collect() if row.findings
    }
    assert len(flagged_ids) >= 95 and max(flagged_ids) < len(keys)


def test_long_labelled_value_is_split_into_chunks(spark):
    rows = [
        ("x" * 99, "abc\ndefg", None, True),
        ("", "", "", True),
        (None, "no label", "", None),
    ]
    findings = spark.createDataFrame(rows, ["before", "value", "after", "is_secret"])
    chunks = [("x" * 20, chunk, "") for chunk in ("abc\nd", "efg")]
    assert_rows(
        _prepare_labelled_examples(findings, 5), [(*chunk, True) for chunk in chunks]
    )


def test_sharded_training_uses_all_findings_and_produces_accurate_model(spark):
    # Use a prime count so that no smaller sample can produce the same flagged rate.
    n_negatives = 4_999
    values = [
        random_key(n) if n < 20 else random_key(n, string.digits)
        for n in range(n_negatives)
    ]
    rows = [("see ", value, "", False) for value in values]
    findings = spark.createDataFrame(rows, ["before", "value", "after", "is_secret"])
    flagged_rates = train_secret_model(findings).flagged_shares
    n_flagged = flagged_rates["labelled_harmless"] * n_negatives
    assert 0 < n_flagged < 50 and n_flagged == pytest.approx(round(n_flagged), abs=1e-6)
    assert np.mean([flagged_rates[name] for name in KEY_FAMILIES]) > 0.98
    assert np.mean([flagged_rates[name] for name in NON_SECRET_TEMPLATES]) < 0.05


def test_balanced_batches_cover_every_example():
    labels = np.arange(40_001) % 10 == 0
    batches = _balanced_batches(labels, np.random.default_rng(0))
    assert (
        len(np.unique(batches)) == len(labels)
        and (labels[batches].mean(axis=1) == 0.5).all()
    )


def test_very_long_candidate_is_scored_as_one_finding(spark, model):
    (row,) = scan_secrets(documents(spark, [(1, HEX * 50_000)]), model).collect()
    ((kind, start, end, probability),) = row.findings
    assert (kind, start, end) == ("hex", 0, len(row.text)) and 0 <= probability <= 1


def test_gradients_match_finite_differences_and_predictions_are_batch_invariant(
    monkeypatch,
):
    monkeypatch.setattr("threadtone.llm.char_cnn._CHARACTERS_PER_SLICE", 7)
    rng = np.random.default_rng(0)
    network = init_network(rng)
    examples = [("key ", "aB3x", ""), ("", "hello", " é")]
    labels = np.array([True, False])
    unbatched_margins = [predict_margins(network, [example])[0] for example in examples]
    assert predict_margins(network, examples) == pytest.approx(unbatched_margins)

    def compute_loss(**weights):
        margins = predict_margins(network._replace(**weights), examples)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    for name, gradient in loss_gradients(network, examples, labels)._asdict().items():
        weights, step = getattr(network, name), 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(**{name: weights + step}) - compute_loss(
            **{name: weights - step}
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-3)
