"""Tests for the quality rule cascade. All texts are synthetic, some deliberately low quality."""

from pyspark.sql import functions as F

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm.quality import (
    apply_quality_rules,
    order_rules,
    plan_cascade,
    with_quality_metrics,
)

GOOD_TEXT = generate_text(1, 80)
LOW_QUALITY_TEXTS = {
    "too_short": "just a few words",
    "repetitive": f"{GOOD_TEXT} {'buy it now or never ' * 8}",
    "symbols": GOOD_TEXT.replace(" ", " | "),
    "shouting": GOOD_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1100))),
    "copied_lines": "\n".join(
        f"{w}{n}\nhome\nhome\nhome" for n, w in enumerate(GOOD_TEXT.split())
    ),
}


def test_quality_metrics_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        "a " * 5,
        "a " * 6,
        "a b c d e\na b c d e\n \n ",
    ]
    texts += [f"{generate_text(2, 60_000)} {GOOD_TEXT} x {GOOD_TEXT}"]
    metrics = with_quality_metrics(
        documents(spark, enumerate(texts), n_words="old")
    ).drop("text")
    assert_rows(
        metrics,
        [(n, *brute_force.quality_counts(text)) for n, text in enumerate(texts)],
    )


def test_evaluates_each_row_independently_and_preserves_extra_columns(spark):
    rows = [
        (1, GOOD_TEXT),
        (1, GOOD_TEXT),
        (None, GOOD_TEXT),
        (2, None),
        (3, ""),
        *enumerate(LOW_QUALITY_TEXTS.values(), 4),
    ]
    result = apply_quality_rules(documents(spark, rows, KEPT="old", **{"a.b": "mine"}))
    assert result.columns == ["doc_id", "text", "a.b", "kept", "rejected_by"]
    reasons = [None, None, None, "too_short", "too_short", *LOW_QUALITY_TEXTS]
    assert_rows(
        result,
        [(*row, "mine", not reason, reason) for row, reason in zip(rows, reasons)],
    )


def test_empty_input_produces_no_rows(spark):
    assert_rows(apply_quality_rules(documents(spark, [])), [])


def test_rules_are_ordered_by_marginal_rejections_per_unit_cost():
    costs = {"slow": 10.0, "quick": 1.0, "echo": 1.5, "idle": 2.0}
    outcomes = [
        dict(slow=n < 8, quick=n < 2, echo=n < 2, idle=False) for n in range(10)
    ]
    steps = [(step.rule, step.rejected_share) for step in order_rules(costs, outcomes)]
    assert steps == [("quick", 0.2), ("slow", 0.75), ("echo", 0.0), ("idle", 0.0)]


def test_timing_noise_does_not_reorder_nearly_tied_rules():
    outcomes = [dict(b=n == 0, a=n == 1) for n in range(10)]
    for noise in (0.9, 1.0, 1.1):
        assert [
            step.rule for step in order_rules({"b": noise, "a": 1.0}, outcomes)
        ] == ["a", "b"]


def test_rejection_short_circuits_later_rules(spark):
    docs = spark.range(2000).select(
        F.col("id").alias("doc_id"), F.lit("x").alias("text")
    )
    is_outside_sample = F.input_file_name() == ""
    rules = {
        "fails": F.when(is_outside_sample, F.raise_error("reached")).cast("boolean")
    }
    rules["rejects_all"] = F.col("text") == "x"
    assert [step.rule for step in plan_cascade(docs, rules)] == ["rejects_all", "fails"]
    assert apply_quality_rules(docs, rules).filter("NOT kept").count() == 2000
