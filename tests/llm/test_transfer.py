from itertools import count
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.checks import assert_rows
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from threadtone.llm.alignment import align_tokens
from threadtone.llm.frames import materialize
from threadtone.llm.queries import load_tokenizer_pair
from threadtone.llm.transfer import transfer_token_values

TEXTS = [
    *EDGE_CASE_TEXTS,
    "lost ▁ mark",
    generate_text("long", 20_000),
    generate_text(1, 30),
    generate_text(1, 30),
]


@pytest.fixture(scope="module")
def aligned(spark):
    rows = [(n // 2 or None, text) for n, text in enumerate(TEXTS)]
    docs = documents(spark, rows, carried="old", numbers="mine")
    return materialize(align_tokens(docs.coalesce(1), load_tokenizer_pair(spark)))


def naive_transfer(groups, source_side, how):
    """Compute the expected transfer when source token n has value n (null for multiples of 5)."""
    positions, transferred = count(), []
    for group in groups:
        source_values = [n for _, n in zip(group[source_side], positions) if n % 5]
        num_targets = len(group[1 - source_side])
        aggregate = {
            "share": lambda xs: sum(xs) / num_targets,
            "mean": mean,
            "max": max,
        }[how]
        transferred += [
            aggregate(source_values) if source_values else None
        ] * num_targets
    return transferred


@pytest.mark.parametrize(
    ("source", "how"), [("a", "share"), ("b", "mean"), ("b", "max")]
)
def test_transferred_values_match_brute_force(aligned, plain_tokenizers, source, how):
    zeros = F.array_repeat(F.lit(0), F.col(f"n_{source}").cast("int"))
    numbered = aligned.withColumn(
        "own", F.transform(zeros, lambda _, n: F.when(n % 5 > 0, n))
    )
    rows = transfer_token_values(numbered, "own", source, how).collect()
    assert [row.numbers for row in rows] == ["mine"] * len(TEXTS)
    for row in rows:
        groups = brute_force.token_groups(row.text, *plain_tokenizers)
        assert row.carried == naive_transfer(groups, "ab".index(source), how)


def test_array_length_mismatch_returns_null(aligned):
    arrays = F.array(
        F.array(F.lit(3)), F.array(F.lit(3), F.lit(4)), F.array(), F.lit(None)
    )
    df = aligned.withColumn("own", F.explode(arrays))
    for text, expected in [("word", [3.0]), ("", [])]:
        rows = transfer_token_values(df.filter(F.col("text") == text), "own").collect()
        assert [row.carried for row in rows if row.carried is not None] == [expected]
        assert len(rows) == 4


def test_handles_empty_table_and_rejects_unknown_aggregation(aligned):
    empty_df = aligned.withColumn("own", F.array(F.lit(1))).filter("n_a < 0")
    assert_rows(transfer_token_values(empty_df, "own"), [])
    with pytest.raises(ValueError):
        transfer_token_values(empty_df, "own", how="median")
