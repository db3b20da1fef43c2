"""Vocabulary selection and term statistics for the classifiers.

The input is a table of examples (see ``operators.labels.labeled_examples``) with ``clean_text``.
Every labelled row counts as a document, so each example has weight ``n``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadtone.functions.dates import utc_month
from threadtone.functions.polarity import POLARITIES, explode_polarities
from threadtone.functions.stats import chi_square, odds_ratio
from threadtone.functions.term_index import MAX_INDEXED_TERMS, TermIndex
from threadtone.functions.text import DEFAULT_TEXT, TextOptions
from threadtone.operators.ngrams import MIN_SUPPORT
from threadtone.operators.ranking import with_running_totals
from threadtone.operators.tallies import COUNT_COLUMNS, roll_up
from threadtone.operators.text import (
    explode_with_first_flag,
    explode_term_counts,
    with_clean_text,
    with_terms,
)
from threadtone.runtime import materialize

# Maximum number of terms in a vocabulary.
MAX_VOCABULARY_SIZE = 1 << 18


def term_statistics(
    examples: DataFrame, *keys: str, options: TextOptions = DEFAULT_TEXT
) -> DataFrame:
    """Compute document and term frequencies, grouped by ``keys`` and ``term``.

    ``doc_freq`` counts the labelled rows containing the term, ``pos_freq`` and ``neg_freq`` count
    the positive and negative ones, and ``term_count`` is the total number of occurrences.
    """
    tokenized = with_terms(examples, options).select(*keys, *COUNT_COLUMNS, "terms")
    is_first = F.col("is_first").cast("int")
    return (
        explode_with_first_flag(tokenized, "terms", "term")
        .groupBy(*keys, "term")
        .agg(
            F.sum(is_first * F.col("n")).alias("doc_freq"),
            F.sum("n").alias("term_count"),
            *(F.sum(is_first * F.col(f"n_{p}")).alias(f"{p}_freq") for p in POLARITIES),
        )
    )


def sum_statistics(statistics: DataFrame) -> DataFrame:
    """Sum each term's ``doc_freq`` and ``term_count`` over disjoint sets of labelled rows."""
    return statistics.groupBy("term").agg(
        *(F.sum(c).alias(c) for c in ("doc_freq", "term_count"))
    )


def select_vocabulary(
    statistics: DataFrame,
    min_support: int = MIN_SUPPORT,
    capacity: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Select the terms that appear in at least ``min_support`` documents.

    If more than ``capacity`` qualify, keep the most frequent, breaking ties by ascending term.
    """
    candidates = materialize(statistics.filter(F.col("doc_freq") >= min_support))
    if candidates.count() <= capacity:
        return candidates
    order = [F.desc("term_count"), F.asc("term")]
    ranked = with_running_totals(candidates, [], order, {"terms": F.lit(1)})
    return ranked.filter(F.col("running_terms") <= capacity).select(candidates.columns)


def fit_vocabulary(
    examples: DataFrame,
    options: TextOptions = DEFAULT_TEXT,
    min_support: int = MIN_SUPPORT,
) -> DataFrame:
    """Fit a vocabulary and return its ``term``, ``doc_freq`` and ``term_count`` columns."""
    statistics = term_statistics(examples, options=options)
    return select_vocabulary(
        statistics.select("term", "doc_freq", "term_count"), min_support
    )


def index_vocabulary(
    vocabulary: DataFrame, options: TextOptions = DEFAULT_TEXT
) -> TermIndex:
    """Broadcast a vocabulary sorted by code point. Its size limit makes it safe to broadcast."""
    terms = (
        vocabulary.select("term").limit(MAX_INDEXED_TERMS + 1).toArrow().sort_by("term")
    )
    return TermIndex(vocabulary.sparkSession, terms["term"], options)


def count_terms(comments: DataFrame, index: TermIndex) -> DataFrame:
    """Return ``id``, ``term`` and count ``n`` for each in-vocabulary term of each comment row."""
    cleaned = with_clean_text(comments, "body", index.options)
    return explode_term_counts(cleaned, index).select("id", "term", "n")


def coverage_by_month(comments: DataFrame, index: TermIndex) -> DataFrame:
    """Compute monthly vocabulary coverage and count comments with no in-vocabulary terms."""
    term_counts = with_clean_text(comments, "body", index.options).select(
        utc_month().alias("month"), F.inline(F.array(index.sizes("clean_text")))
    )
    return term_counts.groupBy("month").agg(
        F.count("*").alias("n"),
        F.sum("entries").alias("n_terms"),
        F.sum("known").alias("known_terms"),
        F.try_divide(F.sum("known"), F.sum("entries")).alias("coverage"),
        F.count_if(F.col("known") == 0).alias("n_blind"),
    )


def label_association(examples: DataFrame) -> DataFrame:
    """Compute the chi-square statistic and odds ratio for each polarity and vocabulary term."""
    totals = roll_up(examples).select("n", explode_polarities(n_target="n_{}"))
    contingency = (
        select_vocabulary(term_statistics(examples))
        .select("term", "doc_freq", explode_polarities(with_target="{}_freq"))
        .withColumn("without_target", F.col("doc_freq") - F.col("with_target"))
        .join(F.broadcast(totals), "polarity")
    )
    a = F.col("with_target")
    b = F.col("without_target")
    c = F.col("n_target") - a
    d = F.col("n") - F.col("n_target") - b
    return contingency.select(
        "polarity",
        "term",
        a,
        b,
        chi_square(a, b, c, d).alias("chi_square"),
        odds_ratio(a, b, c, d).alias("odds_ratio"),
    )
