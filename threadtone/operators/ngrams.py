"""Exact word and n-gram statistics.

N-grams are pre-aggregated in the task that cleans the text, so even the most frequent word shuffles
only one row per task. The aggregation holds all its distinct n-grams in memory, so the number of
tasks on both sides of the shuffle scales with the amount of text.
"""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.functions import text
from threadtone.functions.dates import format_month, utc_day
from threadtone.operators.ranking import top_per_group
from threadtone.operators.tallies import COUNT_COLUMNS, rates_by, tally_by_comment
from threadtone.operators.text import (
    explode_entries,
    explode_with_first_flag,
    gram_lists,
    with_clean_text,
    with_views,
)

# Minimum number of comments that must contain an n-gram for it to be reported or used in training.
MIN_SUPPORT = 10

# Target amount of text per task. Its n-gram counts take roughly 50 times as much memory, and every
# core of an executor needs that much concurrently.
_TEXT_BYTES_PER_TASK = 4 << 20


def ngram_counts(comments: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Compute document frequency and total occurrences per ``gram_size`` and ``gram``."""
    batched_df, num_partitions = _partition_into_batches(comments)
    ngram_arrays = with_views(with_clean_text(batched_df)).select("lot", gram_lists())
    return (
        explode_with_first_flag(ngram_arrays, "grams", "gram")
        .groupBy("lot", "gram_size", "gram")
        .agg(
            F.count_if("is_first").alias("doc_freq"), F.count("*").alias("occurrences")
        )
        .repartition(num_partitions, "gram")
        .groupBy("gram_size", "gram")
        .agg(
            F.sum("doc_freq").alias("doc_freq"),
            F.sum("occurrences").alias("occurrences"),
        )
        .filter(F.col("doc_freq") >= min_support)
    )


def trending_ngrams(
    comments: DataFrame, places: int = 20, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Return each month's top ``places`` n-grams by month-over-month growth.

    N-grams are ranked by ``doc_freq / (prev_doc_freq + 1)``; ``lift`` normalizes that ratio for the
    change in comment volume. A month is omitted if the previous calendar month has no comments.
    """
    dated_df = comments.withColumn("start", F.trunc(utc_day(), "month")).dropna(
        subset=["start"]
    )
    distinct_ngrams = F.array_distinct(F.concat(*text.GRAM_VIEWS))
    batched_df, num_partitions = _partition_into_batches(dated_df)
    ngram_arrays = with_views(with_clean_text(batched_df)).select(
        "lot", "start", distinct_ngrams.alias("grams")
    )

    ngram_window = Window.partitionBy("gram").orderBy("start")
    is_consecutive_month = F.lag("start").over(ngram_window) == F.add_months(
        "start", -1
    )
    prev_doc_freq = F.when(
        is_consecutive_month, F.lag("doc_freq").over(ngram_window)
    ).otherwise(0)
    candidates = (
        explode_entries(ngram_arrays, "grams", "gram")
        .groupBy("lot", "start", "gram")
        .agg(F.count("*").alias("doc_freq"))
        .repartition(num_partitions, "gram")
        .groupBy("start", "gram")
        .agg(F.sum("doc_freq").alias("doc_freq"))
        .withColumn("prev_doc_freq", prev_doc_freq)
        .filter(F.col("doc_freq") >= min_support)
        .withColumn("rise", F.col("doc_freq") / (F.col("prev_doc_freq") + 1))
    )
    order_by = [F.desc("rise"), F.desc("doc_freq"), F.asc("gram")]

    monthly_counts = dated_df.groupBy("start").agg(F.count("*").alias("size"))
    prev_month_counts = monthly_counts.selectExpr(
        "add_months(start, 1) AS start", "size AS prev_size"
    )
    return (
        top_per_group(candidates, ["start"], order_by, places)
        .join(monthly_counts.join(prev_month_counts, "start"), "start")
        .select(
            format_month(F.col("start")).alias("month"),
            "place",
            "gram",
            "doc_freq",
            "prev_doc_freq",
            (F.col("rise") * F.col("prev_size") / F.col("size")).alias("lift"),
        )
    )


def rates_by_word(
    flagged: DataFrame, submissions: DataFrame, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute rates over the scored rows containing each word, counting a word once per row."""
    tokens = F.array_distinct(text.split_tokens(F.col("clean_text")))
    comment_tokens = tally_by_comment(flagged, submissions).select(
        *COUNT_COLUMNS, tokens.alias("words")
    )
    token_rates = rates_by(explode_entries(comment_tokens, "words", "word"), "word")
    return token_rates.filter(
        (F.col("n") >= min_support) & ~F.col("word").rlike(text.MARK_PATTERN)
    )


def _partition_into_batches(comments: DataFrame) -> tuple[DataFrame, int]:
    """Hash comments into one partition per batch (``lot``); also return the partition count."""
    parallelism = comments.sparkSession.sparkContext.defaultParallelism
    total_bytes = comments.agg(F.sum(F.octet_length("body"))).first()[0] or 1
    num_partitions = parallelism * ceil(
        total_bytes / _TEXT_BYTES_PER_TASK / parallelism
    )
    batch_id = F.pmod(F.xxhash64("id", "body"), F.lit(num_partitions)).cast("int")
    return (
        comments.withColumn("lot", batch_id).repartitionById(num_partitions, "lot"),
        num_partitions,
    )
