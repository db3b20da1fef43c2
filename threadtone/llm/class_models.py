"""Fit and apply Kneser-Ney language models for background and marked text classes.

Even marked texts are mostly background language, so the marked model interpolates each word's
probability, giving a small weight to its own counts and the rest to the background model. A text's
margin is its log-likelihood ratio under the two models, normalised by word count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.buffers import mix64, slice_by_bytes, split_batches
from threadtone.llm.frames import materialize, text_or_empty, unique_column_name
from threadtone.llm.kneser_ney import (
    CLASS_DISCOUNT,
    SYMBOLS,
    TRIGRAMS,
    Counts,
    Grams,
    shared_backoff,
    word_grams,
)
from threadtone.operators.joins import skew_safe_join

# Broadcast models with up to this many stored n-grams and contexts (40 bytes per key).
MAX_BROADCAST_KEYS = 1 << 22

# Pseudo-count added to each text's word count so that one n-gram cannot dominate a short text.
NEUTRAL_WORDS = 20

_BATCH_BYTES = 2 << 20
_MEASURES = ("kept", "total")


@dataclass(frozen=True)
class ClassModels:
    """Language models for the background and marked classes.

    Attributes:
        counts: Per-class discounted (``kept``) and raw (``total``) counts for each stored ``key``.
        endings: Observed character trigrams and their shared continuation counts.
        marked_share: Interpolation weight of the marked class in each word's probability.
    """

    counts: DataFrame
    endings: tuple[np.ndarray, np.ndarray]
    marked_share: float


def fit_class_models(
    examples: DataFrame, n_folds: int, marked_share: float
) -> list[ClassModels]:
    """Fit models of ``text`` by ``marked``, holding out each ``fold`` in turn, then on all data.

    Word trigrams count once per text. Each lower order uses continuation counts: the number of
    distinct next-order n-grams with that suffix. Character n-grams sum the counts discounted from
    the words that contain them.
    """
    model_classes = [
        (model, marked) for model in range(n_folds + 1) for marked in (False, True)
    ]
    count_cols = [f"n_{model}_{marked:d}" for model, marked in model_classes]
    word, prev1, prev2 = map(F.col, ("word", "near", "far"))

    def map_counts(func: Callable[[Column], Column]) -> list[Column]:
        return [func(F.col(name)).alias(name) for name in count_cols]

    count_aggs = (
        F.count_if((F.col("fold") != model) & (F.col("marked") == marked)).alias(name)
        for name, (model, marked) in zip(count_cols, model_classes)
    )
    continuation_aggs = map_counts(lambda count: F.count_if(count > 0))
    trigrams = materialize(
        _word_trigrams(examples).groupBy(word, prev1, prev2).agg(*count_aggs)
    )
    bigrams = materialize(trigrams.groupBy(word, prev1).agg(*continuation_aggs))
    unigrams = materialize(bigrams.groupBy(word).agg(*continuation_aggs))
    discounts = unigrams.select(
        word, *map_counts(lambda count: F.least(count, F.lit(CLASS_DISCOUNT)))
    )
    char_ngrams = materialize(
        _count_char_ngrams(discounts, examples).groupBy("gram").agg(*map_counts(F.sum))
    )

    ngram = F.col("gram")
    trigram_context = prev1.bitwiseXOR(prev2)
    orders = [
        (trigrams, word.bitwiseXOR(trigram_context), trigram_context),
        (bigrams, word.bitwiseXOR(prev1), prev1),
        (unigrams, word, F.lit(0)),
        (char_ngrams, ngram, F.bitwise_not(F.expr(f"gram div {SYMBOLS}"))),
    ]
    keyed = (
        df.select(key.alias("gram"), ctx.alias("context"), *count_cols)
        for df, key, ctx in orders
    )
    all_counts = materialize(_discount(reduce(DataFrame.union, keyed), count_cols))
    cols_by_model = list(zip(count_cols[::2], count_cols[1::2]))
    suffix_aggs = (F.count_if(F.greatest(*cols) > 0) for cols in cols_by_model)
    suffixes, *suffix_counts = (
        char_ngrams.groupBy(ngram % TRIGRAMS).agg(*suffix_aggs).toArrow().columns
    )

    def build_models(
        cols: tuple[str, str], continuations: pa.ChunkedArray
    ) -> ClassModels:
        measures = (
            F.array(*(f"{kind}_{name}" for name in cols)).alias(kind)
            for kind in _MEASURES
        )
        counts = all_counts.select("key", *measures).where(F.array_max("kept") > 0)
        return ClassModels(
            counts, (suffixes.to_numpy(), continuations.to_numpy()), marked_share
        )

    return list(map(build_models, cols_by_model, suffix_counts))


def with_margins(
    docs: DataFrame,
    models: ClassModels,
    output_col: str,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add each text's margin as ``output_col``. Use a join for models above ``broadcast_keys``."""
    sc = docs.sparkSession.sparkContext
    weight = models.marked_share
    backoff_broadcast = sc.broadcast({"endings": models.endings})

    def score_texts(texts: pa.Array, counts: Counts) -> np.ndarray:
        ngrams = Grams(texts)
        state = backoff_broadcast.value
        if "backoff" not in state:
            state["backoff"] = shared_backoff(np.bincount(*state["endings"], TRIGRAMS))
        background_logp, marked_logp = ngrams.log_probabilities(
            counts, state["backoff"]
        )
        log_ratios = np.logaddexp(
            np.log1p(-weight), np.log(weight) + marked_logp - background_logp
        )
        lengths = np.bincount(ngrams.rows, minlength=len(texts))
        return np.bincount(ngrams.rows, log_ratios, len(texts)) / (
            lengths + NEUTRAL_WORDS
        )

    if models.counts.count() > broadcast_keys:
        return _with_margins_by_join(
            docs.drop(output_col), models.counts, score_texts, output_col
        )
    counts_broadcast = sc.broadcast(tuple(_as_counts(models.counts.toArrow())))

    @F.arrow_udf("double")
    def margin(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in slice_by_bytes(texts, _BATCH_BYTES))
        return pa.array(
            np.concatenate(
                [
                    score_texts(chunk, Counts(*counts_broadcast.value))
                    for chunk in chunks
                ]
            )
        )

    return docs.withColumn(output_col, margin(text_or_empty()))


def _with_margins_by_join(
    docs: DataFrame,
    counts: DataFrame,
    score_texts: Callable[[pa.Array, Counts], np.ndarray],
    output_col: str,
) -> DataFrame:
    """Score distinct texts in hash buckets, joining each bucket to only the counts it needs."""

    def get_lookup_keys(group_key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
        keys = Grams(bucket["text"].combine_chunks()).needed_keys()
        return pa.table({"lot": np.full(len(keys), group_key[0].as_py()), "key": keys})

    def score_bucket(bucket: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        margins = score_texts(
            bucket["text"].combine_chunks(), _as_counts(bucket_counts)
        )
        return pa.table({"digest": bucket["digest"], "margin": margins})

    digest = F.sha2(text_or_empty(), 256)
    join_key = unique_column_name(docs, "digest")
    texts = docs.select(digest.alias("digest"), text_or_empty().alias("text"))
    texts = materialize(texts.dropDuplicates(["digest"]))
    n_buckets = math.ceil(
        (texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / _BATCH_BYTES
    )
    buckets = texts.withColumn(
        "lot", F.pmod(F.xxhash64("digest"), F.lit(n_buckets))
    ).groupBy("lot")
    matched_counts = materialize(
        skew_safe_join(
            buckets.applyInArrow(get_lookup_keys, "lot long, key long"), counts, "key"
        )
    )
    cogrouped = buckets.cogroup(matched_counts.groupBy("lot"))
    scored = cogrouped.applyInArrow(score_bucket, "digest string, margin double").toDF(
        join_key, output_col
    )
    return skew_safe_join(docs.withColumn(join_key, digest), scored, join_key).drop(
        join_key
    )


def _word_trigrams(examples: DataFrame) -> DataFrame:
    """Extract each text's distinct word trigrams, read in the order ``far``, ``near``, ``word``."""

    def extract_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ngrams = Grams(batch["text"])
            dedup_keys = reduce(
                np.bitwise_xor, ngrams.keys, mix64(ngrams.rows).view(np.int64)
            )
            first_indices = np.flatnonzero(~pd.Index(dedup_keys).duplicated())
            label_cols = (
                batch.select(["fold", "marked"])
                .take(ngrams.rows[first_indices])
                .columns
            )
            columns = [*label_cols, *(keys[first_indices] for keys in ngrams.keys)]
            yield pa.record_batch(columns, ["fold", "marked", "word", "near", "far"])

    schema = "fold int, marked boolean, word long, near long, far long"
    return examples.mapInArrow(extract_trigrams, schema)


def _count_char_ngrams(word_counts: DataFrame, examples: DataFrame) -> DataFrame:
    """Return each character ``gram`` with partial sums of the counts of words containing it."""
    count_cols = word_counts.drop("word").columns

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            ngrams = Grams(batch["text"])
            yield pa.record_batch({"word": ngrams.hashes, "symbols": ngrams.words})

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES, "symbols"):
            ngrams, word_indices = word_grams(batch["symbols"])
            codes, unique_ngrams = pd.factorize(ngrams)
            sums = [
                np.bincount(codes, batch[name].to_numpy()[word_indices])
                for name in count_cols
            ]
            yield pa.record_batch(
                [unique_ngrams, *np.array(sums, np.int64)], ["gram", *count_cols]
            )

    vocabulary = examples.mapInArrow(
        extract_words, "word long, symbols binary"
    ).distinct()
    schema = ", ".join(f"{name} long" for name in ["gram", *count_cols])
    return word_counts.join(vocabulary, "word").mapInArrow(count_ngrams, schema)


def _discount(ngrams: DataFrame, count_cols: list[str]) -> DataFrame:
    """Return discounted and raw counts per n-gram and context, dropping fully discounted keys."""
    discounted = {
        f"kept_{name}": F.greatest(F.col(name) - CLASS_DISCOUNT, F.lit(0))
        for name in count_cols
    }
    measures = discounted | {f"total_{name}": F.col(name) for name in count_cols}
    ngrams = ngrams.withColumns(measures)
    contexts = ngrams.groupBy("context").sum(*measures)
    combined = ngrams.select(F.col("gram").alias("key"), *measures).union(contexts)
    return combined.where(F.greatest(*discounted) > 0)


def _as_counts(table: pa.Table) -> Counts:
    measures = (table[kind].combine_chunks().flatten().to_numpy() for kind in _MEASURES)
    return Counts(
        pd.Index(table["key"].to_numpy()), *(arr.reshape(-1, 2).T for arr in measures)
    )
