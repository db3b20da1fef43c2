"""Detect benchmark contamination in documents with a single Aho-Corasick automaton.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lowercased. A window is 13 consecutive words of a benchmark item, or the whole item if it is
shorter. A document word counts as a hit if it falls inside a matching window.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.benchmark_index import BenchmarkIndex, Words
from threadtone.llm.buffers import slice_by_bytes
from threadtone.llm.frames import (
    materialize,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from threadtone.operators.joins import sparse_join
from threadtone.operators.ranking import with_running_totals

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Maximum benchmark text size per broadcast. The index is about five times this size.
MAX_AUTOMATON_BYTES = 256 << 20

_BATCH_BYTES = 4 << 20
_HITS_SCHEMA = (
    "struct<n_words: long, n_hit: long, item_ids: array<string>,"
    " passages: array<struct<first_word: long, end_word: long, start: long, end: long>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_cols: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    min_percent: int = CONTAMINATED_PERCENT,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated``.

    ``benchmark`` must contain ``item_id`` and the columns in ``text_cols``, such as a question and
    an answer. ``item_ids`` lists the matching items as sorted strings. ``passages`` are the runs
    of matched words, with their code point offsets in the original text. A document is contaminated
    if it has hits and they make up at least ``min_percent`` percent of its words.

    Documents of any length are scanned whole, in one pass and without a shuffle. A benchmark larger
    than ``max_automaton_bytes`` needs one extra scan per additional shard of that size and gives
    the same result. Only the hits are retained between scans.

    Null and empty texts have no words in either input. An item with a null id produces hits but is
    not listed, and a duplicate item is listed once. Rows are evaluated independently, so null and
    duplicate document ids pass through. An empty benchmark produces no hits, and empty ``docs``
    gives an empty result. Input columns are preserved unless they share an output column's name.
    """
    if window < 1:
        raise ValueError(f"window must be at least one word, got {window}")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*text_cols)).alias("text")
    ).filter(F.col("text") != "")
    final_shard, *other_shards = _partition_items(items, max_automaton_bytes)
    hits_col = unique_column_name(docs, "hits")
    docs = _with_hits(docs, other_shards, window, hits_col)

    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * n_words)
    scanned = with_struct_fields(
        docs, _scan(final_shard, window, F.col(hits_col))
    ).drop(hits_col)
    return scanned.withColumn("contaminated", contaminated)


def _partition_items(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the items into shards that exceed ``max_bytes`` by less than one item."""
    item_bytes = F.octet_length(F.concat_ws("", "item_id", "text"))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    sharded = with_running_totals(
        items.distinct(), [], [F.col("item_id"), F.col("text")], {"bytes": item_bytes}
    )
    shard_id = F.floor((F.col("running_bytes") - 1) / max_bytes)
    sharded = materialize(sharded.select("item_id", "text", shard_id.alias("part")))
    return [
        sharded.filter(F.col("part") == n)
        for n in range(math.ceil(total_bytes / max_bytes))
    ]


def _with_hits(
    docs: DataFrame, shards: Sequence[DataFrame], window: int, hits_col: str
) -> DataFrame:
    """Add an array of each text's hits across ``shards``, or null if it has none."""
    null_hits = F.lit(None).cast(f"array<{_HITS_SCHEMA}>")
    if not shards:
        return docs.withColumn(hits_col, null_hits)
    join_key = unique_column_name(docs, "digest")
    keyed = docs.withColumn(join_key, F.sha2(text_or_empty(), 256))
    scans = (
        keyed.select(join_key, _scan(shard, window, null_hits).alias(hits_col))
        for shard in shards
    )
    hits = reduce(
        DataFrame.union,
        (materialize(scan.filter(F.col(hits_col)["n_hit"] > 0)) for scan in scans),
    )
    hits_by_text = materialize(
        hits.distinct().groupBy(join_key).agg(F.collect_list(hits_col).alias(hits_col))
    )
    return sparse_join(keyed, hits_by_text, join_key, "left").drop(join_key)


def _scan(items: DataFrame, window: int, prior_hits_col: Column) -> Column:
    """Return a column of each text's hits against ``items``, merged with hits from prior scans."""
    item_ids, texts = (
        c.combine_chunks() for c in items["item_id", "text"].toArrow().columns
    )
    index = BenchmarkIndex.build(texts, window)
    index_broadcast = items.sparkSession.sparkContext.broadcast(
        (tuple(index), item_ids)
    )

    @F.arrow_udf(_HITS_SCHEMA)
    def scan(texts: pa.Array, prior_hits: pa.Array) -> pa.Array:
        index_fields, item_ids = index_broadcast.value
        results = [
            hits
            for rows in slice_by_bytes(texts, _BATCH_BYTES)
            for hits in _hits(
                BenchmarkIndex(*index_fields), item_ids, texts[rows], prior_hits[rows]
            )
        ]
        return pa.array(results, prior_hits.type.value_type)

    return scan(text_or_empty(), prior_hits_col)


def _hits(
    index: BenchmarkIndex, item_ids: pa.Array, texts: pa.Array, prior_hits: pa.Array
) -> Iterator[tuple]:
    words = Words.of(texts)
    stream, text_starts = words.kept_apart(
        pc.index_in(words.spellings, index.vocabulary)
    )
    matches = index.find(stream)
    matches_by_text = np.split(
        matches, np.searchsorted(matches[:, 0], text_starts[1:-1])
    )
    n_words = np.diff(words.offsets).tolist()
    for row, (row_matches, row_prior_hits) in enumerate(
        zip(matches_by_text, prior_hits.to_pylist())
    ):
        if not (len(row_matches) or row_prior_hits):
            yield n_words[row], 0, [], []
            continue
        intervals = [row_matches[:, :2] - text_starts[row]]
        hit_ids = set(
            item_ids.take(index.owners(row_matches[:, 2])).drop_null().to_pylist()
        )
        for hits in row_prior_hits or ():
            intervals.append(
                [(span["first_word"], span["end_word"]) for span in hits["passages"]]
            )
            hit_ids.update(hits["item_ids"])
        starts, ends = _merge_intervals(np.concatenate(intervals))
        passages = np.vstack(
            [starts, ends, words.code_points(row, starts, ends)]
        ).T.tolist()
        yield n_words[row], int((ends - starts).sum()), sorted(hit_ids), list(
            map(tuple, passages)
        )


def _merge_intervals(intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their starts and ends."""
    starts, ends = np.sort(intervals, axis=0).T
    is_run_start = np.append(True, starts[1:] > ends[:-1])
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]
