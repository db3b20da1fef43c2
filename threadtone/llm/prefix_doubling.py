"""Build a distributed suffix array over id sequences and find repeats from its LCP intervals.

Each row represents the suffix of ``doc_id`` that starts at position ``place``. Its ``ids`` column
holds the suffix's leading ids, all positive, truncated to the length the caller needs. Every later
position covered by those ids must also have a row, whose ``ids`` must extend at least as far.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize
from threadtone.operators.joins import skew_safe_join

# Maximum number of entries per slab, a contiguous range of the suffix array scanned as one group.
SLAB_ENTRIES = 1 << 15


def rank_suffixes(suffixes: DataFrame) -> DataFrame:
    """Add a ``rank`` that orders suffixes by ``ids``. Suffixes with the same rank have equal ids.

    Uses prefix doubling: pairing the rank of the first ``h`` ids with the rank ``h`` positions
    later ranks the first ``2h`` ids. Only distinct pairs are sorted, so duplicate suffixes take up
    a single entry.
    """
    max_length = suffixes.agg(F.max(F.size("ids"))).first()[0] or 0
    ranked = suffixes.withColumn("rank", F.col("ids")[0])
    prefix_length = 1
    while prefix_length < max_length:
        lead_rank = F.lead("rank", prefix_length).over(
            Window.partitionBy("doc_id").orderBy("place")
        )
        second_rank = (
            F.when(F.size("ids") > prefix_length, lead_rank)
            .otherwise(0)
            .alias("second")
        )
        paired = materialize(
            ranked.withColumn("pair", F.struct("rank", second_rank)).drop("rank")
        )
        sorted_pairs = paired.select("pair.*").distinct().orderBy("rank", "second")
        pair = F.struct("rank", "second").alias("pair")
        pair_ranks = materialize(sorted_pairs.select(pair, serial().alias("rank")))
        ranked = skew_safe_join(paired, pair_ranks, "pair").drop("pair")
        prefix_length = 2 * prefix_length
    return materialize(ranked)


def serial() -> Column:
    """Generate unique positive ids that increase with row order. Materialize them before use."""
    return F.monotonically_increasing_id() + 1


def with_longest_repeat(
    ranked_suffixes: DataFrame, slab_entries: int = SLAB_ENTRIES
) -> DataFrame:
    """Add ``repeat``, the length of the longest prefix of ``ids`` that also starts earlier.

    Occurrences are ordered by ``doc_id`` and then ``place``. The suffix array is scanned in slabs
    of bounded size. An LCP interval that touches a slab boundary may continue in the next slab, so
    each slab's earliest member of that interval is compared in a second step.
    """
    position = F.struct("doc_id", "place")
    entries = materialize(
        ranked_suffixes.groupBy("rank")
        .agg(F.min(position).alias("first"), F.first("ids").alias("ids"))
        .select(
            "rank", "first.*", "ids", F.expr(f"rank div {slab_entries}").alias("slab")
        )
    )
    candidate_repeats = entries.groupBy("slab").applyInArrow(
        _sweep_slab,
        "doc_id long, place int, rank long, repeat int, interval array<long>",
    )
    is_resolved = F.col("interval").isNull()
    interval_window = Window.partitionBy(
        "interval", F.when(is_resolved, F.col("rank"))
    ).orderBy(position)
    repeats = (
        candidate_repeats.withColumn(
            "later", is_resolved | (F.rank().over(interval_window) > 1)
        )
        .groupBy("rank")
        .agg(F.max(F.when(F.col("later"), F.col("repeat"))).alias("repeat"))
    )
    first_occurrences = entries.select("rank", "doc_id", "place").join(
        repeats, "rank", "left"
    )
    first_occurrences = first_occurrences.select(
        "doc_id", "place", F.coalesce("repeat", F.lit(0)).alias("repeat")
    )
    return ranked_suffixes.join(
        first_occurrences, ["doc_id", "place"], "left"
    ).withColumn("repeat", F.coalesce("repeat", F.size("ids")))


def _sweep_slab(slab: pa.Table) -> pa.Table:
    slab = slab.sort_by("rank")
    ids = slab["ids"].to_pylist()
    entries = list(
        zip(*(slab[name].to_pylist() for name in ("doc_id", "place", "rank")))
    )
    lcps = [_common_prefix_length(left, right) for left, right in zip(ids, ids[1:])]
    rows = [(*entry, depth, None) for entry, depth in _iter_lcp_repeats(entries, lcps)]
    for step, boundary_ids in ((1, ids[0]), (-1, ids[-1])):
        boundary_minima = _iter_boundary_minima(
            entries[::step], lcps[::step], len(boundary_ids)
        )
        rows += [
            (*entry, depth, boundary_ids[:depth]) for entry, depth in boundary_minima
        ]

    fields = {
        "doc_id": pa.int64(),
        "place": pa.int32(),
        "rank": pa.int64(),
        "repeat": pa.int32(),
    }
    row_type = pa.struct(fields | {"interval": pa.list_(pa.int64())})
    return pa.Table.from_struct_array(pa.array(rows, row_type))


def _iter_lcp_repeats(
    entries: list[tuple], lcps: list[int]
) -> Iterator[tuple[tuple, int]]:
    """Yield each repeated entry with the length of its longest prefix shared with an earlier entry.

    LCP intervals are traversed bottom-up. The stack holds each open interval's depth and its
    earliest member seen so far.
    """
    stack = []
    for earliest, next_depth in zip(entries, [*lcps, 0]):
        while stack and stack[-1][0] >= next_depth:
            depth, interval_earliest = stack.pop()
            earliest, later = sorted([earliest, interval_earliest])
            yield later, depth
        if next_depth:
            stack.append((next_depth, earliest))


def _iter_boundary_minima(
    entries: list[tuple], lcps: list[int], max_depth: int
) -> Iterator[tuple[tuple, int]]:
    """Yield the earliest entry sharing each prefix of ``entries[0]``, from ``max_depth`` down."""
    earliest, index = entries[0], 0
    for depth in range(max_depth, 0, -1):
        while index < len(lcps) and lcps[index] >= depth:
            index += 1
            earliest = min(earliest, entries[index])
        yield earliest, depth


def _common_prefix_length(left: list[int], right: list[int]) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
