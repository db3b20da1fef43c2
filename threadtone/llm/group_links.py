"""Link matching members within groups of any size, without materializing all pairs.

Each task receives a bounded block of members, compares only those not yet connected, and returns
one link per member. A group too large for one block is split, and a few hub members are replicated
to all its blocks. Members that join the hubs' main component are transitively connected. Only the
remaining unmatched members, flagged ``stray``, are compared against the other blocks, so no match
between two components is missed.

For near-duplicates with scattered edits, or long chains of matches, nearly every member is
unmatched. The caller can supply a fast path for such groups, or subgroups that cover every match.
Either keeps the work close to linear.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize
from threadtone.operators.joins import skew_safe_join, sparse_join

HUBS = 16

# Each member is replicated once per block of unmatched members. Above this, subgroups are cheaper.
MAX_UNMATCHED_BLOCKS = 16

# A Matcher takes a block and returns a function that flags which candidate rows match a given row.
Matches = Callable[[int, np.ndarray], np.ndarray]
Matcher = Callable[[pa.Table], Matches]

# Takes members with ``group`` and ``stray``; returns links and each ``group`` it left unresolved.
Shortcut = Callable[[DataFrame], tuple[DataFrame, DataFrame]]


def link_within_groups(
    members: DataFrame,
    features: DataFrame,
    matcher: Matcher,
    subgroups: DataFrame | None = None,
    shortcut: Shortcut | None = None,
) -> DataFrame:
    """Return links (``doc_id``, ``other``) spanning the connected components of in-group matches.

    ``members`` has ``group``, ``doc_id`` and ``load``, the fraction of a block the member occupies;
    it is read twice. ``features`` has one row per ``doc_id`` with the columns ``matcher`` reads.
    ``subgroups`` has ``group`` and ``doc_id``, and every matching pair must share a subgroup.
    ``shortcut`` is a fast path for groups with more than one block of unmatched members.
    """
    sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), _num_blocks().alias("blocks")
    )
    with_sizes = skew_safe_join(members, sizes, "group")

    bucket = F.pmod(F.xxhash64("doc_id", "group"), F.col("size"))
    is_hub = (F.col("blocks") > 1) & (
        bucket < F.least(F.lit(HUBS), F.col("size") / F.col("blocks"))
    )
    block_ids = F.when(is_hub, _all_block_ids("blocks")).otherwise(
        F.array(_assign_block("blocks"))
    )
    assignments = with_sizes.select(
        "*", is_hub.alias("hub"), F.explode(block_ids).alias("block")
    )
    block_links = materialize(
        skew_safe_join(assignments, features, "doc_id")
        .groupBy("group", "block")
        .applyInArrow(
            lambda block: _link_block(block, matcher(block)),
            "group long, doc_id long, load double, blocks long, other long, stray boolean",
        )
    )
    links = block_links.select("doc_id", "other")
    if block_links.filter("stray").isEmpty():
        return links

    split_members = materialize(
        block_links.filter(F.col("blocks") > 1)
        .groupBy("group", "doc_id", "load", "blocks")
        .agg(F.bool_and("stray").alias("stray"))
    )
    pending_groups = (
        split_members.filter("stray")
        .groupBy("group")
        .agg(_num_blocks().alias("stray_blocks"))
    )
    if (
        shortcut
        and not (
            large_groups := pending_groups.filter(F.col("stray_blocks") > 1)
        ).isEmpty()
    ):
        shortcut_links, unresolved = shortcut(
            skew_safe_join(split_members, large_groups, "group", "semi")
        )
        links = links.union(shortcut_links)
        pending_groups = materialize(
            pending_groups.join(
                large_groups.join(unresolved, "group", "anti"), "group", "anti"
            )
        )
    is_oversized = F.col("stray_blocks") > MAX_UNMATCHED_BLOCKS
    if subgroups is not None and not pending_groups.filter(is_oversized).isEmpty():
        oversized = skew_safe_join(
            split_members, pending_groups.filter(is_oversized), "group", "semi"
        )
        links = links.union(
            link_within_groups(
                _subgroups_with_unmatched(oversized, subgroups), features, matcher
            )
        )
        pending_groups = pending_groups.filter(~is_oversized)
    remaining = skew_safe_join(
        split_members, pending_groups, "group", "semi"
    ).withColumnRenamed("stray", "asks")
    return links.union(materialize(link_probe_members(remaining, matcher, features)))


def link_probe_members(
    members: DataFrame, matcher: Matcher, features: DataFrame | None = None
) -> DataFrame:
    """Return links connecting each probe member (flagged ``asks``) to all matches in its ``group``.

    Probe and non-probe members go into separate blocks, and each block pair containing probes is
    compared once. ``features`` is required if ``members`` lacks the columns ``matcher`` reads.
    """
    is_probe = F.col("asks")
    num_probe_blocks = F.col("asking")
    block_counts = _num_blocks(is_probe).alias("asking"), _num_blocks(~is_probe).alias(
        "rest"
    )
    sizes = members.groupBy("group").agg(*block_counts)
    block_id = F.when(is_probe, _assign_block("asking")).otherwise(
        num_probe_blocks + _assign_block("rest")
    )
    partner_ids = F.sequence(
        F.lit(0), num_probe_blocks + F.when(is_probe, F.col("rest")).otherwise(0) - 1
    )
    with_sizes = skew_safe_join(members, sizes.filter(num_probe_blocks > 0), "group")
    return (
        (
            with_sizes
            if features is None
            else skew_safe_join(with_sizes, features, "doc_id")
        )
        .select("*", block_id.alias("block"), F.explode(partner_ids).alias("partner"))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, matcher(tile)), "doc_id long, other long"
        )
    )


def _subgroups_with_unmatched(members: DataFrame, subgroups: DataFrame) -> DataFrame:
    """Regroup members by subgroup, keeping only subgroups that contain an unmatched member."""
    regrouped = materialize(
        subgroups.join(members.select("doc_id", "load", "stray"), "doc_id")
    )
    return materialize(
        sparse_join(regrouped, regrouped.filter("stray"), "group", "semi").drop("stray")
    )


def _num_blocks(condition: Column | None = None) -> Column:
    """Count the blocks needed for a group's load. A decimal sum is deterministic across retries."""
    load = (
        F.col("load")
        if condition is None
        else F.when(condition, F.col("load")).otherwise(0)
    )
    return F.ceil(F.sum(load.cast("decimal(18, 9)"))).cast("long")


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(num_blocks_col))


def _all_block_ids(num_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(num_blocks_col) - 1)


def _link_block(block: pa.Table, match_fn: Matches) -> pa.Table:
    rows = np.arange(len(block))
    labels = np.arange(len(block))
    doc_ids = block["doc_id"].to_numpy()
    hubs = np.flatnonzero(block["hub"].to_numpy())
    for i, hub in enumerate(hubs):
        _merge_matching_components(labels, hub, hubs[i + 1 :], match_fn)
    # All blocks of a group receive the same hubs, so they all select the same main hub.
    main_hub = min(
        hubs,
        key=lambda hub: (-np.sum(labels == labels[hub]), doc_ids[hub]),
        default=None,
    )

    for row in rows:
        _merge_matching_components(labels, row, rows[row + 1 :], match_fn)
    is_unmatched = (block["blocks"].to_numpy() > 1) & (
        main_hub is None or labels != labels[main_hub]
    )
    columns = {name: block[name] for name in ("group", "doc_id", "load", "blocks")}
    return pa.table(
        columns | {"other": _component_min_ids(labels, doc_ids), "stray": is_unmatched}
    )


def _link_tile(tile: pa.Table, match_fn: Matches) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    labels = np.arange(len(tile))
    block_ids = tile["block"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    candidates = np.flatnonzero(block_ids == high)
    for row in np.flatnonzero(block_ids == low):
        _merge_matching_components(
            labels, row, candidates[row + 1 :] if low == high else candidates, match_fn
        )
    component_ids = _component_min_ids(labels, doc_ids)
    return pa.table({"doc_id": doc_ids, "other": component_ids}).filter(
        doc_ids != component_ids
    )


def _merge_matching_components(
    labels: np.ndarray, row: int, candidates: np.ndarray, match_fn: Matches
) -> None:
    unconnected = candidates[labels[candidates] != labels[row]]
    if len(unconnected):
        merge_mask = np.zeros(len(labels), bool)
        merge_mask[labels[unconnected[match_fn(row, unconnected)]]] = True
        labels[merge_mask[labels]] = labels[row]


def _component_min_ids(labels: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_ids = np.full(len(labels), doc_ids.max())
    np.minimum.at(min_ids, labels, doc_ids)
    return min_ids[labels]
