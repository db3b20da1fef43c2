"""Link large groups of near-duplicates by delta-encoding members against a consensus set.

Whether two sets match depends only on their sizes and the size of their symmetric difference. Each
member therefore has a distance ``budget``, and each differing shingle adds a fixed cost to the
pair. Replacing every set with its symmetric difference from the group's consensus set preserves
pairwise costs, but leaves each member only a few ``marks``: the shingles that it adds or lacks.

A member's ``excess`` is the cost of its marks minus its budget. Two members whose combined excess
is at most zero are linked without comparison. Any other match requires shared marks, so prefix
filtering applies: with marks sorted by ascending frequency, the first shared one must fall in a
prefix of both lists. The group is partitioned by that mark, and each subgroup continues with the
marks after it. Successive subgroups share two rare marks, then three, until they are small enough
to compare directly. This introduces no false negatives.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.llm.buffers import lengths_to_offsets, concat_ranges
from threadtone.llm.frames import materialize
from threadtone.llm.group_links import Matches, link_probe_members
from threadtone.operators.joins import skew_safe_join
from threadtone.operators.ranking import top_per_group

# Members sampled to build a group's consensus set by majority vote. Any set gives the same links.
VOTERS = 31

# Split a group only if the remaining share of comparisons and the replication factor stay within
# these limits.
MAX_REMAINING_WORK_RATIO = 0.75
MAX_COPIES = 32

_BLOCK_MARKS = 1 << 20


def link_by_deviations(
    members: DataFrame, threshold_percent: int, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return links between similar sets, and each ``group`` that does not benefit from splitting.

    Two sets match if their Jaccard similarity is at least ``threshold_percent``. ``members`` has
    ``group``, ``doc_id`` and the full shingle set as ``marks``, and is read several times. Members
    of a group that are not flagged ``stray`` are already connected to each other.
    """
    mark_cost = 100 + threshold_percent
    max_leaf_probes = max(block_size // 8, 1)
    members = members.withColumn(
        "budget", (100 - threshold_percent) * F.size("marks").cast("long")
    )
    links, leaves, unsplit_by_level = [], [], []
    while not (links and members.isEmpty()):
        deltas = materialize(
            _with_hubs(materialize(_with_deviations(members)), mark_cost)
        )
        links.append(
            deltas.filter("at_hub").select("doc_id", F.col("hub.doc_id").alias("other"))
        )
        subgroups, unsplit_groups = _split(deltas, mark_cost)
        if unsplit_by_level:
            leaves.append(
                skew_safe_join(deltas, unsplit_groups, "group", "semi").select(
                    members.columns
                )
            )
        unsplit_by_level.append(unsplit_groups)
        leaves.append(
            subgroups.filter(F.col("askers") <= max_leaf_probes).select(members.columns)
        )
        members = subgroups.filter(F.col("askers") > max_leaf_probes).select(
            members.columns
        )
    links.append(
        materialize(_compare(reduce(DataFrame.union, leaves), mark_cost, block_size))
    )
    return reduce(DataFrame.union, links), unsplit_by_level[0]


def _with_deviations(members: DataFrame) -> DataFrame:
    sample = top_per_group(members, ["group"], [F.xxhash64("doc_id")], VOTERS)
    consensus_sets = (
        sample.withColumn("voters", F.count("*").over(Window.partitionBy("group")))
        .select("group", "voters", F.explode("marks").alias("mark"))
        .groupBy("group", "voters", "mark")
        .count()
        .filter("2 * count > voters")
        .groupBy("group")
        .agg(F.collect_list("mark").alias("core"))
    )
    consensus = F.coalesce("core", F.array())
    symmetric_diff = F.concat(
        F.array_except("marks", consensus), F.array_except(consensus, "marks")
    )
    return (
        skew_safe_join(members, consensus_sets, "group", "left")
        .withColumn("marks", symmetric_diff)
        .drop("core")
    )


def _with_hubs(members: DataFrame, mark_cost: int) -> DataFrame:
    """Add ``hub``, the member with the lowest excess, and flag its guaranteed matches ``at_hub``."""
    members = members.withColumn(
        "excess", mark_cost * F.size("marks").cast("long") - F.col("budget")
    )
    hubs = members.groupBy("group").agg(
        F.min(F.struct("excess", "stray", "doc_id")).alias("hub"),
        F.bool_and("stray").alias("all_stray"),
    )
    return (
        skew_safe_join(members, hubs, "group")
        .withColumn("at_hub", F.expr("excess + hub.excess <= 0"))
        .withColumn(
            "stray", F.expr("stray AND NOT (at_hub AND (all_stray OR NOT hub.stray))")
        )
    )


def _split(members: DataFrame, mark_cost: int) -> tuple[DataFrame, DataFrame]:
    """Return subgroup members with their subgroup's probe count (``askers``), and unsplit groups."""
    ordered = materialize(_sort_by_frequency(members))
    entries = materialize(_prefix_filter_entries(ordered, mark_cost))
    membership_hash = F.bit_xor(F.xxhash64("doc_id")).alias("mates")
    # Deduplicate subgroups with the same members: only the first can hold a pair's first shared mark.
    subgroups = materialize(
        entries.groupBy("group", "mark")
        .agg(*_estimate_workload(), membership_hash)
        .filter("size > 1 AND askers > 0")
        .groupBy("group", "size", "mates")
        .agg(F.min(F.struct("mark", "askers")).alias("first"))
        .select("group", "size", "first.*")
    )
    split_costs = subgroups.groupBy("group").agg(
        F.expr("sum(size * askers) work"), F.expr("sum(size) copies")
    )
    unsplit_groups = materialize(
        split_costs.join(members.groupBy("group").agg(*_estimate_workload()), "group")
        .filter(
            f"work > {MAX_REMAINING_WORK_RATIO} * askers * size OR copies > {MAX_COPIES} * size"
        )
        .select("group")
    )

    selected = skew_safe_join(subgroups, unsplit_groups, "group", "anti").select(
        "mark", "askers"
    )
    assignments = skew_safe_join(entries, selected, "mark")
    regrouped = assignments.join(
        ordered["group", "doc_id", "marks"], ["group", "doc_id"]
    ).select(
        F.col("mark.name").alias("group"),
        "doc_id",
        "stray",
        F.slice("marks.name", F.col("skipped") + 2, F.size("marks")).alias("marks"),
        "budget",
        "askers",
    )
    return materialize(regrouped), unsplit_groups


def _sort_by_frequency(members: DataFrame) -> DataFrame:
    """Sort each member's marks by in-group ``count``, keyed by a group-scoped hash (``name``)."""
    member_cols = ["group", "doc_id", "stray", "budget", "excess", "hub"]
    occurrences = members.select(*member_cols, F.explode("marks").alias("mark"))
    occurrences = occurrences.withColumn("name", F.xxhash64("group", "mark"))
    with_counts = skew_safe_join(
        occurrences, occurrences.groupBy("name").count(), "name"
    )
    sorted_marks = F.sort_array(F.collect_list(F.struct("count", "name")))
    return with_counts.groupBy(member_cols).agg(sorted_marks.alias("marks"))


def _prefix_filter_entries(ordered: DataFrame, mark_cost: int) -> DataFrame:
    """Index each member by every ``mark`` that could be the first it shares with a match.

    The cost of the ``skipped`` marks is deducted from the member's budget. ``reach`` is the largest
    excess in a candidate match that the remaining marks can offset.
    """
    skipped = F.col("skipped").cast("long")
    entries = (
        ordered.withColumn("n", F.size("marks"))
        .select("*", F.posexplode("marks").alias("skipped", "mark"))
        .withColumn("reach", 2 * mark_cost * (F.col("n") - skipped) - F.col("excess"))
        .withColumn("budget", F.col("budget") - mark_cost * skipped)
        .filter("mark.count > 1 AND reach >= hub.excess")
    )
    bounds = entries.groupBy("mark").agg(
        F.expr("min(excess) least"), F.expr("max(reach) most")
    )
    candidates = skew_safe_join(entries, bounds, "mark").filter(
        "least <= reach AND excess <= most"
    )
    return candidates.select("group", "mark", "doc_id", "stray", "budget", "skipped")


def _estimate_workload() -> list[Column]:
    """Return aggregates for a group's ``size`` and probe count (``askers``).

    Any missing link involves a ``stray`` member and a member with a non-negative budget, so only
    the smaller of those two sets has to be compared with the whole group.
    """
    num_probes = F.least(F.count_if("stray"), F.count_if(F.col("budget") >= 0))
    return [F.count("*").alias("size"), num_probes.cast("double").alias("askers")]


def _compare(members: DataFrame, mark_cost: int, block_size: int) -> DataFrame:
    def build_match_fn(block: pa.Table) -> Matches:
        mark_lists = block["marks"].combine_chunks()
        budgets = block["budget"].to_numpy()
        marks = mark_lists.flatten().dictionary_encode()
        sizes = mark_lists.value_lengths().to_numpy()
        codes = marks.indices.to_numpy()
        offsets = lengths_to_offsets(sizes)
        last_probe = np.full(len(marks.dictionary), -1)

        def match_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            last_probe[codes[offsets[row] : offsets[row + 1]]] = row
            cum_overlap = lengths_to_offsets(
                last_probe[codes[concat_ranges(offsets[candidates], sizes[candidates])]]
                == row
            )
            overlaps = np.diff(cum_overlap[lengths_to_offsets(sizes[candidates])])
            distances = sizes[row] + sizes[candidates] - 2 * overlaps
            return mark_cost * distances <= budgets[row] + budgets[candidates]

        return match_candidates

    has_budget = F.col("budget") >= 0
    probe_unmatched = (F.count_if("stray") <= F.count_if(has_budget)).alias(
        "strays_ask"
    )
    flagged = skew_safe_join(
        members, members.groupBy("group").agg(probe_unmatched), "group"
    ).withColumns(
        {
            "asks": F.when(F.col("strays_ask"), F.col("stray")).otherwise(has_budget),
            "load": F.greatest(F.lit(1 / block_size), F.size("marks") / _BLOCK_MARKS),
        }
    )
    return link_probe_members(materialize(flagged), build_match_fn)
