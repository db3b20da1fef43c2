"""Sort-merge range join that matches keys to their prefixes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadtone.llm.frames import materialize

_PUSH, _PROBE, _POP = 1, 0, -1

# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_UPPER_BOUND_BYTE = b"\xff"


def join_prefixes(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each distinct ``key`` to every distinct ``prefix`` that it starts with.

    Each prefix covers an interval of the sorted keys, and these intervals nest. A sweep in key
    order pushes a prefix at the start of its interval and pops it at the end, so the stack holds
    exactly the matches of the current key. The stack depth is a running sum, and the entry at each
    level is the most recent push to that level.

    Events are range-partitioned and the partitions are swept in parallel. Only one stack per
    partition is carried over, so keys that share a prefix can be spread across many tasks.
    """
    events = _sorted_events(keys.distinct(), prefixes.distinct())
    sort_order = [F.col("at"), F.col("step").desc()]
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    preceding_frame = (Window.unboundedPreceding, -1)

    initial_depth = F.sum("net").over(
        Window.orderBy("range").rowsBetween(*preceding_frame)
    )
    initial_depths = (
        events.groupBy("range")
        .agg(F.sum("step").alias("net"))
        .select("range", F.coalesce(initial_depth, F.lit(0)).alias("inherited"))
    )
    range_window = (
        Window.partitionBy("range").orderBy(*sort_order).rowsBetween(*running_frame)
    )
    depth = F.col("height")
    is_push = F.col("step") == _PUSH
    levels = F.sequence(F.when(is_push, depth).otherwise(1), depth)
    level_events = materialize(
        events.join(initial_depths, "range")
        .withColumn("height", F.col("inherited") + F.sum("step").over(range_window))
        .filter((F.col("step") != _POP) & (depth > 0))
        .select("range", "at", "step", F.explode(levels).alias("level"))
    )

    last_push = F.max(F.when(is_push, F.col("at")))
    preceding_ranges = (
        Window.partitionBy("level").orderBy("range").rowsBetween(*preceding_frame)
    )
    initial_stacks = (
        level_events.groupBy("range", "level")
        .agg(last_push.alias("pushed"))
        .select(
            "range", "level", F.max("pushed").over(preceding_ranges).alias("inherited")
        )
    )
    level_window = (
        Window.partitionBy("range", "level")
        .orderBy(*sort_order)
        .rowsBetween(*running_frame)
    )
    return (
        level_events.join(initial_stacks, ["range", "level"])
        .withColumn(
            "prefix", F.coalesce(last_push.over(level_window), F.col("inherited"))
        )
        .filter(F.col("step") == _PROBE)
        .select(F.col("at").cast("string").alias("key"), F.col("prefix").cast("string"))
    )


def _sorted_events(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    lower_bound = F.col("prefix").cast("binary")
    upper_bound = F.concat(lower_bound, F.lit(_UPPER_BOUND_BYTE))
    bounds = F.stack(F.lit(2), lower_bound, F.lit(_PUSH), upper_bound, F.lit(_POP))
    probes = keys.select(
        F.col("key").cast("binary").alias("at"), F.lit(_PROBE).alias("step")
    )
    events = probes.union(prefixes.select(bounds)).filter(F.col("at").isNotNull())
    partitioned = events.repartitionByRange(F.col("at"), F.col("step").desc())
    return materialize(partitioned.withColumn("range", F.spark_partition_id()))
