"""Ranks and running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadtone.runtime import materialize


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows per group by ``order_by``, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``top_n`` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add the cumulative sum ``running_<name>`` and group total ``total_<name>`` for each measure.

    Rows are range-partitioned. Each partition is summed independently and then offset by the
    subtotals of the preceding partitions, so a group can span multiple tasks. ``order_by`` must not
    have ties within a group.
    """
    partitioned_df = materialize(
        df.withColumns({f"_{name}": measure for name, measure in measures.items()})
        .repartitionByRange(*group_cols, *order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_range")
    partition_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    subtotals, offsets, running_totals = [], [], {}
    for name in measures:
        measure = F.col(f"_{name}")
        subtotals.append(F.sum(measure).alias(f"_{name}"))
        offsets.append(
            (F.sum(measure).over(offset_window) - measure).alias(f"running_{name}")
        )
        offsets.append(F.sum(measure).over(group_window).alias(f"total_{name}"))
        running_totals[f"running_{name}"] = F.col(f"running_{name}") + F.sum(
            measure
        ).over(running_window)

    range_offsets = (
        partitioned_df.groupBy(*range_keys)
        .agg(*subtotals)
        .select(*range_keys, *offsets)
    )
    result_df = partitioned_df.join(range_offsets, range_keys).withColumns(
        running_totals
    )
    return result_df.drop("_range", *(f"_{name}" for name in measures))
