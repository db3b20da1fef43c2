"""Predicates on a sorted column that push down to Parquet's page index, for any number of keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark pushes longer IN lists down to Parquet as a set, which only skips data by its min and max.
_MAX_IN_LIST_SIZE = 10

_PREFIX_LENGTHS = range(1, 17)


def is_in_values(key: Column, sorted_values: Sequence) -> Column:
    """Build a binary search predicate that tests if ``key`` is in ascending ``sorted_values``."""
    if len(sorted_values) <= _MAX_IN_LIST_SIZE:
        return key.isin(sorted_values)
    low, high = _halves(sorted_values)
    return (key < high[0]) & is_in_values(key, low) | (key >= high[0]) & is_in_values(
        key, high
    )


def is_in_ranges(key: Column, ranges: Sequence[tuple]) -> Column:
    """Build a binary search predicate that tests ``key`` against ascending, closed ``ranges``."""
    in_bounds = key.between(ranges[0][0], max(end for _, end in ranges))
    if len(ranges) == 1:
        return in_bounds
    low, high = _halves(ranges)
    return in_bounds & (is_in_ranges(key, low) | is_in_ranges(key, high))


def compute_covering_ranges(
    keys_df: DataFrame, key: str, max_ranges: int
) -> list[tuple]:
    """Return up to roughly ``max_ranges`` ascending ranges covering all the given non-null keys.

    Each range is the min and max of the keys sharing a prefix, using the longest prefix length
    that ``max_ranges`` allows. A dense cluster of recent ids therefore needs only a few ranges,
    while an old outlier gets its own.
    """
    key_str = F.col(key).cast("string")
    prefix_counts = keys_df.agg(
        *(F.approx_count_distinct(key_str.substr(1, n)) for n in _PREFIX_LENGTHS)
    ).first()
    prefix_length = max(
        (n for n, count in zip(_PREFIX_LENGTHS, prefix_counts) if count <= max_ranges),
        default=0,
    )
    ranges_df = keys_df.groupBy(key_str.substr(1, prefix_length)).agg(
        F.min(key), F.max(key)
    )
    return sorted((start, end) for _, start, end in ranges_df.collect())


def _halves(items: Sequence) -> tuple[Sequence, Sequence]:
    return items[: len(items) // 2], items[len(items) // 2 :]
