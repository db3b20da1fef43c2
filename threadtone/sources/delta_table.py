"""Keyed tables whose update and lookup costs scale with the rows involved, not the table size."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadtone.operators.joins import rows_with_keys
from threadtone.sources.key_filters import (
    compute_covering_ranges,
    is_in_values,
    is_in_ranges,
)
from threadtone.sources.stored_table import PAGE_ROWS, PartitionedTable, TableVersion

# Number of writes at one level that are compacted into a single write at the next level.
FANOUT = 8

# Maximum number of keys to read with point lookups. Each adds about a millisecond of planning.
MAX_LOOKUP_KEYS = 10_000

# Larger lookups use up to MAX_LOOKUP_RANGES range predicates, and at most one per ROWS_PER_RANGE
# stored rows. Each predicate costs Spark nearly as much as scanning that many rows.
MAX_LOOKUP_RANGES = 128
ROWS_PER_RANGE = 250_000


class DeltaTable(PartitionedTable):
    """A merge-on-read table that appends changes and applies ``combine`` at read time.

    ``combine`` reduces rows to a minimal equivalent set, such as by summing counts, and must give
    the same result when applied incrementally. Writes are sorted by ``key`` and compacted in
    levels, so write amplification grows only logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(
            spark, folder, schema, F.col("level").cast("string"), sorted_by=key
        )
        self.combine = combine

    def read(self) -> DataFrame:
        """Read the latest version and merge its rows with ``combine``."""
        return self.combine(super().read())

    def lookup(
        self, keys_df: DataFrame, version: TableVersion | None = None
    ) -> DataFrame:
        """Return the merged rows matching ``keys_df`` as of ``version`` (default: latest)."""
        return self.combine(self.stored_rows(keys_df, version or self.latest()))

    def stored_rows(self, keys_df: DataFrame, version: TableVersion) -> DataFrame:
        """Return the rows in ``version`` that match ``keys_df``, without applying ``combine``.

        Keys outside the table's min/max key range, such as new ids, are pruned. Each remaining key
        reads about one Parquet page per write, regardless of key distribution. If the key count
        exceeds the table's page count or ``MAX_LOOKUP_KEYS``, nearby keys are grouped into range
        scans, and the gaps between the ranges are skipped.
        """
        key = F.col(self.sorted_by)
        min_key, max_key, row_count = version.span()
        keys_df = keys_df.select(key).filter(key.between(min_key, max_key)).distinct()
        max_point_lookups = min(row_count // PAGE_ROWS, MAX_LOOKUP_KEYS)
        lookup_keys = sorted(value for (value,) in keys_df.take(max_point_lookups + 1))
        if len(lookup_keys) <= max_point_lookups:
            return version.read(None if lookup_keys else []).filter(
                is_in_values(key, lookup_keys)
            )
        stored_df = version.read()
        if max_ranges := min(row_count // ROWS_PER_RANGE, MAX_LOOKUP_RANGES):
            stored_df = stored_df.filter(
                is_in_ranges(
                    key, compute_covering_ranges(keys_df, self.sorted_by, max_ranges)
                )
            )
        return rows_with_keys(stored_df, keys_df, self.sorted_by)

    def add(
        self,
        changes: DataFrame,
        base: TableVersion | None = None,
        level: int = 0,
        **notes: object,
    ) -> TableVersion:
        """Commit ``changes`` on top of ``base``, which must still be the latest version.

        A large batch can be written at a high ``level`` so that small writes do not rewrite it.
        """
        base = base or self.latest()
        levels_to_compact = []
        while len(base.parts.get(str(level), ())) >= FANOUT - 1:
            levels_to_compact.append(str(level))
            level += 1
        if levels_to_compact:
            changes = self.combine(base.read(levels_to_compact).unionByName(changes))
        return base.replace(
            levels_to_compact, changes.withColumn("level", F.lit(level)), **notes
        )
