"""Versioned Parquet tables with atomic, partition-level updates.

Each commit writes its rows to a new folder and then publishes a manifest that lists the active
folders of each partition. Readers follow the manifest, so after a crash they see either the old
version or the new one, never a mix, and partial writes are never referenced.
"""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threadtone.functions.dates import format_month
from threadtone.runtime import materialize, create_small_dataframe
from threadtone.sources.files import Location

NULL_DATE_PARTITION = "undated"

# Rows per Parquet page in a sorted table. A page is the smallest unit that a lookup can read.
PAGE_ROWS = 256

_PARTITION_COLUMN = "part"
_MAX_FOLDERS_PER_PART = 32


def month_partition(date_col: Column) -> Column:
    """Return an expression that partitions by month, with a separate partition for null dates."""
    return F.coalesce(format_month(date_col), F.lit(NULL_DATE_PARTITION))


class PartitionedTable:
    """A table under ``folder`` with a fixed schema, partitioned by the string expression ``part``.

    The number of partitions must be bounded, but their size need not be: a large partition is
    written by many tasks. If ``sorted_by`` is set, each write is sorted by that column to enable
    data skipping. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        part: Column,
        sorted_by: str = "",
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.part = part
        self.sorted_by = sorted_by
        self.data = Location(spark, folder) / "data"
        self._manifests = Location(spark, folder) / "manifests"
        self._last_seen = 0

    def latest(self) -> "TableVersion":
        """Return the latest version, listing manifests once and then probing for newer ones."""
        if not self._last_seen and (manifest_names := self._manifests.names()):
            self._last_seen = int(manifest_names[-1].removesuffix(".json"))
        while self.manifest(self._last_seen + 1).exists():
            self._last_seen += 1
        return self.version(self._last_seen)

    def version(self, number: int) -> "TableVersion":
        """Return the table snapshot after ``number`` commits; version 0 is empty."""
        return TableVersion(
            self, number, **(self.manifest(number).read_json() if number else {})
        )

    def manifest(self, number: int) -> Location:
        """Return the location of the manifest file for version ``number``."""
        return self._manifests / f"{number:012d}.json"

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.latest().read()

    def add(self, rows: DataFrame, **notes: object) -> "TableVersion":
        """Append ``rows`` and commit a new version."""
        return self.latest().append(rows, **notes)

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of ``rows``."""
        return sorted(part for (part,) in rows.select(self.part).distinct().collect())

    def measure(self, write_id: str) -> list:
        """Compute the min key, max key and row count of one write."""
        df = self.spark.read.schema(self.schema).parquet((self.data / write_id).path)
        return list(
            df.agg(F.min(self.sorted_by), F.max(self.sorted_by), F.count("*")).first()
        )

    def unused_folders(self) -> list[str]:
        """List the data folders that the latest version does not reference.

        A retention job may delete them once there are no active writers and no readers of an
        older version.
        """
        active_paths = set(self.latest().paths())
        write_dirs = (self.data / name for name in self.data.names())
        folders = (
            (write_dir / name).path
            for write_dir in write_dirs
            for name in write_dir.names()
        )
        return [folder for folder in folders if folder not in active_paths]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Committing on top of it fails if a newer version already exists.

    Attributes:
        parts: The ids of the writes that hold each partition's rows.
        notes: Commit metadata recorded by the writer, such as the last batch id it applied.
        spans: The min key, max key and row count of each write in a sorted table.
    """

    table: PartitionedTable
    number: int
    parts: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    spans: dict[str, list] = field(default_factory=dict)

    def span(self) -> tuple:
        """Return the min key, max key and stored row count of a sorted table."""
        write_ids = {
            write_id for part_writes in self.parts.values() for write_id in part_writes
        }
        stats = [
            self.spans.get(write_id) or self.table.measure(write_id)
            for write_id in write_ids
        ]
        keys = [key for *bounds, _ in stats for key in bounds if key is not None]
        return (
            min(keys, default=None),
            max(keys, default=None),
            sum(count for *_, count in stats),
        )

    def paths(self, parts: Collection[str] | None = None) -> list[str]:
        """Return the data folders of the given partitions (default: all)."""
        return [
            (self.table.data / write_id / f"{_PARTITION_COLUMN}={part}").path
            for part, write_ids in self.parts.items()
            if parts is None or part in parts
            for write_id in write_ids
        ]

    def parts_changed_since(self, base: "TableVersion") -> list[str]:
        """Return the partitions that were added, modified or removed since version ``base``."""
        return [
            p for p in base.parts | self.parts if base.parts.get(p) != self.parts.get(p)
        ]

    def read(self, parts: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        spark = self.table.spark
        schema = self.table.schema
        paths = self.paths(parts)
        if not paths:
            return create_small_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)

    def replace(
        self, parts: Collection[str], rows: DataFrame, **notes: object
    ) -> "TableVersion":
        """Commit a new version that drops the existing rows of ``parts`` and appends ``rows``."""
        new_write_id = uuid4().hex
        write_dir = self.table.data / new_write_id
        columns = StructType.fromDDL(self.table.schema).names
        output_df = rows.select(*columns, self.table.part.alias(_PARTITION_COLUMN))
        if sort_key := self.table.sorted_by:
            sorted_df = output_df.repartitionByRange(sort_key).sortWithinPartitions(
                _PARTITION_COLUMN, sort_key
            )
            writer = sorted_df.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        else:
            writer = output_df.hint("rebalance", _PARTITION_COLUMN).write
        writer.partitionBy(_PARTITION_COLUMN).parquet(write_dir.path)

        active_parts = {
            part: part_writes
            for part, part_writes in self.parts.items()
            if part not in parts
        }
        for name in write_dir.names():
            part = name.removeprefix(f"{_PARTITION_COLUMN}=")
            active_parts[part] = [*active_parts.get(part, []), new_write_id]
        write_ids = (
            [
                write_id
                for part_writes in active_parts.values()
                for write_id in part_writes
            ]
            if sort_key
            else []
        )
        stats = {
            write_id: self.spans.get(write_id) or self.table.measure(write_id)
            for write_id in write_ids
        }
        manifest = {"parts": active_parts, "notes": self.notes | notes, "spans": stats}
        with self.table.manifest(self.number + 1).staged() as staging:
            staging.write_json(manifest)
        return TableVersion(self.table, self.number + 1, **manifest)

    def append(self, rows: DataFrame, **notes: object) -> "TableVersion":
        """Append ``rows``, compacting any partitions that have accumulated too many writes."""
        parts_to_compact = [
            p
            for p, write_ids in self.parts.items()
            if len(write_ids) >= _MAX_FOLDERS_PER_PART
        ]
        stored_df = self.read(parts_to_compact)
        return self.replace(
            parts_to_compact, stored_df.union(rows.select(stored_df.columns)), **notes
        )

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        **notes: object,
    ) -> "TableVersion":
        """Merge ``changes`` into the table, rewriting only the affected partitions.

        ``combine`` receives the union of those partitions' existing rows and the changes, and
        returns their new contents.
        """
        changes = materialize(changes)
        affected_parts = self.table.parts_of(changes)
        union_df = self.read(affected_parts).unionByName(
            changes, allowMissingColumns=True
        )
        return self.replace(affected_parts, combine(union_df), **notes)
