"""Helpers for folders and small metadata files on any Hadoop-compatible file system.

Output is written to a staging path and then renamed into place, so a crash never exposes a partial
result. Like Spark's streaming checkpoints, this requires a file system with atomic renames.
Nothing is ever overwritten or deleted.
"""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._file_system().exists(self._hadoop_path())

    def require_absent(self) -> None:
        """Raise ``FileExistsError`` if this path already exists."""
        if self.exists():
            raise FileExistsError(f"Refusing to overwrite {self.path}")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system().listStatus(self._hadoop_path())
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self) -> dict:
        with closing(self._file_system().open(self._hadoop_path())) as stream:
            return json.loads(stream.readAllBytes())

    def write_json(self, content: dict) -> None:
        with closing(self._file_system().create(self._hadoop_path(), False)) as stream:
            stream.write(json.dumps(content, indent=1).encode())

    def move_to(self, target: "Location") -> None:
        """Rename this file or folder to ``target``, which must not exist."""
        target.require_absent()
        file_system = self._file_system()
        file_system.mkdirs(target._hadoop_path().getParent())
        if not file_system.rename(self._hadoop_path(), target._hadoop_path()):
            raise OSError(f"Could not rename {self.path} to {target.path}")

    @contextmanager
    def staged(self) -> Iterator["Location"]:
        """Yield a hidden staging path in the same folder, and rename it to this path on success."""
        self.require_absent()
        parent = self._file_system().makeQualified(self._hadoop_path()).getParent()
        staging = Location(self.spark, parent.toString()) / f"_staging-{uuid4().hex}"
        yield staging
        staging.move_to(self)

    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    def _file_system(self) -> JavaObject:
        return self._hadoop_path().getFileSystem(self.spark._jsc.hadoopConfiguration())
