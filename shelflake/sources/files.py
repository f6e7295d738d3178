"""File operations on any file system accessible to the Spark session."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


@contextmanager
def one_listing_task_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism to one task per core, unless already configured.

    Spark defaults to one task per directory, or one per file when streaming. With thousands of
    small files, launching those tasks takes longer than reading the files.
    """
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_LISTING_PARALLELISM_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_LISTING_PARALLELISM_SETTING)


def resolve_arrow_location(path: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder`` path to a PyArrow file system and path for use in executor tasks."""
    return FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", path), safe=":/@"))


class Folder:
    """A directory that may not exist yet. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether this directory, or the named entry in it, exists."""
        return self._system.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """List the sorted entry names in this directory or a subdirectory; empty if missing."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._resolve(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def create(self, name: str = "") -> None:
        """Create this directory or a subdirectory if it does not exist."""
        self._system.mkdirs(self._resolve(name))

    def create_marker(self, name: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._system.create(self._resolve(name), False).close()

    def set_time(self, name: str, mtime_ms: int) -> None:
        """Set a file's modification time, which determines the order streams read files in."""
        self._system.setTimes(self._resolve(name), mtime_ms, -1)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(self / target)
        self.create(posixpath.dirname(target))
        if not self._system.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"cannot move {self / source} to {self / target}")

    def create_temporary(self, name: str) -> str:
        """Create a new subdirectory that is deleted on application exit and return its path."""
        if self.exists(name):
            raise FileExistsError(self / name)
        self.create(name)
        self._system.deleteOnExit(self._resolve(name))
        return self / name

    def _resolve(self, name: str) -> JavaObject:
        return self._path_type(self / name)
