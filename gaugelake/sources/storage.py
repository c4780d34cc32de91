"""File system operations for HDFS, object store and local paths."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, compress

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip files and directories with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
_MAX_PARALLEL_CALLS = 16


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _hadoop_path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        """Return whether the path is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._files.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or [] if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._hadoop_path)

    def touch(self) -> None:
        """Create an empty marker file."""
        self._files.createNewFile(self._hadoop_path)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, which must not exist yet."""
        stream = self._files.create(self._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, whose parent must exist."""
        if not self._files.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def merge_into(self, target: Location) -> None:
        """Recursively move this directory's non-hidden entries into ``target``.

        Subdirectories missing from ``target`` are moved whole. Nothing is overwritten, and an
        interrupted merge is safe to retry. Moves run in parallel because renames are slow on
        object stores.
        """
        pending = [(self / name, target / name) for name in self.names()]
        with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
            while pending:
                child_moves = pool.map(
                    lambda pair: pair[0]._move_or_open(pair[1]), pending
                )
                pending = list(chain.from_iterable(child_moves))

    def _move_or_open(self, target: Location) -> list[tuple[Location, Location]]:
        """Move to ``target`` if it is absent; otherwise return the child path pairs to merge."""
        if not target.exists():
            self.move_to(target)
            return []
        return (
            []
            if self.is_file()
            else [(self / name, target / name) for name in self.names()]
        )

    def remove(self) -> None:
        """Recursively delete this path. Intended for working directories the caller created."""
        self._files.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        """Schedule a working directory the caller created for deletion on application exit."""
        self._files.deleteOnExit(self._hadoop_path)


def filter_existing(locations: Sequence[Location]) -> list[Location]:
    """Return the locations that exist, checking them in parallel."""
    with ThreadPoolExecutor(_MAX_PARALLEL_CALLS) as pool:
        return list(compress(locations, pool.map(Location.exists, locations)))
