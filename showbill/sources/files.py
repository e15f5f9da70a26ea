"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = (".", "_")
# Resolve by fully qualified name: chained attribute access would search the JVM classpath once per segment.
_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, _PATH_CLASS)(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(
            name for name in entry_names if not name.startswith(_HIDDEN_PREFIXES)
        )

    def files(self) -> Iterator[Location]:
        """Lazily yield the non-hidden files under this folder, recursively, or this location if it is a file."""
        if self._system.getFileStatus(self._path).isFile():
            yield self
            return
        entries = self._system.listStatusIterator(self._path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(_HIDDEN_PREFIXES):
                yield from (self / name).files()

    def read_tail(self, num_bytes: int) -> bytes:
        stream = self._system.open(self._path)
        try:
            stream.seek(
                max(self._system.getFileStatus(self._path).getLen() - num_bytes, 0)
            )
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        folder, _ = self.path.rsplit("/", 1)
        temp_file = Location(self.spark, f"{folder}/_pending-{uuid.uuid4().hex}")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, destination: Location) -> None:
        """Rename this path, raising `FileExistsError` if the destination exists."""
        if destination.exists():
            raise FileExistsError(destination.path)
        if not self._system.rename(self._path, destination._path):
            raise OSError(f"could not rename {self.path} to {destination.path}")

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)
