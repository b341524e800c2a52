"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import SparkSession


def unique_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


class Location:
    """A file or folder on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri.rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    @property
    def qualified(self) -> str:
        """The fully qualified URI, including the file system scheme."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        statuses = self._system.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Fetching one "{a,b,...}" string from the JVM is much faster than fetching thousands of objects.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        prefix = self._system.makeQualified(self._path).toString()
        return sorted(name[:-1] for name in listing.split(f"{prefix}/")[1:])

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move_to(self, target: Location) -> None:
        """Move this file or folder to `target`, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


class TemporaryFolder(Location):
    """A new folder that is deleted on application exit unless it has been moved."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent._spark, f"{parent.uri}/{prefix}-{unique_name()}")
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
