"""File operations for publishing tables on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._path_class(root)
        self._fs = root_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.root: str = self._fs.makeQualified(root_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._fs.exists(self._path(path))

    def make(self, path: str) -> None:
        """Create a directory if it does not exist."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target} in {self.root}")

    def publish_line(self, path: str, line: str) -> None:
        """Write a single-line file atomically."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(line.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def read_last_line(self, pattern: str) -> str | None:
        """Read the last single-line file, by name, matching a glob. Return None if none match."""
        matches = self._fs.globStatus(self._path(pattern))
        if not matches:
            return None
        stream = self._fs.open(matches[len(matches) - 1].getPath())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _path(self, path: str):
        return self._path_class(f"{self.root}/{path}")
