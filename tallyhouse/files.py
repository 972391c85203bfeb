"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def absolute_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._fs.makeQualified(self._at("")).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._fs.makeQualified(self._at("")).toString()

    def uri(self) -> str:
        """Return the :meth:`qualified` path as a percent-encoded URI."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def size(self) -> int:
        """Return the total size in bytes of the files at or under this path."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def file_count(self) -> int:
        """Count files recursively."""
        return self._fs.getContentSummary(self._at("")).getFileCount()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._at(""))
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary file and renaming it."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        if parent := posixpath.dirname(target):
            self._fs.mkdirs(self._at(parent))
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target} already exists")
        if not self._fs.rename(self._at(source), self._at(target)):
            raise OSError(f"could not rename {source} to {target} in {self.path}")


class TemporaryFolder(Folder):
    """A uniquely named folder under ``parent``. Only temporary folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._at(""), True)
