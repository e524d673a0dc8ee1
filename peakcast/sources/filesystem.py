"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_of(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files in this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the modification time in milliseconds. For a folder, this is when a file was last added or removed."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def fingerprint(self) -> str:
        """Return a string for change detection, built from metadata without reading file contents."""
        return f"{self.location}, {self.size()} bytes, modified at {self.modified()}"

    def children(self) -> list[str]:
        """List the entry names in this folder, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._system.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def publish_text(self, text: str) -> None:
        """Create this file atomically, so that readers never see a partial write."""

        def write_text(temp_path: str) -> None:
            stream = self._system.create(self._path_of(temp_path), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

        self.publish(write_text)

    def publish(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a temporary path that Spark's readers ignore, then rename it to this path."""
        temp_path = f"{self._path.getParent().toString()}/_{uuid4().hex}.draft"
        write_fn(temp_path)
        if self.exists() or not self._system.rename(
            self._path_of(temp_path), self._path
        ):
            raise FileExistsError(f"{self.location} was published by another writer")


class TemporaryFolder(SharedPath):
    """A temporary folder under ``parent``, deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
