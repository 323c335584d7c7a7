"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


class Files:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own_folders: list[str] = []

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def names_in(self, folder: str) -> Iterator[str]:
        """Lazily yield the entry names in a folder, or nothing if it doesn't exist."""
        if self.exists(folder):
            listing = self._system.listStatusIterator(self._path(folder))
            while listing.hasNext():
                yield listing.next().getPath().getName()

    def bytes_in(self, folder: str) -> int:
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, folder: str, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{folder}/{unique_name('.draft')}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, f"{folder}/{name}")

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Return a unique path and register it for cleanup by `remove_temporary_folders`."""
        self._own_folders.append(f"{parent}/{unique_name(prefix)}")
        return self._own_folders[-1]

    def remove_temporary_folders(self) -> None:
        while self._own_folders:
            self._system.delete(self._path(self._own_folders.pop()), True)

    def application_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the Spark application exits."""
        folder = f"{parent}/{unique_name(prefix)}"
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder
