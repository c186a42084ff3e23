"""Helpers for small files and directories on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries matching a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._at(pattern))
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last matching name, if any, without fetching the others from the JVM."""
        matches = self._files.globStatus(self._at(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a new text file atomically."""
        target = self._at(name)
        temp_path = self._hadoop_path(target.getParent(), f"_{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._at(""))

    def move_to(self, path: str) -> None:
        """Rename the directory to ``path``, which must not already exist."""
        target = self._hadoop_path(path)
        if self._files.exists(target) or not self._files.rename(self._at(""), target):
            raise OSError(f"{self.path} can't be moved to {path}")

    @classmethod
    def until_exit(cls, spark: SparkSession, prefix: str) -> Folder:
        """Create a uniquely named directory that is deleted when the process exits."""
        folder = cls(spark, f"{prefix}-{uuid.uuid4().hex}")
        folder._files.mkdirs(folder._at(""))
        folder._files.deleteOnExit(folder._at(""))
        return folder

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named directory that is deleted when the ``with`` block exits."""
        folder = cls(spark, f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield folder
        finally:
            folder._files.delete(folder._at(""), True)
