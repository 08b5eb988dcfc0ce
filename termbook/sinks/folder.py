"""File utilities for any file system that Spark is configured for."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def validate_name(name: str) -> str:
    """Validate that ``name`` can only refer to a folder's non-hidden direct child and return it."""
    if not name or name[0] in "._" or set(name) & set("/\\:*?[]{}"):
        raise ValueError(f"{name!r} cannot be used as the name of an output")
    return name


class Folder:
    """A folder on local disk, HDFS or an object store. Names are relative to its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._at(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted, non-hidden entry names in this folder or its subfolder ``name``."""
        if not self.has(name):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )
        return sorted(child for child in names if child[0] not in "._")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{new_name} already exists")
        if not self._files.rename(self._at(name), target):
            raise OSError(f"could not create {self.path}/{new_name}")

    @contextmanager
    def replacing(self, name: str) -> Iterator[Folder]:
        """Yield a staging folder that replaces the subfolder ``name`` if the block succeeds.

        Any previous version is moved to the hidden ``_superseded`` subfolder for a retention job.
        """
        unique_name = f"{validate_name(name)} {uuid.uuid4().hex[:8]}"
        yield Folder(self._spark, f"{self.path}/_drafts/{unique_name}")
        if self.has(name):
            self.rename(name, f"_superseded/{unique_name}")
        self.rename(f"_drafts/{unique_name}", name)

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        temp_path = self._at(validate_name(name))
        if self._files.exists(temp_path):
            raise FileExistsError(f"{self.path}/{name} already exists")
        self._files.mkdirs(temp_path)
        self._files.deleteOnExit(temp_path)
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, name: str) -> Iterator[str]:
        """Yield the path of a new subfolder that is deleted when the block exits."""
        path = self.make_temporary(name)
        try:
            yield path
        finally:
            self._files.delete(self._at(name), True)
            self._files.cancelDeleteOnExit(self._at(name))

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
