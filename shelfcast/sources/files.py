"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import json
import posixpath
import uuid
from collections.abc import Collection
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.uri = uri
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(uri).getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    @property
    def qualified(self) -> str:
        """The fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path(self.uri)).toString()

    def child(self, name: str) -> str:
        """Return the URI of the entry ``name`` in this directory."""
        return posixpath.join(self.uri, name)

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for an entry the caller will write, and track it for cleanup."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def discard_own(self, but: Collection[str]) -> None:
        """Delete only the entries created through this instance, except those in ``but``."""
        for name in self._made.difference(but):
            self._system.delete(self._path(self.child(name)), True)
            self._made.remove(name)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._system.globStatus(self._path(self.child(pattern))) or []
        return sorted(status.getPath().getName() for status in statuses)

    def read_json(self, name: str) -> Any:
        """Parse a small JSON file."""
        stream = self._system.open(self._path(self.child(name)))
        try:
            return json.loads(
                self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
            )
        finally:
            stream.close()

    def publish_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file, failing if it already exists."""
        temp_path = self._path(self.child(f"draft-{uuid.uuid4().hex}"))
        target_path = self._path(self.child(name))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.child(name)} was written by another run")
        self._made.add(name)


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, posixpath.join(parent, uuid.uuid4().hex))
        self._system.mkdirs(self._path(self.uri))
        self._system.deleteOnExit(self._path(self.uri))

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._path(self.uri), True)
        self._system.cancelDeleteOnExit(self._path(self.uri))
