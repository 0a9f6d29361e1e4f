"""File utilities for any Hadoop-compatible filesystem, using the Spark session's credentials."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    files: int
    bytes: int


class Folder:
    """A directory on shared storage. File names are resolved relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop
        self._new_path = self._hadoop.fs.Path
        root = self._new_path(str(location))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString().rstrip("/")

    @property
    def url(self) -> str:
        """The URL-encoded location, matching the source file paths that Spark reports for rows."""
        return self._path("").toUri().toString().rstrip("/")

    def path(self, name: str) -> str:
        """Return the full path of ``name``. Absolute paths and URIs are returned unchanged."""
        return name if ":/" in name or name.startswith("/") else f"{self.uri}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def usage(self, names: Iterable[str]) -> StorageUsage:
        """Return the total file count and size in bytes under ``names``."""
        summaries = [self._fs.getContentSummary(self._path(name)) for name in names]
        return StorageUsage(
            sum(s.getFileCount() for s in summaries),
            sum(s.getLength() for s in summaries),
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString()[len(self.uri) + 1 :] for status in statuses
        )

    def count(self, pattern: str) -> int:
        """Count the paths that match ``pattern``."""
        return len(self._fs.globStatus(self._path(pattern)) or [])

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if another writer created it first."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_bytes(temp_name, text.encode())
        try:
            if self._fs.getUri().getScheme() != "file":
                return self.rename(temp_name, name)
            # A local rename would overwrite a concurrently created file; a hard link fails instead.
            os.link(
                *(
                    self._path(file_name).toUri().getPath()
                    for file_name in (temp_name, name)
                )
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(self._path(temp_name), False)

    def rename(self, src: str, dst: str) -> bool:
        """Rename ``src`` to ``dst``. Return False if ``dst`` already exists."""
        return not self.exists(dst) and self._fs.rename(
            self._path(src), self._path(dst)
        )

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted on application exit, and return its path."""
        name = self._create_subfolder(prefix)
        self._fs.deleteOnExit(self._path(name))
        return self.path(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield the path of a temporary subdirectory that is deleted when the ``with`` block exits."""
        name = self._create_subfolder(prefix)
        try:
            yield self.path(name)
        finally:
            self._fs.delete(self._path(name), True)

    def _create_subfolder(self, prefix: str) -> str:
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        return name

    def _path(self, name: str):
        return self._new_path(self.path(name))
