"""Helpers for Python code that runs on executors: package distribution and shared file access.

Tasks have no Hadoop client, so they open files through ``pyarrow.fs``.
"""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from tierlake.files import Folder
from tierlake.scratch import create_scratch_dir

_contexts_with_code: weakref.WeakSet = weakref.WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_code:
        return
    package_dir = Path(__file__).resolve().parent
    if package_dir.is_dir():
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for source in package_dir.rglob("*.py"):
                zip_file.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        name = f"{package_dir.name}-{folder.uri[-12:]}.zip"
        folder.write_bytes(name, archive.getvalue())
        spark.sparkContext.addPyFile(folder.path(name))
    _contexts_with_code.add(spark.sparkContext)


def open_file(location: str, mapped: bool = False) -> pa.NativeFile:
    """Open a file for random-access reads. If ``mapped``, a local file is memory-mapped for zero-copy reads."""
    filesystem, path = _resolve_filesystem(location, mapped)
    return filesystem.open_input_file(path)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically, so that a retried task can safely write it again."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _resolve_filesystem(
    location: str, mapped: bool = False
) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:") or "://" not in location:
        return fs.LocalFileSystem(use_mmap=mapped), location.removeprefix(
            "file:"
        ).replace("///", "/")
    return fs.FileSystem.from_uri(location)
