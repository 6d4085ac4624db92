"""Task-side file I/O on a shared file system, for formats that Spark has no writer for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from martwright.sources import filesystem


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if ":/" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def create_output_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its qualified path. If it is not empty, raise instead of clearing it."""
    folder = filesystem.qualify_path(spark, path)
    if filesystem.glob_exists(spark, f"{folder}/*"):
        raise FileExistsError(f"{folder} is not empty")
    filesystem.make_folder(spark, folder)
    return folder


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted file system are memory-mapped for zero-copy reads."""
    file_system, resolved_path = _resolve_filesystem(path)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(resolved_path)
    return file_system.open_input_file(resolved_path)


@contextmanager
def create_file(path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename on success, so repeated task attempts leave one complete file."""
    file_system, resolved_path = _resolve_filesystem(path)
    temp_path = f"{resolved_path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(temp_path, resolved_path)
