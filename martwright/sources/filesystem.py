"""Lightweight metadata operations on any Hadoop-compatible file system. Table data is never read or written here."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def read_small_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_small_bytes(spark, path).decode()


def create_small_file(spark: SparkSession, path: str, content: str | bytes) -> None:
    """Create a file atomically. Raise ``FileExistsError`` if it already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


class ScratchFolder:
    """A temporary folder with a unique random name. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._file_system, self._hadoop_path = _resolve_hadoop_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)
