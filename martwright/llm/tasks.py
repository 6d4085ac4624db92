"""Helpers for distributing code, model files and text to Spark's Python workers."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from martwright.llm.columns import text_or_empty
from martwright.sources import filesystem
from martwright.sources.workspace import new_scratch_path

Item = TypeVar("Item")
TextsFunction = Callable[[list[bytes]], pa.Array]

# Bytes of text a task processes at a time. Intermediate arrays can be tens of times larger than the input.
SLICE_BYTES = 2 << 20

_PACKAGE = Path(__file__).resolve().parents[1]
_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application, even if it is not installed there."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in _PACKAGE.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE.parent))
        path = f"{new_scratch_path(spark, _PACKAGE.name)}.zip"
        filesystem.create_small_file(spark, path, buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def read_model_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer model file. A path without a scheme is local to the driver; executors never open it."""
    return (
        filesystem.read_small_bytes(spark, path)
        if ":/" in path
        else Path(path).read_bytes()
    )


def iter_slices(
    items: Iterable[Item], size_fn: Callable[[Item], int], limit: int = SLICE_BYTES
) -> Iterator[list[Item]]:
    """Yield consecutive batches of items, ending each batch once its total size reaches or exceeds ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item) + 1
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def map_texts(
    spark: SparkSession,
    text: Column | str,
    make_batch_fn: Callable[[], TextsFunction],
    schema: str,
) -> Column:
    """Compute a column from ``text`` with an Arrow UDF.

    Each task calls ``make_batch_fn`` once and applies the returned function to batches of UTF-8 texts.
    """
    ship_package(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            yield from map(
                batch_fn, iter_slices((value.as_py() for value in batch), len)
            )

    return F.arrow_udf(process_batches, schema)(utf8_bytes(text))


def sizes_to_offsets(sizes: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    sizes = sizes if isinstance(sizes, np.ndarray) else np.fromiter(sizes, np.int64)
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
