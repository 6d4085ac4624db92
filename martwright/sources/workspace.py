"""Intermediate results, kept in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from martwright.session import is_local
from martwright.sources.filesystem import ScratchFolder

_active_scratch_folder: ContextVar[ScratchFolder | None] = ContextVar(
    "open_scratch", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. On a cluster, no folder that the library could pick
    would be visible to every executor.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        context.setCheckpointDir(
            checkpoint_dir or tempfile.mkdtemp(prefix="martwright-")
        )
    return context.getCheckpointDir()


def fresh_name(label: str) -> str:
    """Generate a folder or namespace name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{fresh_name(label)}"


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    reader: SparkSession | None = None,
) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, using ``reader`` if given or else its own session.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size statistics, so
    a later join broadcasts the data only if it is small and can otherwise split skewed keys. Spark cannot apply
    skew join optimization when the other side comes directly from an aggregation on the join key.
    """
    spark = reader or rows.sparkSession
    scratch = _active_scratch_folder.get()
    path = f"{scratch.path if scratch else shared_folder(spark)}/{fresh_name('stage')}"
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything that :func:`materialize` wrote inside the block."""
    scratch = ScratchFolder(spark, shared_folder(spark))
    token = _active_scratch_folder.set(scratch)
    try:
        yield
    finally:
        _active_scratch_folder.reset(token)
        scratch.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
