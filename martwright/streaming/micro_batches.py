"""Stream incoming files and apply each micro-batch to stored tables exactly once.

Late and duplicate rows can arrive after any delay, so no watermark could evict state without losing data. IDs
that must be retained indefinitely are therefore kept in Parquet tables, not in the executors' state stores.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.sources import filesystem
from martwright.sources.store import TableStore, Transaction
from martwright.sources.workspace import materialize, scratch_scope

LAST_BATCH_ID_KEY = "last_batch_id"

# Limit the batch size so that little work is lost if the job stops while processing a backlog.
FILES_PER_BATCH = 10_000


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, oldest first. ``path`` may also be a single file.

    If ``files_per_batch`` is None, each batch includes all available files and so never splits a delivery.
    """
    if filesystem.is_file(spark, path):
        # The file source accepts only folders and globs, so use a glob that matches just this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_batches(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handle`` on each micro-batch.

    ``every`` is the trigger interval. If omitted, the query processes all available data and stops.

    Each batch is first materialized to scratch space, so it is parsed only once however often it is used. Its joins
    are planned with accurate size statistics in the caller's session, where adaptive query execution is enabled.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handle(materialize(batch, reader=spark), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        process_batch
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def start_transactional_stream(
    stream: DataFrame,
    store: TableStore,
    apply_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Apply each micro-batch to a store, which also holds the stream's checkpoint.

    The batch ID is committed atomically with the batch's changes, so replays of committed batches are skipped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as transaction:
            if batch_id > transaction.progress.get(LAST_BATCH_ID_KEY, -1):
                apply_batch(transaction, batch)
                transaction.progress[LAST_BATCH_ID_KEY] = batch_id

    return start_batches(stream, f"{store.folder}/_checkpoint", commit_batch, every)
