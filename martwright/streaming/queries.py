"""Queries that run each streaming job over all available files in a dataset folder, writing to a new target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.reviews import business_history
from martwright.plans.reviews.feeds import LINES_SCHEMA
from martwright.sources.datasets import load_table, table_path
from martwright.sources.store import TableStore
from martwright.sources.workspace import new_scratch_path
from martwright.streaming import hosts, ledger, reviews
from martwright.streaming.micro_batches import read_arrivals


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: str
) -> DataFrame:
    return read_arrivals(spark, table_path(data_dir, table), schema)


def stream_metric_daily_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reading per command output, each appended exactly once to its date partition."""
    folder = new_scratch_path(spark, "stream")
    host_texts = _read_table_stream(spark, data_dir, "host_texts", hosts.TEXTS_SCHEMA)
    hosts.append_daily_readings(host_texts, folder).awaitTermination()
    return hosts.daily_readings(spark, folder)


def stream_host_hourly_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean and maximum of CPU readings per host and hour."""
    store = TableStore.fresh(spark, "stream")
    hosts.maintain_hourly_cpu(
        _read_table_stream(spark, data_dir, "host_texts", hosts.TEXTS_SCHEMA), store
    ).awaitTermination()
    return hosts.hourly_cpu(store)


def stream_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and review count for each reviewed business."""
    store = TableStore.fresh(spark, "stream")
    reviews.maintain_ratings(
        _read_table_stream(spark, data_dir, "review_json", LINES_SCHEMA), store
    ).awaitTermination()
    return reviews.read_business_ratings(store)


def stream_business_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the versioned business dimension by merging snapshots as they arrive."""
    store = TableStore.fresh(spark, "stream")
    lines = read_arrivals(
        spark, table_path(data_dir, "business_json"), LINES_SCHEMA, files_per_batch=None
    )
    reviews.maintain_business_history(lines, store).awaitTermination()
    return store.read(business_history.DIMENSION, or_empty=business_history.SCHEMA)


def stream_customer_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest requested value of each customer contact field, however late patches arrive."""
    store = TableStore.fresh(spark, "stream")
    requests = _read_table_stream(
        spark, data_dir, "shop_requests", ledger.REQUESTS_SCHEMA
    )
    ledger.maintain_latest_values(
        requests, load_table(spark, data_dir, "shop_customers"), store
    ).awaitTermination()
    return ledger.read_latest_values(store)


def stream_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested order's line count and total, whether its header or its lines arrive first."""
    store = TableStore.fresh(spark, "stream")
    requests = _read_table_stream(
        spark, data_dir, "shop_requests", ledger.REQUESTS_SCHEMA
    )
    ledger.maintain_orders(
        requests, load_table(spark, data_dir, "shop_products"), store
    ).awaitTermination()
    return ledger.read_assembled_orders(store)
