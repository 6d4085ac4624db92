"""Streaming jobs for host command output.

Duplicate outputs share a capture time, so each batch is deduplicated only against the matching date partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import hour_start
from martwright.plans.hosts.readings import parse_usage_readings
from martwright.sources import filesystem
from martwright.sources.deliveries import get_delivery_dates
from martwright.sources.store import TableStore, Transaction
from martwright.streaming.micro_batches import start_batches, start_transactional_stream

TEXTS_SCHEMA = "text_id bigint, host string, origin string, captured_at timestamp_ntz, received_at timestamp_ntz, body string"

_DAY = "sample_day"
_READINGS_SCHEMA = "text_id bigint, host string, captured_at timestamp_ntz, sample_day date, metric string, used_pct double"
_COUNTED = "counted_readings"
_HOURS = "cpu_hours"
_HOURS_SCHEMA = "host string, hour_start timestamp_ntz, readings bigint, cpu_sum double, max_cpu_pct double"


def _get_new_readings(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Deduplicate the batch, drop readings that are already stored, and rebalance by day for writing."""
    matching_days_df = existing_df.filter(
        F.col(_DAY).isin(*get_delivery_dates(batch, _DAY))
    )
    return (
        batch.distinct()
        .join(matching_days_df, "text_id", "left_anti")
        .hint("rebalance", _DAY)
    )


def daily_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table that :func:`append_daily_readings` maintains in ``folder``."""
    readings = spark.read.schema(_READINGS_SCHEMA).parquet(f"{folder}/readings")
    return readings.select("text_id", "host", "captured_at", _DAY, "metric", "used_pct")


def append_daily_readings(
    host_texts: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append each command output's reading exactly once, partitioned by capture date.

    The table is plain Parquet. Replays are idempotent: a replayed batch appends only the rows not yet written.
    """
    spark = host_texts.sparkSession
    filesystem.make_folder(spark, f"{folder}/readings")

    def append_batch(batch: DataFrame, _: int) -> None:
        new_readings = _get_new_readings(batch, daily_readings(spark, folder))
        new_readings.write.parquet(
            f"{folder}/readings", mode="append", partitionBy=_DAY
        )

    return start_batches(
        parse_usage_readings(host_texts), f"{folder}/_checkpoint", append_batch, every
    )


def _update_hourly_cpu(transaction: Transaction, batch: DataFrame) -> None:
    processed_df = transaction.read(_COUNTED, or_empty=_READINGS_SCHEMA)
    new_readings = transaction.append(
        _COUNTED,
        _get_new_readings(batch.dropna(subset="used_pct"), processed_df),
        partition_by=[_DAY],
    )
    increments = new_readings.select(
        "host",
        hour_start(F.col("captured_at")).alias("hour_start"),
        F.lit(1).alias("readings"),
        F.col("used_pct").alias("cpu_sum"),
        F.col("used_pct").alias("max_cpu_pct"),
    )
    transaction.accumulate(
        _HOURS,
        increments,
        ["host", "hour_start"],
        F.sum("readings").alias("readings"),
        F.sum("cpu_sum").alias("cpu_sum"),
        F.max("max_cpu_pct").alias("max_cpu_pct"),
        rising="hour_start",
    )


def maintain_hourly_cpu(
    host_texts: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain hourly CPU aggregates per host. Late readings update the hour in which they were captured."""
    return start_transactional_stream(
        parse_usage_readings(host_texts.filter(F.col("origin") == "top")),
        store,
        _update_hourly_cpu,
        every,
    )


def hourly_cpu(store: TableStore) -> DataFrame:
    """Return the current count, mean and maximum of CPU readings per host and hour."""
    avg_cpu_pct = (F.col("cpu_sum") / F.col("readings")).alias("avg_cpu_pct")
    return store.read(_HOURS, or_empty=_HOURS_SCHEMA).select(
        "host", "hour_start", "readings", avg_cpu_pct, "max_cpu_pct"
    )
