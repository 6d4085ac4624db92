"""Entry points that run the host metric jobs on a dataset folder. Jobs that write use a new scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.hosts import readings, records, reports
from martwright.plans.hosts.daily_logs import DailyLogs
from martwright.sources.datasets import load_table
from martwright.sources.workspace import new_scratch_path


def _load_host_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "host_texts")


def host_metrics_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive CPU, memory and disk usage per host and sample from raw command output."""
    return readings.derive_metrics(_load_host_texts(spark, data_dir))


def host_metric_logging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every sample to its host's daily text log, then read the records back."""
    logs = DailyLogs(spark, new_scratch_path(spark, "host_logs"))
    logs.append(_load_host_texts(spark, data_dir))
    return logs.read().drop("mem_pct")


def metric_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs sent by hosts into one typed row per record, including malformed records."""
    return records.parse_logs(_load_host_texts(spark, data_dir))


def host_daily_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CPU, memory and disk usage per host and day from command output and logs."""
    return reports.daily_utilisation(_load_host_texts(spark, data_dir))


def host_sampling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 20 minutes between a host's consecutive samples."""
    return reports.find_sampling_gaps(_load_host_texts(spark, data_dir))


def host_overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a host's CPU usage stayed at or above 90 percent for at least three samples."""
    return reports.find_overload_episodes(_load_host_texts(spark, data_dir))


def approx_cpu_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median, 95th and 99th percentiles of CPU usage per host."""
    return reports.cpu_percentiles(_load_host_texts(spark, data_dir))


def host_disk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each host's disk usage one week after its last reading using linear regression."""
    return reports.forecast_disk_usage(_load_host_texts(spark, data_dir))
