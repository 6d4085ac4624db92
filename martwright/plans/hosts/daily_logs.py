"""Text logs of usage records, with one log per host and day.

Each log is a folder, ``logs/host=<host>/log_name=data_log_<yyyyMMdd>.txt``, to which every run appends files.
Record timestamps are truncated to seconds, so they cannot identify which samples have been logged. A write-ahead
journal next to the logs tracks this: samples are committed to it before they are written as text.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.frames import shuffle_partitions
from martwright.plans.hosts.readings import derive_metrics
from martwright.plans.hosts.records import (
    HEADER_DELIMITER,
    format_record,
    parse_records,
)
from martwright.sources import filesystem
from martwright.sources.datasets import empty_table
from martwright.sources.deliveries import get_delivery_dates
from martwright.sources.store import TableStore, Transaction
from martwright.sources.workspace import materialize

_SAMPLES = "samples"
_LATE = "late_readings"
_READINGS = ("cpu_pct", "mem_used_mb", "mem_total_mb", "disk_pct", "disk_size")
_LATE_SCHEMA = "host string, captured_at timestamp_ntz, reading string, value string, reason string, day date"
_UNWRITTEN_DAYS = "unwritten_days"
_SAFE_HOST_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"


def _log_name(day: Column) -> Column:
    return F.date_format(day, "'data_log_'yyyyMMdd'.txt'")


def _host_folder(host: Column) -> Column:
    """Return the hostname, or its hash if it is not a safe folder name on every file system."""
    return F.when(host.rlike(_SAFE_HOST_PATTERN), host).otherwise(
        F.concat(F.lit("~"), F.sha2(host, 256))
    )


def _format_log_records(samples_df: DataFrame) -> DataFrame:
    return samples_df.select(
        _host_folder(F.col("host")).alias("host"),
        _log_name(F.col("day")).alias("log_name"),
        format_record().alias("record"),
        "captured_at",
    )


def _repartition_logs(df: DataFrame) -> DataFrame:
    """Range-partition rows so that each log gets one file per run, or several for a high-volume host.

    The partition count is fixed because the main cost is opening files, which adaptive coalescing ignores.
    """
    return df.repartitionByRange(shuffle_partitions(df), "host", "captured_at")


def _save_late_readings(
    journal: Transaction,
    samples_df: DataFrame,
    logged_df: DataFrame,
    days: Sequence[date],
) -> None:
    """Save late-arriving readings that are missing from logged records, skipping any already saved."""

    def unpivot_readings(df: DataFrame) -> DataFrame:
        string_cols = [F.col(name).cast("string").alias(name) for name in _READINGS]
        return df.unpivot(
            ["host", "captured_at", "day"], string_cols, "reading", "value"
        )

    join_keys = ["host", "captured_at", "reading"]
    existing_df = journal.read(_LATE, or_empty=_LATE_SCHEMA).filter(
        F.col("day").isin(*days)
    )
    missing_df = (
        unpivot_readings(logged_df)
        .filter(F.col("value").isNull())
        .join(existing_df, join_keys, "left_anti")
    )
    late_df = materialize(
        unpivot_readings(samples_df)
        .dropna(subset="value")
        .join(missing_df, join_keys, "left_semi")
    )
    if not late_df.isEmpty():
        journal.append(
            _LATE,
            late_df.withColumn("reason", F.lit("after_its_record")).select(
                *existing_df.columns
            ),
            ["day"],
        )


class DailyLogs:
    """Reader and writer for the daily logs under one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._logs = f"{folder}/logs"
        self._journal = TableStore(spark, f"{folder}/journal")

    def append(self, texts_df: DataFrame) -> None:
        """Append every sample that has not been logged yet.

        Records are immutable once written. Late-arriving readings are available from :meth:`late_readings`.
        """
        filesystem.make_folder(self._spark, self._logs)
        self._finish_stopped_run()
        day = F.col("captured_at").cast("date")
        with self._journal.transaction() as journal:
            days = get_delivery_dates(texts_df.withColumn("day", day), "day")
            samples_df = derive_metrics(texts_df).withColumn("day", day)
            logged_df = journal.read(_SAMPLES, or_empty=samples_df.schema).filter(
                F.col("day").isin(*days)
            )
            if _SAMPLES in journal:
                samples_df = materialize(samples_df)
                _save_late_readings(journal, samples_df, logged_df, days)
            samples_df = samples_df.join(
                logged_df, ["host", "captured_at"], "left_anti"
            ).hint("rebalance", "day")
            samples_df = journal.append(_SAMPLES, samples_df, partition_by=["day"])
            journal.progress[_UNWRITTEN_DAYS] = [
                log_day.isoformat() for log_day in days
            ]
        self._write(_format_log_records(_repartition_logs(samples_df)))

    def read(self) -> DataFrame:
        """Return one row per record, with its ``host`` and ``log_name``."""
        hosts_df = (
            self._journal.read(_SAMPLES)
            .select("host")
            .distinct()
            .filter(~F.col("host").rlike(_SAFE_HOST_PATTERN))
        )
        host_lookup_df = hosts_df.select(
            _host_folder(F.col("host")).alias("host"), F.col("host").alias("full_name")
        )
        records_df = self._read_records().join(
            materialize(host_lookup_df), "host", "left"
        )
        return parse_records(
            records_df.select(
                F.coalesce("full_name", "host").alias("host"), "log_name", "record"
            )
        )

    def late_readings(self) -> DataFrame:
        """Return readings that arrived after their sample was logged, with host, capture time, name and value."""
        return self._journal.read(_LATE, or_empty=_LATE_SCHEMA).drop("day")

    def _read_records(self, days: Sequence[date] = ()) -> DataFrame:
        """Read the records for ``days``, listing only their partitions. Read all days if none are given."""
        name_glob = (
            "data_log_{"
            + ",".join(f"{day.year:04}{day:%m%d}" for day in days)
            + "}.txt"
        )
        path = f"{self._logs}/host=*/log_name={name_glob}" if days else self._logs
        if not filesystem.glob_exists(self._spark, path if days else f"{path}/host=*"):
            return empty_table(
                self._spark, "host string, log_name string, record string"
            )
        # Split on the header delimiter, which keeps files splittable. Empty lines also occur within records.
        reader = self._spark.read.schema(
            "value string, host string, log_name string"
        ).option("basePath", self._logs)
        raw_df = reader.text(path, lineSep=f"\n{HEADER_DELIMITER} ")
        record_text = F.substring_index(
            F.regexp_replace(
                "value", rf"\A(?:{HEADER_DELIMITER} )?", f"{HEADER_DELIMITER} "
            ),
            "\n",
            7,
        )
        return raw_df.select(
            "host", "log_name", F.concat(record_text, F.lit("\n")).alias("record")
        )

    def _write(self, df: DataFrame) -> None:
        sorted_df = df.sortWithinPartitions("host", "log_name", "captured_at").select(
            "host", "log_name", "record"
        )
        sorted_df.write.partitionBy("host", "log_name").mode("append").text(
            self._logs, lineSep="\n"
        )
        with self._journal.transaction() as journal:
            journal.progress[_UNWRITTEN_DAYS] = []

    def _finish_stopped_run(self) -> None:
        """Recover an interrupted run by writing records that were committed to the journal but never logged."""
        journal = self._journal.snapshot()
        days = [
            date.fromisoformat(day) for day in journal.progress.get(_UNWRITTEN_DAYS, [])
        ]
        if days:
            expected_df = _format_log_records(
                journal.read(_SAMPLES).filter(F.col("day").isin(*days))
            ).drop("captured_at")
            missing_df = expected_df.exceptAll(self._read_records(days)).withColumn(
                "text", F.col("record")
            )
            parsed_df = parse_records(missing_df).withColumnsRenamed(
                {"text": "record", "logged_at": "captured_at"}
            )
            self._write(_repartition_logs(parsed_df))
