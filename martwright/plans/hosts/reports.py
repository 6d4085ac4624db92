"""Capacity and health reports per host."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import EPOCH, timestamp_ntz_literal, seconds_between
from martwright.operators.timeline import Timeline
from martwright.plans.hosts.readings import (
    COMMANDS,
    parse_cpu_readings,
    derive_metrics,
    get_first_readings,
)
from martwright.plans.hosts.records import parse_logs
from martwright.sources.workspace import materialize

# Hosts sample every 15 minutes, so a gap longer than this means that a sample was missed.
MAX_SAMPLE_GAP = timedelta(minutes=20)

# The rank error of an approximate percentile is at most the number of readings divided by this value.
_PERCENTILE_ACCURACY = 1000


def daily_utilisation(texts: DataFrame) -> DataFrame:
    """Aggregate CPU, memory and disk usage per host and day from command output and completed logs.

    Samples are deduplicated by host and timestamp, preferring command output, then the latest log record.
    """
    metrics = F.struct("cpu_pct", "mem_pct", "disk_pct").alias("values")
    command_samples = derive_metrics(texts).select(
        "host", "captured_at", metrics, F.lit(True).alias("is_output")
    )
    log_samples = parse_logs(texts).select(
        "host",
        F.col("logged_at").alias("captured_at"),
        metrics,
        F.lit(False).alias("is_output"),
        "text_id",
        "record_no",
    )
    samples = (
        command_samples.unionByName(log_samples, allowMissingColumns=True)
        .groupBy("host", "captured_at")
        .agg(
            F.max_by("values", F.struct("is_output", "text_id", "record_no")).alias(
                "values"
            )
        )
        .select("host", "captured_at", "values.*")
    )
    daily_stats = samples.groupBy(
        "host", F.col("captured_at").cast("date").alias("sample_day")
    ).agg(
        F.count("captured_at").alias("samples"),
        F.avg("cpu_pct").alias("avg_cpu_pct"),
        F.max("cpu_pct").alias("max_cpu_pct"),
        F.avg("mem_pct").alias("avg_mem_pct"),
        F.max_by(
            "disk_pct", F.when(F.col("disk_pct").isNotNull(), F.col("captured_at"))
        ).alias("last_disk_pct"),
    )
    # Drop null timestamps after aggregating, since an earlier filter would parse every header twice.
    return daily_stats.filter("samples > 0")


def find_sampling_gaps(
    texts: DataFrame, max_gap: timedelta = MAX_SAMPLE_GAP
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between consecutive samples of each host.

    Such a gap cannot fit inside a time bucket of that length, so samples are pre-aggregated to each bucket's min
    and max timestamp. The window function then processes one row per bucket, regardless of the sample count.
    """
    captured_at = F.col("captured_at")
    day = captured_at.cast("date")
    bucket = F.floor(
        seconds_between(day.cast("timestamp_ntz"), captured_at)
        / int(max_gap.total_seconds())
    )
    bucket_bounds = (
        texts.filter(F.col("origin").isin(*COMMANDS))
        .groupBy("host", day.alias("day"), bucket.alias("slot"))
        .agg(F.min(captured_at).alias("gap_end"), F.max(captured_at).alias("last_at"))
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    return (
        bucket_bounds.withColumn(
            "gap_start", F.lag("last_at").over(Window.partitionBy("host").orderBy(end))
        )
        .filter(end - start > F.lit(max_gap))
        .select("host", start, end, seconds_between(start, end).alias("gap_seconds"))
    )


def find_overload_episodes(
    texts: DataFrame,
    threshold: float = 90.0,
    min_readings: int = 3,
    max_gap: timedelta = MAX_SAMPLE_GAP,
) -> DataFrame:
    """Find runs of consecutive CPU readings at or above ``threshold`` with no gap longer than ``max_gap``."""
    captured_at = F.col("captured_at")
    is_high = F.col("cpu_pct") >= threshold
    previous = F.col("before")
    continues_episode = previous["is_high"] & (
        captured_at - previous["captured_at"] <= F.lit(max_gap)
    )
    high_readings = (
        Timeline.of(
            materialize(get_first_readings(texts, "top", "cpu_pct")),
            "host",
            ["captured_at"],
        )
        .with_previous(before=F.struct(captured_at, is_high.alias("is_high")))
        .transform(
            lambda df: df.filter(is_high).withColumn(
                "opens_at", F.when(continues_episode, None).otherwise(captured_at)
            )
        )
        .with_previous(opened_at=F.col("opens_at"))
        .to_frame()
    )
    return (
        high_readings.groupBy(
            "host", F.coalesce("opens_at", "opened_at").alias("started_at")
        )
        .agg(
            F.max(captured_at).alias("ended_at"),
            F.count("*").alias("readings"),
            F.max("cpu_pct").alias("peak_cpu_pct"),
        )
        .filter(F.col("readings") >= min_readings)
    )


def cpu_percentiles(texts: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 CPU usage per host using mergeable quantile sketches."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    estimates = F.percentile_approx(
        "cpu_pct", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return (
        parse_cpu_readings(texts)
        .groupBy("host")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def forecast_disk_usage(
    texts: DataFrame, horizon: timedelta = timedelta(days=7), min_readings: int = 3
) -> DataFrame:
    """Estimate each host's disk usage by linear regression, at its latest reading and ``horizon`` later."""
    epoch_seconds = (F.col("captured_at") - timestamp_ntz_literal(EPOCH)).cast(
        "decimal(20,6)"
    )
    # Centre timestamps on their mean to preserve microsecond precision in a double.
    mean_seconds = (
        texts.filter(F.col("origin") == "df")
        .agg(F.avg(epoch_seconds.cast("double")).cast("bigint"))
        .scalar()
    )
    readings = get_first_readings(texts, "df", "disk_pct").withColumn(
        "x", (epoch_seconds - mean_seconds).cast("double")
    )
    regression_stats = readings.groupBy("host").agg(
        F.count("*").alias("readings"),
        F.max("captured_at").alias("last_at"),
        F.regr_slope("disk_pct", "x").alias("slope"),
        F.avg("disk_pct").alias("mean_pct"),
        (F.max("x") - F.avg("x")).alias("mean_to_last"),
    )
    fitted_pct = F.col("mean_pct") + F.col("slope") * F.col("mean_to_last")
    return regression_stats.filter(F.col("readings") >= min_readings).select(
        "host",
        "readings",
        "last_at",
        fitted_pct.alias("fitted_pct"),
        (fitted_pct + F.col("slope") * horizon.total_seconds()).alias("forecast_pct"),
    )
