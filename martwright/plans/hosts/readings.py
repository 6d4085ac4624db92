"""Parsers for the output of ``top``, ``free -m`` and ``df -h``.

Host texts have the columns ``text_id``, ``host``, ``origin``, ``captured_at`` and ``body``. Bodies are parsed
map-side, so only a few numbers per text are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import (
    extract_group,
    field,
    first_line_with,
    first_line_without,
    parse_integer,
)

COMMANDS = ("top", "free", "df")

# Matches the idle percentage on top's CPU line, e.g. "87.5 id", "87.5% id" or "ni,100.0 id". The pattern never
# backtracks into digits, so matching takes linear time even on a malformed line.
_CPU_IDLE_PATTERN = r"(?<!\d)(\d++(?:\.\d++)?|\.\d++)%? id"


def cpu_pct(output: Column) -> Column:
    """Return the non-idle CPU percentage from ``top`` output, or null if unparseable."""
    return 100 - extract_group(
        first_line_with(output, "Cpu(s)"), _CPU_IDLE_PATTERN
    ).try_cast("double")


def memory(output: Column) -> Column:
    """Parse ``free`` output into a struct of ``used_mb`` and ``total_mb``, or null if either is unparseable."""
    line = first_line_with(output, "Mem")
    total = parse_integer(field(line, 2))
    used = parse_integer(field(line, 3))
    return F.when(
        total.isNotNull() & used.isNotNull(),
        F.struct(used.alias("used_mb"), total.alias("total_mb")),
    )


def memory_usage_pct(used_mb: Column, total_mb: Column) -> Column:
    """Return the memory usage percentage, or null if the total is zero."""
    return F.try_divide(used_mb.cast("double") * 100, total_mb)


def disk_usage_pct(output: Column) -> Column:
    """Return the usage percentage of the first file system in ``df`` output, or null if unparseable."""
    return parse_integer(
        field(first_line_without(output, "Filesystem"), 5), "int", suffix="%"
    )


def parse_disk_usage(output: Column) -> Column:
    """Parse ``df`` output into a struct of ``pct`` and the raw ``size`` string, or null if unparseable."""
    size = field(first_line_without(output, "Filesystem"), 2)
    return F.when(
        disk_usage_pct(output).isNotNull(),
        F.struct(disk_usage_pct(output).alias("pct"), size.alias("size")),
    )


def command_output(command: str) -> Column:
    """Return ``body`` for rows from ``command`` and null otherwise, so other rows incur no parsing cost."""
    return F.when(F.col("origin") == command, F.col("body"))


def derive_metrics(texts_df: DataFrame) -> DataFrame:
    """Return one row of metrics per host and capture time, using each command's first output even if unparseable."""
    parsed_df = texts_df.filter(F.col("origin").isin(*COMMANDS)).select(
        "host",
        "captured_at",
        "origin",
        "text_id",
        cpu_pct(command_output("top")).alias("top"),
        memory(command_output("free")).alias("free"),
        parse_disk_usage(command_output("df")).alias("df"),
    )
    samples_df = parsed_df.groupBy("host", "captured_at").agg(
        *(
            F.min_by(name, F.when(F.col("origin") == name, F.col("text_id"))).alias(
                name
            )
            for name in COMMANDS
        )
    )
    return samples_df.select(
        "host",
        "captured_at",
        F.col("top").alias("cpu_pct"),
        F.col("free.used_mb").alias("mem_used_mb"),
        F.col("free.total_mb").alias("mem_total_mb"),
        memory_usage_pct(F.col("free.used_mb"), F.col("free.total_mb")).alias(
            "mem_pct"
        ),
        F.col("df.pct").alias("disk_pct"),
        F.col("df.size").alias("disk_size"),
    )


def get_first_readings(texts_df: DataFrame, command: str, metric: str) -> DataFrame:
    """Return ``metric`` from the command's first output per host and capture time, dropping nulls."""
    samples_df = derive_metrics(texts_df.filter(F.col("origin") == command))
    return samples_df.select("host", "captured_at", metric).filter(
        F.col(metric).isNotNull()
    )


def parse_cpu_readings(texts_df: DataFrame) -> DataFrame:
    """Return the CPU usage from every parseable ``top`` output, deduplicated by ``text_id``."""
    top_df = texts_df.filter(F.col("origin") == "top")
    # Duplicates share a value, so any will do. Aggregating also stops the filter from parsing the body again.
    readings_df = top_df.groupBy("text_id", "host", "captured_at").agg(
        F.max(cpu_pct(F.col("body"))).alias("cpu_pct")
    )
    return readings_df.filter(F.col("cpu_pct").isNotNull())


def parse_usage_readings(texts_df: DataFrame) -> DataFrame:
    """Parse each command output into its ``metric`` and ``used_pct`` (null if unparseable), keeping duplicates."""
    origin = F.col("origin")
    metric = (
        F.when(origin == "top", "cpu")
        .when(origin == "free", "memory")
        .otherwise("disk")
    )
    outputs_df = texts_df.filter(origin.isin(*COMMANDS)).withColumn(
        "free", memory(command_output("free"))
    )
    used_pct = F.coalesce(
        cpu_pct(command_output("top")),
        memory_usage_pct(F.col("free.used_mb"), F.col("free.total_mb")),
        disk_usage_pct(command_output("df")).cast("double"),
    )
    return outputs_df.select(
        "text_id",
        "host",
        "captured_at",
        F.col("captured_at").cast("date").alias("sample_day"),
        metric.alias("metric"),
        used_pct.alias("used_pct"),
    )
