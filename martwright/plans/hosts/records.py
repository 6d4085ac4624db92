"""Formatting and parsing of the eight-line usage records in the text logs.

======== Thu Apr  3 10:00:01 UTC 2025 ========
CPU Usage:
18.4%
Memory Usage:
3000/7953 MB (37.7216%)
Disk Usage:
52% of 246G
(an empty line)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import strict_local_time
from martwright.functions.text import extract_group, line_after

# Literal strings in a record, and the month names used in its header.
HEADER_DELIMITER = "========"
CPU_LABEL = "CPU Usage:"
MEMORY_LABEL = "Memory Usage:"
DISK_LABEL = "Disk Usage:"
NAN_PERCENTAGE = "-nan"
_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]

_DECIMAL_PATTERN = r"-?\d+(?:\.\d+)?"
_HEADER_PATTERN = rf"(?d)\A{HEADER_DELIMITER} \S+ (\w{{3}}) +(\d\d?) (\d\d:\d\d:\d\d) UTC (\d{{4}}) {HEADER_DELIMITER}(?:\n|\z)"
_CPU_LINE_PATTERN = rf"\A({_DECIMAL_PATTERN})%\z"
_MEMORY_LINE_PATTERN = rf"(?d)\A(\d+)/(\d+) MB \((?:({_DECIMAL_PATTERN})|.*)%\)\z"
_DISK_LINE_PATTERN = r"\A(\d+)% of (\S+)\z"


def _format_number(value: Column, places: int) -> Column:
    """Format a double without an exponent or trailing zeros."""
    fixed_point = F.format_string(f"%.{places}f", value)
    return F.when(value.isNotNull(), F.regexp_replace(fixed_point, r"\.?0+\z", ""))


def _format_header(timestamp: Column) -> Column:
    day = timestamp.cast("date")
    return F.concat_ws(
        " ",
        F.lit(HEADER_DELIMITER),
        F.date_format(day, "EEE MMM"),
        F.lpad(F.dayofmonth(day).cast("string"), 2, " "),
        extract_group(timestamp.cast("string"), r" (\d\d:\d\d:\d\d)"),
        F.date_format(day, "'UTC' yyyy"),
        F.lit(HEADER_DELIMITER),
    )


def format_record() -> Column:
    """Format a row of derived metrics as a record, without the final newline. Missing readings become empty lines."""
    memory_pct = F.coalesce(_format_number(F.col("mem_pct"), 4), F.lit(NAN_PERCENTAGE))
    readings = {
        CPU_LABEL: F.concat(_format_number(F.col("cpu_pct"), 12), F.lit("%")),
        MEMORY_LABEL: F.concat(
            "mem_used_mb",
            F.lit("/"),
            "mem_total_mb",
            F.lit(" MB ("),
            memory_pct,
            F.lit("%)"),
        ),
        DISK_LABEL: F.concat("disk_pct", F.lit("% of "), "disk_size"),
    }
    lines = [_format_header(F.col("captured_at"))]
    for label, reading in readings.items():
        lines += [F.lit(label), F.coalesce(reading, F.lit(""))]
    return F.concat_ws("\n", *lines, F.lit(""))


def _parse_logged_at(record: Column) -> Column:
    month_name, day, time_text, year = (
        extract_group(record, _HEADER_PATTERN, group) for group in (1, 2, 3, 4)
    )
    month = F.array_position(F.lit(_MONTHS), month_name).cast("string")
    date_text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return strict_local_time(F.concat_ws(" ", date_text, time_text))


def parse_records(records_df: DataFrame) -> DataFrame:
    """Replace ``record`` with its parsed timestamp and readings. A malformed reading does not affect the others."""
    record = F.col("record")
    passthrough_cols = [name for name in records_df.columns if name != "record"]
    lines_df = records_df.select(
        *passthrough_cols,
        _parse_logged_at(record).alias("logged_at"),
        line_after(record, CPU_LABEL).alias("_cpu"),
        line_after(record, MEMORY_LABEL).alias("_memory"),
        line_after(record, DISK_LABEL).alias("_disk"),
    )
    return lines_df.select(
        *passthrough_cols,
        "logged_at",
        extract_group(F.col("_cpu"), _CPU_LINE_PATTERN)
        .try_cast("double")
        .alias("cpu_pct"),
        extract_group(F.col("_memory"), _MEMORY_LINE_PATTERN, 1)
        .try_cast("bigint")
        .alias("mem_used_mb"),
        extract_group(F.col("_memory"), _MEMORY_LINE_PATTERN, 2)
        .try_cast("bigint")
        .alias("mem_total_mb"),
        extract_group(F.col("_memory"), _MEMORY_LINE_PATTERN, 3)
        .try_cast("double")
        .alias("mem_pct"),
        extract_group(F.col("_disk"), _DISK_LINE_PATTERN, 1)
        .try_cast("int")
        .alias("disk_pct"),
        F.nullif(extract_group(F.col("_disk"), _DISK_LINE_PATTERN, 2), F.lit("")).alias(
            "disk_size"
        ),
    )


def parse_bodies(logs_df: DataFrame) -> DataFrame:
    """Explode ``body``, a whole log file, into one parsed row per record, numbered from 1 within each file."""
    # Position 0 is the text before the first header delimiter and is not a record.
    split_df = logs_df.select(
        "*",
        F.posexplode(F.split("body", f"(?md)^{HEADER_DELIMITER}")).alias(
            "record_no", "record"
        ),
    ).drop("body")
    return parse_records(
        split_df.filter("record_no > 0").withColumn(
            "record", F.concat(F.lit(HEADER_DELIMITER), "record")
        )
    )


def parse_logs(texts_df: DataFrame) -> DataFrame:
    """Deduplicate the log files in ``texts_df`` and parse them into one row per record, numbered within each file."""
    records_df = parse_bodies(
        texts_df.filter(F.col("origin") == "log")
        .select("text_id", "host", "body")
        .distinct()
    )
    return records_df.select(
        "text_id", "record_no", *records_df.drop("text_id", "record_no").columns
    )
