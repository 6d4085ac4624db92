"""Strict date and timestamp parsing, and arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

_SECONDS_PER_DAY = 86_400
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DATE_ONLY_PATTERN = rf"\A{_DATE}\z"
_TIMESTAMP_PATTERN = rf"\A{_DATE} \d\d:\d\d:\d\d\z"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def strict_date(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd`` string as a date, returning null if invalid."""
    return F.when(text.rlike(_DATE_ONLY_PATTERN), text.try_cast("date"))


def strict_local_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string as a ``timestamp_ntz``, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def strict_utc_time(text: Column) -> Column:
    """Strictly parse a ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp, returning null if invalid."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def utc_midnight(date: Column) -> Column:
    """Return the timestamp for midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * _SECONDS_PER_DAY)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(date.cast("date"), "month")


def hour_start(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return time.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(time)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, both ``timestamp_ntz`` columns."""
    return (end - start).cast("bigint")


def is_weekend(date: Column) -> Column:
    return F.weekday(date) >= 5
