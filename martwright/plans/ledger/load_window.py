"""Compute the time window for the next incremental load of orders."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal

# The window starts this long after the latest order date, which defaults to run time minus DEFAULT_LOOKBACK.
WINDOW_START_OFFSET = timedelta(days=1)
DEFAULT_LOOKBACK = timedelta(days=30)


def get_next_window(orders: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row with the window ending at ``run_time``. Inverted bounds are flagged as unusable, not swapped."""
    end = timestamp_ntz_literal(run_time)
    start = F.coalesce(
        "last_order_at", timestamp_ntz_literal(run_time - DEFAULT_LOOKBACK)
    ) + F.lit(WINDOW_START_OFFSET)
    return orders.agg(F.max("order_date").alias("last_order_at")).select(
        "last_order_at",
        start.alias("window_start"),
        end.alias("window_end"),
        (start <= end).alias("is_usable"),
    )
