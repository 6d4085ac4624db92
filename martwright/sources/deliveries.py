"""Track dated table deliveries so that jobs load them in order and exactly once."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from martwright.sources.store import Snapshot, Transaction


class OutOfOrderDeliveryError(ValueError):
    """Raised when a delivery is older than one that is already loaded."""


def get_delivery_dates(df: DataFrame, column: str = "delivered_on") -> list[date]:
    """Return the sorted distinct dates in a column. Dates have low cardinality, so collecting them is safe."""
    return sorted(
        delivery_date for (delivery_date,) in df.select(column).distinct().collect()
    )


def get_loaded_dates(snapshot: Snapshot, step: str) -> list[date]:
    """Return the dates that ``step`` has loaded, in ascending order."""
    return [
        date.fromisoformat(iso_date) for iso_date in snapshot.progress.get(step, [])
    ]


def require_in_order(snapshot: Snapshot, step: str, delivery_date: date) -> None:
    """Raise :class:`OutOfOrderDeliveryError` if ``step`` has already loaded a later date."""
    latest_date = max(get_loaded_dates(snapshot, step), default=delivery_date)
    if delivery_date < latest_date:
        raise OutOfOrderDeliveryError(
            f"the delivery of {delivery_date} is older than that of {latest_date}, which is loaded"
        )


def get_pending_dates(
    snapshot: Snapshot, step: str, dates: Iterable[date]
) -> list[date]:
    """Return the sorted dates that ``step`` has not loaded yet. Raise if any precedes the latest loaded date."""
    pending_dates = sorted(set(dates).difference(get_loaded_dates(snapshot, step)))
    if pending_dates:
        require_in_order(snapshot, step, pending_dates[0])
    return pending_dates


def mark_dates_loaded(transaction: Transaction, step: str, *dates: date) -> None:
    """Mark dates as loaded by ``step``, atomically with the transaction's writes."""
    loaded_dates = {*get_loaded_dates(transaction, step), *dates}
    transaction.progress[step] = [
        loaded_date.isoformat() for loaded_date in sorted(loaded_dates)
    ]
