"""Streaming jobs for the business and review JSON Lines feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright.plans.reviews.business_history import merge_deliveries
from martwright.plans.reviews.feeds import (
    REVIEW,
    parse_listings,
    get_rejected_lines,
    filter_valid_lines,
)
from martwright.plans.reviews.ratings import (
    TOTALS,
    TOTALS_SCHEMA,
    add_to_totals,
    avg_rating,
)
from martwright.sources.deliveries import get_delivery_dates
from martwright.sources.store import TableStore, Transaction
from martwright.streaming.micro_batches import start_transactional_stream

REJECTS_TABLE = "review_rejects"


def _add_reviews(transaction: Transaction, batch: DataFrame) -> None:
    transaction.append(REJECTS_TABLE, get_rejected_lines(batch))
    add_to_totals(transaction, filter_valid_lines(batch))


def maintain_ratings(
    review_lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally update business ratings. Lines without a ``business_id`` go to ``review_rejects``."""
    parsed_df = REVIEW.parse(
        review_lines, "review_id", "stars", required=["business_id"]
    )
    return start_transactional_stream(parsed_df, store, _add_reviews, every)


def read_business_ratings(store: TableStore) -> DataFrame:
    """Return the current mean rating and review count for each business."""
    totals = store.read(TOTALS, or_empty=TOTALS_SCHEMA)
    return totals.select(
        "business_id", avg_rating(), "review_count", "last_delivered_on"
    )


def _merge_snapshots(transaction: Transaction, batch: DataFrame) -> None:
    merge_deliveries(transaction, batch, get_delivery_dates(batch))


def maintain_business_history(
    business_lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Merge one or more complete snapshots per batch into the business dimension. Snapshots must arrive in order."""
    return start_transactional_stream(
        parse_listings(business_lines, "city"), store, _merge_snapshots, every
    )
