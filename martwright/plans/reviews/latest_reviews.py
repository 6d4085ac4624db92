"""Upsert reviews into a latest-state table, since edited reviews are resent in later deliveries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.plans.reviews.feeds import (
    REVIEW,
    get_rejected_lines,
    filter_valid_lines,
)
from martwright.sources.deliveries import (
    get_delivery_dates,
    get_loaded_dates,
    mark_dates_loaded,
)
from martwright.sources.store import TableStore
from martwright.sources.workspace import cached

TABLE = "latest_reviews"
REJECTS = "latest_reviews_rejects"
UPSERT_STEP = "upserted_deliveries"

_SCHEMA = (
    "review_id string, business_id string, stars double, reviewed_at timestamp, "
    "first_delivered_on date, last_delivered_on date, times_seen bigint"
)


def upsert_delivery(review_lines_df: DataFrame, store: TableStore, day: date) -> None:
    """Upsert the lines delivered on ``day``, unless already loaded. Deliveries may arrive out of order."""
    with store.transaction() as transaction:
        if day in get_loaded_dates(transaction, UPSERT_STEP):
            return
        delivery_df = review_lines_df.filter(F.col("delivered_on") == day)
        with cached(REVIEW.parse(delivery_df, required=["review_id"])) as parsed_df:
            transaction.append(REJECTS, get_rejected_lines(parsed_df))
            updates_df = filter_valid_lines(parsed_df).select(
                "review_id",
                "business_id",
                "stars",
                F.col("date").alias("reviewed_at"),
                "line_id",
                F.col("delivered_on").alias("first_delivered_on"),
                F.col("delivered_on").alias("last_delivered_on"),
                F.lit(1).alias("times_seen"),
            )
            value_columns = ("business_id", "stars", "reviewed_at", "line_id")
            latest_record = F.max_by(
                F.struct(*value_columns), F.struct("last_delivered_on", "line_id")
            )
            transaction.accumulate(
                TABLE,
                updates_df,
                ["review_id"],
                *(latest_record[name].alias(name) for name in value_columns),
                F.min("first_delivered_on").alias("first_delivered_on"),
                F.max("last_delivered_on").alias("last_delivered_on"),
                F.sum("times_seen").alias("times_seen"),
            )
        mark_dates_loaded(transaction, UPSERT_STEP, day)


def upsert_deliveries(review_lines_df: DataFrame, store: TableStore) -> DataFrame:
    """Upsert every delivery in date order, and return one row per review."""
    for day in get_delivery_dates(review_lines_df):
        upsert_delivery(review_lines_df, store, day)
    return store.read(TABLE, or_empty=_SCHEMA).drop("line_id")
