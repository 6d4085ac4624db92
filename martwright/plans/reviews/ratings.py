"""Per-business ratings, stored as additive totals to support incremental updates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.history import current_versions
from martwright.plans.reviews.business_history import CITY_VERSIONING
from martwright.sources.store import Transaction

TOTALS = "rating_totals"
TOTALS_SCHEMA = "business_id string, stars_sum double, rated_reviews bigint, review_count bigint, last_delivered_on date"


def rating_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate the sum and count of ratings, non-null review id count and latest delivery date per business."""
    return (
        reviews.filter(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.sum("stars").alias("stars_sum"),
            F.count("stars").alias("rated_reviews"),
            F.count("review_id").alias("review_count"),
            F.max("delivered_on").alias("last_delivered_on"),
        )
    )


def avg_rating() -> Column:
    """Return the unrounded average rating of a totals row, or null if it has no rated reviews."""
    return F.try_divide("stars_sum", "rated_reviews").alias("avg_rating")


def add_to_totals(transaction: Transaction, reviews: DataFrame) -> None:
    """Add reviews to the stored totals, writing only the affected businesses."""
    sums = (
        F.sum(name).alias(name)
        for name in ("stars_sum", "rated_reviews", "review_count")
    )
    last_delivered_on = F.max("last_delivered_on").alias("last_delivered_on")
    transaction.accumulate(
        TOTALS, rating_totals(reviews), ["business_id"], *sums, last_delivered_on
    )


def rating_mart(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return each reviewed business's average rating and review count, with its current surrogate key."""
    current_businesses = current_versions(dimension, CITY_VERSIONING)
    return totals.join(current_businesses, "business_id").select(
        "business_id", "business_key", avg_rating(), "review_count"
    )
