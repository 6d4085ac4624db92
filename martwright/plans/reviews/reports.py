"""Rating reports. Reviews are always pre-aggregated per business before being joined to listings."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import month_start, utc_date
from martwright.functions.money import zero_if_null
from martwright.operators.history import lookup_versions
from martwright.operators.ranking import top_per_group
from martwright.plans.reviews.business_history import CITY_VERSIONING
from martwright.plans.reviews.feeds import get_latest_listings
from martwright.plans.reviews.ratings import avg_rating, rating_totals
from martwright.sources.workspace import materialize


def _rating_aggregates() -> list[Column]:
    return [F.sum("stars").alias("stars_sum"), F.count("stars").alias("rated_reviews")]


def city_ratings(reviews: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute city ratings using a point-in-time join to each business's city as of the review date."""
    # Versions start at midnight, so a business's reviews from the same day all match the same version.
    daily_totals = reviews.groupBy(
        "business_id", utc_date(F.col("date")).alias("day")
    ).agg(F.count("*").alias("reviews"), *_rating_aggregates())
    daily_versioning = replace(CITY_VERSIONING, start="from_day", end="to_day")
    versions = dimension.withColumns(
        {
            "from_day": utc_date(F.col("valid_from")),
            "to_day": utc_date(F.col("valid_to")),
        }
    )
    with_city = lookup_versions(
        daily_totals,
        materialize(versions),
        daily_versioning,
        "day",
        ["business_key", "city"],
    )
    return (
        with_city.filter(F.col("business_key").isNotNull())
        .groupBy("city")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
            F.try_divide(F.sum("stars_sum"), F.sum("rated_reviews")).alias(
                "avg_rating"
            ),
        )
    )


def find_coverage_gaps(listings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Find businesses excluded from the mart because they have only listings or only reviews."""

    def tag_source(df: DataFrame, is_listing: bool) -> DataFrame:
        return df.select(
            "business_id", "delivered_on", F.lit(is_listing).alias("is_listing")
        )

    gap_type = F.when(F.bool_and("is_listing"), "unreviewed").when(
        ~F.bool_or("is_listing"), "unlisted"
    )
    return (
        tag_source(listings, True)
        .unionByName(tag_source(reviews, False))
        .groupBy("business_id")
        .agg(
            gap_type.alias("gap"),
            F.count("*").alias("line_count"),
            F.min("delivered_on").alias("first_delivered_on"),
            F.max("delivered_on").alias("last_delivered_on"),
        )
        .filter(F.col("gap").isNotNull())
    )


def rating_drift(
    listings: DataFrame, reviews: DataFrame, tolerance: float = 0.5
) -> DataFrame:
    """Compare the stars and review count in each business's latest listing with those computed from its reviews."""
    listed_metrics = get_latest_listings(listings).select(
        "business_id",
        F.col("stars").alias("listed_stars"),
        F.col("review_count").alias("listed_count"),
    )
    review_count = zero_if_null("review_count")
    return listed_metrics.join(rating_totals(reviews), "business_id", "left").select(
        *listed_metrics.columns,
        avg_rating(),
        review_count.alias("review_count"),
        (review_count - F.col("listed_count")).alias("count_gap"),
        (F.abs(avg_rating() - F.col("listed_stars")) > tolerance).alias("stars_stale"),
    )


def top_businesses(
    listings: DataFrame, reviews: DataFrame, top_n: int = 10, min_reviews: int = 5
) -> DataFrame:
    """Return the ``top_n`` businesses by rating per state and city, requiring ``min_reviews`` rated reviews."""
    totals = (
        reviews.groupBy("business_id")
        .agg(*_rating_aggregates())
        .filter(F.col("rated_reviews") >= min_reviews)
    )
    listings_with_city = get_latest_listings(listings).filter(F.col("city").isNotNull())
    candidates = listings_with_city.join(
        totals.withColumn("avg_rating", avg_rating()), "business_id"
    )
    order_by = [F.desc("avg_rating"), F.desc("rated_reviews"), "business_id"]
    return top_per_group(candidates, ["state", "city"], order_by, top_n).select(
        "state", "city", "place", "business_id", "name", "avg_rating", "rated_reviews"
    )


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Compute monthly, cumulative and previous-month ratings per business, windowing over monthly aggregates."""
    monthly_totals = (
        reviews.filter(F.col("stars").isNotNull() & F.col("date").isNotNull())
        .groupBy(
            "business_id", month_start(utc_date(F.col("date"))).alias("month_start")
        )
        .agg(*_rating_aggregates())
        .withColumn("avg_rating", avg_rating())
    )
    month_window = Window.partitionBy("business_id").orderBy("month_start")
    running_reviews = F.sum("rated_reviews").over(month_window)
    is_consecutive_month = F.add_months(
        F.lag("month_start").over(month_window), 1
    ) == F.col("month_start")
    return monthly_totals.select(
        "business_id",
        "month_start",
        "rated_reviews",
        "avg_rating",
        running_reviews.alias("running_reviews"),
        (F.sum("stars_sum").over(month_window) / running_reviews).alias(
            "running_rating"
        ),
        F.when(is_consecutive_month, F.lag("avg_rating").over(month_window)).alias(
            "previous_rating"
        ),
    )
