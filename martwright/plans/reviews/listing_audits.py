"""Data quality checks on business listings before they are merged into the history table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import parse_integer
from martwright.plans.reviews.feeds import deduplicate_listings
from martwright.sources.workspace import materialize

# Legacy surrogate keys were computed as (numeric id % modulus) + 1 + the maximum existing key.
OFFSET_KEY_MODULUS = 100_000


def find_snapshot_conflicts(listings_df: DataFrame) -> DataFrame:
    """Return businesses with more than one distinct (name, city) pair within a delivery."""
    group_keys = ["delivered_on", "business_id"]
    variants_df = listings_df.groupBy(*group_keys, "name", "city").agg(
        F.count("*").alias("listings"), F.max("line_id").alias("last_line_id")
    )
    return (
        variants_df.groupBy(*group_keys)
        .agg(
            F.count("*").alias("variants"),
            F.sum("listings").alias("listings"),
            F.max("last_line_id").alias("last_line_id"),
            (~F.min("city").eqNullSafe(F.max("city"))).alias("city_conflict"),
        )
        .filter("variants > 1")
    )


def detect_snapshot_changes(
    listings_df: DataFrame, delivery_dates: Sequence[date]
) -> DataFrame:
    """Return the businesses added, absent, moved or renamed in each delivery compared with the previous one.

    ``delivery_dates`` must list every delivery date in order, including those without a valid listing.
    """
    dates_array = F.lit(list(delivery_dates)).cast("array<date>")
    next_delivery = F.get(
        dates_array, F.array_position(dates_array, F.col("delivered_on")).cast("int")
    )
    listing = F.struct("name", "city")
    # Emit each listing as ``new`` for its own delivery and ``old`` for the next, so one pass gives both sides.
    stacked_df = deduplicate_listings(listings_df).select(
        "business_id",
        F.stack(
            F.lit(2),
            "delivered_on",
            F.lit(None),
            listing,
            next_delivery,
            listing,
            F.lit(None),
        ).alias("delivered_on", "old", "new"),
    )
    comparison_df = (
        stacked_df.filter(F.col("delivered_on").isNotNull())
        .groupBy("delivered_on", "business_id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "absent")
        .when(old["city"] != new["city"], "moved")
        .when(old["name"] != new["name"], "renamed")
    )
    return comparison_df.select(
        "delivered_on",
        "business_id",
        change_kind.alias("change_kind"),
        old["name"].alias("old_name"),
        new["name"].alias("new_name"),
        old["city"].alias("old_city"),
        new["city"].alias("new_city"),
    ).filter(F.col("change_kind").isNotNull())


def audit_offset_keys(businesses_df: DataFrame, max_existing_key: int = 0) -> DataFrame:
    """Compute the legacy offset key for each distinct ``business_id``, and flag collisions and missing keys."""
    offset_key = (
        parse_integer(F.col("business_id"), "int").cast("bigint") % OFFSET_KEY_MODULUS
    )
    keys_df = materialize(
        businesses_df.select("business_id")
        .distinct()
        .withColumn("offset_key", offset_key + (max_existing_key + 1))
    )
    key_counts_df = (
        keys_df.filter(F.col("offset_key").isNotNull())
        .groupBy("offset_key")
        .agg(F.count("*").alias("sharing"))
    )
    key_status = (
        F.when(F.col("offset_key").isNull(), "no_key")
        .when(F.col("sharing") > 1, "collision")
        .otherwise("ok")
    )
    # Safe to broadcast: the modulus bounds the number of distinct keys.
    return keys_df.join(F.broadcast(key_counts_df), "offset_key", "left").select(
        "business_id", "offset_key", "sharing", key_status.alias("verdict")
    )
