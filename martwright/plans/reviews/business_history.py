"""Build and maintain the SCD Type 2 business dimension."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import utc_midnight
from martwright.operators.history import Versioning, merge_snapshots
from martwright.plans.reviews.feeds import parse_listings, deduplicate_listings
from martwright.sources.datasets import empty_table
from martwright.sources.deliveries import (
    get_delivery_dates,
    mark_dates_loaded,
    require_in_order,
    get_pending_dates,
)
from martwright.sources.store import TableStore, Transaction

DIMENSION = "dim_business"
MERGE_STEP = "merged_snapshots"

CITY_VERSIONING = Versioning("business_id", "business_key", tracked=("city",))
DETAIL_VERSIONING = Versioning(
    "business_id", "business_key", tracked=("name", "city", "state")
)


def _schema(attributes: Sequence[str]) -> str:
    string_fields = ", ".join(f"{name} string" for name in ("business_id", *attributes))
    return f"business_key bigint, {string_fields}, valid_from timestamp, valid_to timestamp, is_active boolean"


SCHEMA = _schema(["name", "city"])


def _snapshots_with_valid_from(
    listings: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    latest = deduplicate_listings(
        listings.select("delivered_on", "line_id", "business_id", *attributes)
    )
    return latest.select(
        "business_id",
        *attributes,
        utc_midnight(F.col("delivered_on")).alias("valid_from"),
    )


def build_city_history(
    listings: DataFrame, existing_dim: DataFrame | None = None
) -> DataFrame:
    """Merge listings into the dimension, adding a version per city change. Changes to or from null do not count."""
    dimension = (
        empty_table(listings.sparkSession, SCHEMA)
        if existing_dim is None
        else existing_dim
    )
    return merge_snapshots(
        dimension,
        _snapshots_with_valid_from(listings, ["name", "city"]),
        CITY_VERSIONING,
        null_is_value=False,
    )


def build_detail_history(listings: DataFrame) -> DataFrame:
    """Build a dimension with a version per change of name, city or state, including changes to or from null."""
    dimension = empty_table(listings.sparkSession, _schema(DETAIL_VERSIONING.tracked))
    return merge_snapshots(
        dimension,
        _snapshots_with_valid_from(listings, DETAIL_VERSIONING.tracked),
        DETAIL_VERSIONING,
    )


def merge_deliveries(
    transaction: Transaction, listings: DataFrame, delivery_dates: Sequence[date]
) -> DataFrame:
    """Merge the listings for ``delivery_dates`` into the stored dimension in one pass and return the dimension.

    Dates before the latest merged date are rejected. Reprocessing the latest date is idempotent.
    """
    if delivery_dates:
        require_in_order(transaction, MERGE_STEP, min(delivery_dates))
    elif DIMENSION in transaction:
        return transaction.read(DIMENSION)
    existing_dim = transaction.read(DIMENSION, or_empty=SCHEMA)
    mark_dates_loaded(transaction, MERGE_STEP, *delivery_dates)
    return transaction.replace(
        DIMENSION,
        build_city_history(
            listings.filter(F.col("delivered_on").isin(*delivery_dates)), existing_dim
        ),
    )


def merge_pending_deliveries(business_lines: DataFrame, store: TableStore) -> DataFrame:
    """Merge unprocessed deliveries, committing after each one, and return the dimension."""
    listings = parse_listings(business_lines, "city")
    for delivery_date in get_pending_dates(
        store.snapshot(), MERGE_STEP, get_delivery_dates(business_lines)
    ):
        with store.transaction() as transaction:
            merge_deliveries(transaction, listings, [delivery_date])
    return store.read(DIMENSION, or_empty=SCHEMA)
