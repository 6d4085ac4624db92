"""The date dimension and the SCD Type 2 customer and product dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import EPOCH, is_weekend, timestamp_ntz_literal
from martwright.operators.history import Versioning, versions_from_changes
from martwright.operators.keys import number_rows
from martwright.plans.ledger.requests import patched_value
from martwright.plans.ledger.updates import (
    REQUEST_ORDER,
    compute_price_history,
    filter_valid_patches,
    filter_valid_reprices,
)

_VALIDITY_COLUMNS = {
    "start": "effective_date",
    "end": "expiry_date",
    "current": "is_current",
}

# Phone and address are not stored in the warehouse, so changing them does not create a new version.
CUSTOMER_VERSIONING = Versioning(
    "customer_id", "customer_key", tracked=("email", "city"), **_VALIDITY_COLUMNS
)
PRODUCT_VERSIONING = Versioning(
    "product_id", "product_key", tracked=("price", "cost"), **_VALIDITY_COLUMNS
)

_CUSTOMER_COLUMNS = (
    "customer_id",
    "customer_name",
    "email",
    "city",
    "state",
    "country",
    "postal_code",
)
_PRODUCT_COLUMNS = (
    "product_id",
    "product_name",
    "category",
    "subcategory",
    "price",
    "cost",
)


def initial_effective_date() -> Column:
    """Return the effective date of a ledger row's first version: ``created_at``, or the epoch if it is null."""
    return F.coalesce("created_at", timestamp_ntz_literal(EPOCH))


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Build one row per day from the first order to the last, with IDs from 1. Monday is day 1 of the week."""
    order_day = F.col("order_date").cast("date")
    day = F.col("date")
    date_range = orders.agg(
        F.min(order_day).alias("first"),
        F.datediff(F.max(order_day), F.min(order_day)).alias("days"),
    )
    day_offsets = date_range.select(
        "first", F.explode(F.sequence(F.lit(0), "days")).alias("offset")
    )
    return day_offsets.withColumn("date", F.date_add("first", "offset")).select(
        (F.col("offset") + 1).cast("bigint").alias("date_id"),
        day,
        F.dayofmonth(day).alias("day"),
        F.month(day).alias("month"),
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        (F.weekday(day) + 1).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.date_format(day, "MMMM").alias("month_name"),
        is_weekend(day).alias("is_weekend"),
    )


def select_customer_attributes(customers: DataFrame) -> DataFrame:
    """Select the customer dimension attributes and the initial effective date."""
    return customers.select(
        *_CUSTOMER_COLUMNS, initial_effective_date().alias(CUSTOMER_VERSIONING.start)
    )


def select_product_attributes(products: DataFrame) -> DataFrame:
    """Select the product dimension attributes and the initial effective date."""
    return products.select(
        *_PRODUCT_COLUMNS, initial_effective_date().alias(PRODUCT_VERSIONING.start)
    )


def build_customer_versions(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer versions from valid email and city patches, without surrogate keys."""
    patches = filter_valid_patches(requests).filter(
        F.col("field_name").isin(*CUSTOMER_VERSIONING.tracked)
    )
    changes = patches.select(
        "customer_id",
        *REQUEST_ORDER,
        *(
            patched_value(column).alias(column)
            for column in CUSTOMER_VERSIONING.tracked
        ),
    )
    return versions_from_changes(
        select_customer_attributes(customers),
        changes,
        CUSTOMER_VERSIONING,
        REQUEST_ORDER,
    )


def build_initial_product_versions(products: DataFrame) -> DataFrame:
    """Build a single current version of each product, before any requests are applied."""
    validity_columns = {
        PRODUCT_VERSIONING.end: F.lit(None).cast("timestamp_ntz"),
        PRODUCT_VERSIONING.current: F.lit(True),
    }
    return select_product_attributes(products).withColumns(validity_columns)


def build_product_versions(products: DataFrame, reprices: DataFrame) -> DataFrame:
    """Build SCD Type 2 product versions from valid repricing requests, without surrogate keys."""
    return versions_from_changes(
        select_product_attributes(products),
        compute_price_history(products, reprices),
        PRODUCT_VERSIONING,
        REQUEST_ORDER,
    )


def _with_surrogate_key(versions: DataFrame, versioning: Versioning) -> DataFrame:
    keyed_versions = number_rows(
        versions, [versioning.start, versioning.key], versioning.surrogate
    )
    return keyed_versions.select(versioning.surrogate, *versions.columns)


def build_customer_dimension(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the customer dimension, with surrogate keys ordered by effective date and then customer ID."""
    return _with_surrogate_key(
        build_customer_versions(customers, requests), CUSTOMER_VERSIONING
    )


def build_product_dimension(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Build the product dimension, with surrogate keys ordered by effective date and then product ID."""
    return _with_surrogate_key(
        build_product_versions(products, filter_valid_reprices(requests)),
        PRODUCT_VERSIONING,
    )
