"""Customer patches and product repricing, both applied in order of ``requested_at``, then ``request_id``."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import PRICE, scaled_price
from martwright.operators.constraints import Check, filter_by_checks
from martwright.operators.folding import STATE, final_states, running_states
from martwright.plans.ledger.requests import (
    PATCHABLE_FIELDS,
    filter_distinct_by_kind,
    filter_by_kind,
    patch_length_checks,
)

REQUEST_ORDER = ("requested_at", "request_id")

# A single repricing can lower a price by up to 10% or raise it by up to 20%.
LOWEST_FACTOR = Decimal("0.9")
HIGHEST_FACTOR = Decimal("1.2")


def patch_checks() -> list[Check]:
    """Build the checks that a patch must pass in addition to the table constraints."""
    return [
        Check("customer_id", "not_null", F.col("customer_id").isNull()),
        Check(
            "field_name",
            "unknown_field",
            ~F.coalesce("field_name", F.lit("")).isin(*PATCHABLE_FIELDS),
        ),
        Check("new_value", "empty", F.coalesce("new_value", F.lit("")) == ""),
    ]


def reprice_checks() -> list[Check]:
    """Build the checks that a repricing request must pass in addition to the table constraints."""
    factor = F.col("factor")
    return [
        Check("product_id", "not_null", F.col("product_id").isNull()),
        Check(
            "factor",
            "range",
            factor.isNull()
            | ~factor.between(F.lit(LOWEST_FACTOR), F.lit(HIGHEST_FACTOR)),
        ),
    ]


def filter_valid_patches(requests: DataFrame) -> DataFrame:
    """Return patches that are valid if their customer exists. Duplicates are kept, as patches are idempotent."""
    return filter_by_checks(
        filter_by_kind(requests, "patch"), [*patch_checks(), *patch_length_checks()]
    )


def filter_valid_reprices(requests: DataFrame) -> DataFrame:
    """Return deduplicated repricing requests that are valid if their product exists."""
    return filter_by_checks(
        filter_distinct_by_kind(requests, "reprice"), reprice_checks()
    )


def _apply_non_null_updates(
    df: DataFrame,
    updates: DataFrame,
    key: str,
    columns: Sequence[str],
    only_changed: bool,
) -> DataFrame:
    """Overwrite ``columns`` with the non-null values from ``updates``, which must have at most one row per key."""
    new_values = updates.select(key, F.struct(*columns).alias("_new"))
    updated_cols = {name: F.coalesce(F.col("_new")[name], name) for name in columns}
    return (
        df.join(new_values, key, "inner" if only_changed else "left")
        .withColumns(updated_cols)
        .select(*df.columns)
    )


def apply_patches(
    customers: DataFrame, patches: DataFrame, only_changed: bool = False
) -> DataFrame:
    """Apply the latest patch to each customer field. ``only_changed`` excludes customers without a patch."""

    def latest_value(name: str) -> Column:
        return F.max_by(
            "new_value", F.when(F.col("field_name") == name, F.struct(*REQUEST_ORDER))
        ).alias(name)

    latest_patches = patches.groupBy("customer_id").agg(
        *map(latest_value, PATCHABLE_FIELDS)
    )
    return _apply_non_null_updates(
        customers, latest_patches, "customer_id", PATCHABLE_FIELDS, only_changed
    )


def _price_state(price: Column, cost: Column, applied_count: Column) -> Column:
    return F.struct(price, cost, applied_count).cast(
        f"struct<price: {PRICE}, cost: {PRICE}, applied: bigint>"
    )


def _initial_price_states(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", _price_state(F.col("price"), F.col("cost"), F.lit(0)).alias(STATE)
    )


def _reprice(state: Column, request: Column) -> Column:
    """Scale price and cost, rounding each to cents. Leave the state unchanged if either would overflow."""
    price, cost = (
        scaled_price(state[name], request["factor"]) for name in ("price", "cost")
    )
    is_in_range = price.isNotNull() & (cost.isNotNull() | state["cost"].isNull())
    return F.when(
        is_in_range, _price_state(price, cost, state["applied"] + 1)
    ).otherwise(state)


def compute_price_history(products: DataFrame, reprices: DataFrame) -> DataFrame:
    """Return the product's ``price`` and ``cost`` after each repricing request."""
    states = running_states(
        reprices, _initial_price_states(products), "product_id", REQUEST_ORDER, _reprice
    )
    return states.select(
        "product_id", *REQUEST_ORDER, f"{STATE}.price", f"{STATE}.cost"
    )


def compute_final_prices(products: DataFrame, reprices: DataFrame) -> DataFrame:
    """Return each repriced product's final ``price`` and ``cost``, and the number of requests ``applied``."""
    states = final_states(
        reprices, _initial_price_states(products), "product_id", REQUEST_ORDER, _reprice
    )
    return states.select("product_id", f"{STATE}.*")


def apply_prices(
    products: DataFrame, prices: DataFrame, only_changed: bool = False
) -> DataFrame:
    """Update repriced products with their final price and cost. ``only_changed`` excludes all other products."""
    return _apply_non_null_updates(
        products, prices, "product_id", ["price", "cost"], only_changed
    )
