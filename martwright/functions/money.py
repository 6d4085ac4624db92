"""Monetary calculations using exact decimals. Each function documents its rounding, which can change the cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(10,2)"
DISCOUNT = "decimal(5,2)"
AMOUNT = "decimal(28,2)"
EXACT_AMOUNT = "decimal(28,4)"
# Two digits below the maximum precision: Spark reduces the scale when an addition needs more than 38 digits.
EXACT_SUM = "decimal(36,4)"
REPORT_AMOUNT = "decimal(38,2)"

_MAX_FLOAT_AMOUNT = 1e15


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def line_amount(
    price_col: str = "unit_price",
    quantity_col: str = "quantity",
    discount_col: str = "discount",
) -> Column:
    """Return the unrounded ``price * quantity * (1 - discount)``, treating a null discount as 0."""
    return (
        F.col(price_col)
        * F.col(quantity_col)
        * (1 - F.coalesce(discount_col, F.lit(0).cast(DISCOUNT)))
    ).cast(EXACT_AMOUNT)


def sales_amount() -> Column:
    """Return the line amount as stored in the warehouse, rounded to cents (half away from zero)."""
    return F.round(line_amount(), 2).cast(AMOUNT)


def order_total(subtotal: Column | str, shipping_cost: Column | str) -> Column:
    """Return the exact line item subtotal plus shipping, rounded once (half to even). Nulls are treated as 0."""
    return F.bround(
        zero_if_null(subtotal).cast(EXACT_SUM) + zero_if_null(shipping_cost), 2
    ).cast(AMOUNT)


def scaled_price(price: Column, factor: Column) -> Column:
    """Return ``price * factor`` rounded to cents (half away from zero), or null if it overflows ``PRICE``."""
    return F.round(price * factor, 2).try_cast(PRICE)


def float_to_cents(amount: Column) -> Column:
    """Round a float to a two-place decimal (half away from zero). Null if NaN or too large for cent precision."""
    return F.when(F.abs(amount) < _MAX_FLOAT_AMOUNT, amount.try_cast("decimal(18,2)"))
