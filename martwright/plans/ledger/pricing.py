"""Line prices and order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import line_amount, order_total
from martwright.operators.constraints import with_defaults
from martwright.plans.ledger.tables import ORDER_ITEMS, ORDERS, Ledger, line_defaults


def price_lines(
    line_requests: DataFrame, products: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Add the stored unit price and line amount to line requests that have a quantity and a matching product."""
    prices = products.select("product_id", F.col("price").alias("unit_price"))
    lines = with_defaults(
        line_requests.filter(F.col("quantity").isNotNull()), line_defaults(), "omitted"
    )
    return lines.join(prices, "product_id").select(
        "request_id",
        "order_request_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        line_amount().alias("line_amount"),
        *passthrough_cols,
    )


def with_lines_amount(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's unrounded ``lines_amount``, or null if it has no lines. Lines are aggregated before the join."""
    return orders.join(
        lines.groupBy("order_id").agg(F.sum(line_amount()).alias("lines_amount")),
        "order_id",
        "left",
    )


def with_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Set each order's ``total_amount`` to the sum of its line amounts plus shipping cost."""
    total = order_total("lines_amount", "shipping_cost")
    return (
        with_lines_amount(orders, lines)
        .withColumn("total_amount", total)
        .drop("lines_amount")
    )


def write_back_totals(ledger: Ledger, lines: DataFrame | None = None) -> DataFrame:
    """Recompute totals from ``lines`` (the ledger's order items by default), then commit and return the orders."""
    with ledger.transaction() as transaction:
        lines = ledger.read(ORDER_ITEMS, transaction) if lines is None else lines
        transaction.replace(
            ORDERS.name, with_totals(ledger.read(ORDERS, transaction), lines)
        )
    return ledger.read(ORDERS)
