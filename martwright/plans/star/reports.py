"""Revenue reports over flat orders, either read from the source or denormalized from the star schema."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_start, strict_date
from martwright.functions.money import REPORT_AMOUNT, float_to_cents
from martwright.operators.ranking import top_per_group
from martwright.plans.star.loads import DIMENSIONS, FACT, ORDER_COLUMNS, date_parts


def flatten_star(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Rebuild flat orders by joining the fact table to its three dimensions, reading each table by name."""
    orders = read_table(FACT)
    for dimension in DIMENSIONS:
        orders = orders.join(read_table(dimension.table), dimension.member_id)
    return orders.select(*ORDER_COLUMNS)


def revenue_rollup(orders: DataFrame) -> DataFrame:
    """Aggregate row count, distinct customers and revenue by product and month, with monthly, yearly and grand totals."""
    parts = date_parts(F.col("order_date"))
    # Pre-aggregate per customer so that the rollup expands far fewer rows.
    per_customer = orders.groupBy(
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        "product",
        "customer_name",
    ).agg(
        F.count("*").alias("order_rows"),
        F.sum(float_to_cents(F.col("amount"))).alias("revenue"),
    )
    grain = (
        F.when(F.grouping("year") == 1, "all")
        .when(F.grouping("month") == 1, "year")
        .when(F.grouping("product") == 1, "month")
        .otherwise("product")
    )
    totals = per_customer.rollup("year", "month", "product").agg(
        grain.alias("grain"),
        F.sum("order_rows").alias("order_rows"),
        F.count_distinct(F.struct("customer_name")).alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(REPORT_AMOUNT).alias("revenue"),
    )
    return totals.select(
        "grain", "year", "month", "product", "order_rows", "customers", "revenue"
    )


def top_customers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by revenue per month, using rows with a name and a valid date and amount."""
    sales = orders.select(
        month_start(strict_date(F.col("order_date"))).alias("month_start"),
        "customer_name",
        float_to_cents(F.col("amount")).alias("amount"),
    )
    # Filter after aggregating so that each date and amount is parsed once instead of twice.
    monthly_totals = sales.groupBy("month_start", "customer_name").agg(
        F.sum("amount").cast(REPORT_AMOUNT).alias("revenue"),
        F.count("amount").alias("order_rows"),
    )
    ranked = top_per_group(
        monthly_totals.dropna(),
        ["month_start"],
        [F.desc("revenue"), "customer_name"],
        top_n,
    )
    return ranked.select(
        "month_start", "place", "customer_name", "revenue", "order_rows"
    )
