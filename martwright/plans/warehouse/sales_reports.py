"""Sales reports by date, category, city and price version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.money import REPORT_AMOUNT, zero_if_null, sales_amount
from martwright.operators.history import current_versions, lookup_versions
from martwright.plans.warehouse.dimensions import (
    CUSTOMER_VERSIONING,
    PRODUCT_VERSIONING,
    build_date_dimension,
)
from martwright.plans.warehouse.facts import build_sales_lines, with_profit
from martwright.sources.workspace import materialize

_TRAILING_DAYS = 7


def amount_or_zero(amount: Column | str) -> Column:
    """Coalesce a null aggregate amount to 0."""
    return F.coalesce(amount, F.lit(0).cast(REPORT_AMOUNT))


def with_order_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each order's total ``sales_amount``, excluding shipping. It is null for orders without lines."""
    return orders.join(
        lines.groupBy("order_id").agg(F.sum(sales_amount()).alias("sales_amount")),
        "order_id",
        "left",
    )


def category_profit(
    products: DataFrame, versions: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate sales, cost and profit by quarter and category, pre-aggregating lines before the product join."""
    sales_lines = build_sales_lines(
        orders.filter(F.col("order_date").isNotNull()), lines
    )
    amount_columns = ("sales_amount", "cost_amount", "profit_amount")
    per_product = (
        with_profit(
            sales_lines.select("product_id", "order_date", "quantity", "sales_amount"),
            materialize(versions),
        )
        .groupBy(
            F.year("order_date").alias("year"),
            F.quarter("order_date").alias("quarter"),
            "product_id",
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("cost_amount").isNull()).alias("uncosted_lines"),
            *(F.sum(name).alias(name) for name in amount_columns),
        )
    )
    return (
        per_product.join(products, "product_id", "left")
        .groupBy("year", "quarter", "category", "subcategory")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("line_count", "uncosted_lines", *amount_columns)
            )
        )
    )


def city_sales(versions: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate sales by the customer's city at order time, with a subtotal for customers who have since moved."""
    versions = materialize(
        versions.drop("customer_name", "email", "state", "postal_code")
    )
    current_cities = current_versions(versions, CUSTOMER_VERSIONING).select(
        "customer_id", F.col("city").alias("current_city")
    )
    orders = orders.select("order_id", "customer_id", "order_date")
    orders_with_city = lookup_versions(
        orders,
        versions,
        CUSTOMER_VERSIONING,
        "order_date",
        ["effective_date", "country", "city"],
    )
    per_customer = (
        with_order_sales(
            orders_with_city.filter(F.col("effective_date").isNotNull()), lines
        )
        .groupBy("country", "city", "customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("sales_amount").alias("sales_amount"),
        )
    )
    has_moved = ~F.col("city").eqNullSafe(F.col("current_city"))
    return (
        per_customer.join(current_cities, "customer_id")
        .groupBy("country", "city")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.count("*").alias("customers"),
            amount_or_zero(F.sum("sales_amount")).alias("sales_amount"),
            amount_or_zero(F.sum(F.when(has_moved, F.col("sales_amount")))).alias(
                "moved_sales_amount"
            ),
        )
    )


def price_version_sales(
    versions: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Aggregate sales by product and price version, with the price change from the previous version."""
    version_key = ["product_id", "effective_date"]
    versions = materialize(versions.select(*version_key, "expiry_date", "price"))
    sales_lines = build_sales_lines(orders, lines).select(
        "product_id", "order_date", "quantity", "sales_amount"
    )
    sales = (
        lookup_versions(
            sales_lines, versions, PRODUCT_VERSIONING, "order_date", ["effective_date"]
        )
        .groupBy(*version_key)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            F.sum("sales_amount").alias("sales"),
        )
    )
    # Validity intervals are contiguous, so a self-join finds the previous version without a per-product window.
    previous_prices = versions.select("product_id", "expiry_date", "price").toDF(
        *version_key, "previous_price"
    )
    return (
        versions.join(previous_prices, version_key, "left")
        .join(sales, version_key, "left")
        .select(
            *versions.columns,
            (F.col("price") - F.col("previous_price")).alias("price_change"),
            zero_if_null("line_count").alias("line_count"),
            zero_if_null("units").alias("units"),
            amount_or_zero("sales").alias("sales_amount"),
        )
    )


def daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return sales for every calendar day, with rolling 7-day and year-to-date totals."""
    daily_totals = (
        with_order_sales(orders.filter(F.col("order_date").isNotNull()), lines)
        .groupBy(F.col("order_date").cast("date").alias("day"))
        .agg(F.count("*").alias("orders"), F.sum("sales_amount").alias("sales"))
    )
    # Explode each day into the dates whose rolling total includes it, to avoid an unpartitioned window.
    is_same_day = F.col("later") == 0
    rolling_totals = (
        daily_totals.withColumn("later", F.explode(F.lit(list(range(_TRAILING_DAYS)))))
        .groupBy(F.date_add("day", "later").alias("date"))
        .agg(
            F.sum(F.when(is_same_day, F.col("orders"))).alias("orders"),
            F.sum(F.when(is_same_day, F.col("sales"))).alias("sales"),
            F.sum("sales").alias("week_sales"),
        )
    )
    year_to_date = F.sum("sales").over(Window.partitionBy("year").orderBy("date"))
    series = build_date_dimension(orders).join(rolling_totals, "date", "left")
    return series.select(
        F.col("date").alias("sales_day"),
        "is_weekend",
        zero_if_null("orders").alias("order_count"),
        amount_or_zero("sales").alias("sales_amount"),
        amount_or_zero("week_sales").alias("sales_7d"),
        amount_or_zero(year_to_date).alias("sales_ytd"),
    )
