"""The sales fact table at order line grain, using the product cost in effect at order time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import AMOUNT, sales_amount
from martwright.operators.history import lookup_versions
from martwright.operators.id_sets import semi_join_ids
from martwright.operators.keys import make_id_numberer
from martwright.plans.warehouse.dimensions import (
    CUSTOMER_VERSIONING,
    PRODUCT_VERSIONING,
    initial_effective_date,
)

FACT_COLUMNS = (
    "sales_key",
    "order_id",
    "order_item_id",
    "customer_key",
    "product_key",
    "date_key",
    "quantity",
    "unit_price",
    "discount",
    "sales_amount",
    "cost_amount",
    "profit_amount",
)


def build_sales_lines(
    orders: DataFrame, lines: DataFrame, *order_columns: str
) -> DataFrame:
    """Inner join lines to their orders, adding ``sales_amount``, ``order_date`` and any ``order_columns``."""
    joined = lines.join(
        orders.select("order_id", "order_date", *order_columns), "order_id"
    )
    return joined.withColumn("sales_amount", sales_amount())


def _with_cost_and_profit(lines_with_cost: DataFrame) -> DataFrame:
    cost_amount = (F.col("quantity") * F.col("cost")).cast(AMOUNT)
    profit_amount = (F.col("sales_amount") - cost_amount).cast(AMOUNT)
    return lines_with_cost.withColumns(
        {"cost_amount": cost_amount, "profit_amount": profit_amount}
    ).drop("cost")


def with_profit(
    sales_lines: DataFrame, product_versions: DataFrame, *version_columns: str
) -> DataFrame:
    """Add ``cost_amount``, ``profit_amount`` and any ``version_columns`` using the product version at order time."""
    return _with_cost_and_profit(
        lookup_versions(
            sales_lines,
            product_versions,
            PRODUCT_VERSIONING,
            "order_date",
            ["cost", *version_columns],
        )
    )


def make_sales_key_assigner(
    orders: DataFrame, lines: DataFrame, after: int = 0
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns ``sales_key`` to the lines of existing orders. Only ID columns are required."""
    return make_id_numberer(
        semi_join_ids(lines, orders, "order_id").select("order_item_id"),
        "sales_key",
        after,
    )


def build_sales_fact(
    orders: DataFrame,
    lines: DataFrame,
    assign_sales_key: Callable[[DataFrame], DataFrame],
    dim_date: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
) -> DataFrame:
    """Build the fact columns plus ``order_day``. Lines with no matching dimension version get a null foreign key.

    Customers are looked up per order, not per line. Date keys are day offsets, so they need no join. Derived
    columns are added after the last shuffle.
    """
    first_day = F.lit(
        dim_date.filter("date_id = 1").agg(F.min("date")).first()[0]
    ).cast("date")
    date_key = (F.datediff("order_day", first_day) + 1).cast("bigint")
    keyed_orders = lookup_versions(
        orders.select("order_id", "customer_id", "order_date"),
        dim_customer,
        CUSTOMER_VERSIONING,
        "order_date",
        ["customer_key"],
    )
    sales_lines = build_sales_lines(keyed_orders, lines, "customer_key").drop(
        "sales_amount"
    )
    lines_with_cost = lookup_versions(
        sales_lines,
        dim_product,
        PRODUCT_VERSIONING,
        "order_date",
        ["cost", "product_key"],
    )
    lines_with_day = lines_with_cost.withColumn(
        "order_day", F.col("order_date").cast("date")
    ).drop("order_date", "product_id")
    keyed_lines = assign_sales_key(lines_with_day).withColumns(
        {"date_key": date_key, "sales_amount": sales_amount()}
    )
    return _with_cost_and_profit(keyed_lines).select(*FACT_COLUMNS, "order_day")


def _find_rows_without_version(
    df: DataFrame, dimension_source: DataFrame, dimension: str, id_column: str
) -> DataFrame:
    """Return the rows with no dimension version at order time, along with the cause.

    Validity intervals are contiguous, so only the initial effective date needs to be checked.
    """
    natural_key = f"{dimension}_id"
    cause = (
        F.when(F.col(natural_key).isNull(), "null_id")
        .when(F.col("first_start").isNull(), "unknown_id")
        .when(F.col("order_date").isNull(), "undated_order")
        .when(F.col("order_date") < F.col("first_start"), "before_first_version")
    )
    return (
        df.join(
            dimension_source.select(
                natural_key, initial_effective_date().alias("first_start")
            ),
            natural_key,
            "left",
        )
        .select(
            id_column,
            F.lit(dimension).alias("dimension"),
            cause.alias("cause"),
            F.col(natural_key).alias("natural_id"),
        )
        .filter(F.col("cause").isNotNull())
    )


def find_lines_without_version(
    customers: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the order lines whose customer or product key is null in the fact table, along with the cause."""
    unmatched_orders = _find_rows_without_version(
        orders, customers, "customer", "order_id"
    )
    lines_without_customer = (
        lines.select("order_id", "order_item_id")
        .join(unmatched_orders, "order_id")
        .drop("order_id")
    )
    return lines_without_customer.unionByName(
        _find_rows_without_version(
            build_sales_lines(orders, lines), products, "product", "order_item_id"
        )
    )
