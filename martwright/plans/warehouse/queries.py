"""Warehouse job entry points that run on a dataset directory. Jobs that write output use a new target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.constraints import TableSpec
from martwright.plans.ledger.extracts import (
    RUN_TIME,
    shop_requests,
    load_shop_table,
    load_shop_tables,
)
from martwright.plans.ledger.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
)
from martwright.plans.ledger.updates import filter_valid_reprices
from martwright.plans.warehouse import (
    customer_reports,
    dimensions,
    facts,
    product_affinity,
    recommendations,
    restatement,
    sales_reports,
    sketches,
)
from martwright.plans.warehouse.load import load_warehouse
from martwright.sources.store import TableStore
from martwright.sources.workspace import fresh_name

# Recommendations are trained on purchases before this time. Later purchases are held out for evaluation.
TRAINING_CUTOFF = datetime(2025, 1, 1)


def _tables(spark: SparkSession, data_dir: str, *specs: TableSpec) -> list[DataFrame]:
    return list(load_shop_tables(spark, data_dir, *specs).values())


def warehouse_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from the ledger and return the fact table of sales, cost and profit per order line."""
    ledger = load_shop_tables(spark, data_dir, *TABLES)
    requests = shop_requests(spark, data_dir)
    return load_warehouse(
        ledger, requests, TableStore.fresh(spark, "warehouse"), fresh_name("warehouse")
    )


def warehouse_late_change_restatement(
    spark: SparkSession, data_dir: str, increments: int = 3
) -> DataFrame:
    """Load the profit fact table without requests, restate it as they arrive, and return the result."""
    products, orders, lines = _tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS)
    store = TableStore.fresh(spark, "warehouse")
    restatement.load_initial_fact(products, orders, lines, store)
    restatement.restate_in_increments(
        products, shop_requests(spark, data_dir), store, increments
    )
    return restatement.profit_fact(store)


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension covering the full range of order dates."""
    return dimensions.build_date_dimension(load_shop_table(spark, data_dir, ORDERS))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking changes to email and city."""
    return dimensions.build_customer_dimension(
        load_shop_table(spark, data_dir, CUSTOMERS), shop_requests(spark, data_dir)
    )


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product dimension, tracking changes to price and cost."""
    return dimensions.build_product_dimension(
        load_shop_table(spark, data_dir, PRODUCTS), shop_requests(spark, data_dir)
    )


def facts_without_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines with no matching customer or product version, along with the cause."""
    return facts.find_lines_without_version(*_tables(spark, data_dir, *TABLES))


def category_profit_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, cost and profit by category and quarter, using the cost in effect at order time."""
    products, orders, lines = _tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS)
    versions = dimensions.build_product_versions(
        products, filter_valid_reprices(shop_requests(spark, data_dir))
    )
    return sales_reports.category_profit(products, versions, orders, lines)


def city_sales_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's city at order time."""
    customers, orders, lines = _tables(spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS)
    versions = dimensions.build_customer_versions(
        customers, shop_requests(spark, data_dir)
    )
    return sales_reports.city_sales(versions, orders, lines)


def price_version_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by product and price version."""
    products, orders, lines = _tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS)
    versions = dimensions.build_product_versions(
        products, filter_valid_reprices(shop_requests(spark, data_dir))
    )
    return sales_reports.price_version_sales(versions, orders, lines)


def daily_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales for every calendar day, with rolling 7-day and year-to-date totals."""
    return sales_reports.daily_sales(*_tables(spark, data_dir, ORDERS, ORDER_ITEMS))


def customer_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, order count, spend and spend quintile."""
    customers, orders, lines = _tables(spark, data_dir, CUSTOMERS, ORDERS, ORDER_ITEMS)
    return customer_reports.value_summary(customers, orders, lines, RUN_TIME.date())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month."""
    return customer_reports.cohort_retention(load_shop_table(spark, data_dir, ORDERS))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that share an email or phone number, so that each person is counted once."""
    return customer_reports.find_identity_clusters(
        load_shop_table(spark, data_dir, CUSTOMERS)
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that appear together in at least three orders, with their lift."""
    return product_affinity.find_copurchased_pairs(
        load_shop_table(spark, data_dir, ORDER_ITEMS)
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return product_affinity.copurchase_rank(
        *_tables(spark, data_dir, PRODUCTS, ORDER_ITEMS)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products that each customer is most likely to buy for the first time."""
    products, orders, lines = _tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS)
    return recommendations.recommend(
        recommendations.purchases_before(products, orders, lines, TRAINING_CUTOFF)
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per category by month, quarter and year from stored monthly sketches."""
    monthly_sketches = sketches.monthly_buyer_sketches(
        *_tables(spark, data_dir, PRODUCTS, ORDERS, ORDER_ITEMS)
    )
    store = TableStore.fresh(spark, "warehouse")
    with store.transaction() as transaction:
        transaction.replace(sketches.MONTHLY_BUYERS, monthly_sketches)
    return sketches.estimate_distinct_buyers(store.read(sketches.MONTHLY_BUYERS))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that account for at least 0.1% of order lines, with estimated counts."""
    return sketches.estimate_best_sellers(load_shop_table(spark, data_dir, ORDER_ITEMS))
