"""Synthetic data jobs, each sized from a table in a dataset directory. Jobs that write output use a new target."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators import synthesis
from martwright.operators.constraints import TableSpec
from martwright.operators.keys import get_max_key
from martwright.operators.sampling import SamplingPool
from martwright.plans.ledger.extracts import (
    RUN_TIME,
    shop_requests,
    load_shop_table,
    load_shop_tables,
)
from martwright.plans.ledger.tables import CUSTOMERS, ORDERS, PRODUCTS
from martwright.plans.synthetic import shop
from martwright.plans.synthetic.requests import make_updates
from martwright.plans.synthetic.subscribers import make_feed
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.datasets import load_table
from martwright.sources.store import TableStore
from martwright.sources.workspace import new_scratch_path


def _generate_csv_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    df = make_feed(
        spark, feed, load_table(spark, data_dir, f"subscriber_{feed}").count()
    )
    output_dir = new_scratch_path(spark, feed)
    write_csv(df, output_dir)
    return read_csv(spark, output_dir, df.schema)


def _get_count_and_max_id(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> tuple[int, int]:
    row_count, max_id = (
        load_shop_table(spark, data_dir, spec)
        .agg(F.count("*"), F.max(spec.key))
        .first()
    )
    return row_count, max_id or 0


def synth_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a demographics feed with the source feed's row count and round-trip it through CSV."""
    return _generate_csv_feed(spark, data_dir, "demographics")


def synth_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a usage feed with the source feed's row count and round-trip it through CSV."""
    return _generate_csv_feed(spark, data_dir, "usage")


def synth_lifestyle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a lifestyle feed with the source feed's row count and round-trip it through CSV."""
    return _generate_csv_feed(spark, data_dir, "lifestyle")


def synth_flat_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate flat orders with the source table's row count, overwrite the target table, and read it back."""
    store = TableStore.fresh(spark, "synthetic")
    with store.transaction() as transaction:
        row_count = load_table(spark, data_dir, "flat_orders").count()
        transaction.replace("flat_orders", shop.make_flat_orders(spark, row_count))
    return store.read("flat_orders")


def synth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many customers as the source table has, with ids starting after its maximum id."""
    row_count, max_id = _get_count_and_max_id(spark, data_dir, CUSTOMERS)
    return shop.make_customers(spark, row_count, RUN_TIME, max_id)


def synth_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many products as the source table has, with ids starting after its maximum id."""
    row_count, max_id = _get_count_and_max_id(spark, data_dir, PRODUCTS)
    return shop.make_products(spark, row_count, RUN_TIME, max_id)


def synth_orders_with_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many orders as the source table has and return one row per order line.

    The orders reference existing customers and products.
    """
    customers, products, orders = load_shop_tables(
        spark, data_dir, CUSTOMERS, PRODUCTS, ORDERS
    ).values()
    store = TableStore.fresh(spark, "synthetic")
    shop.write_orders(
        *shop.make_orders(customers, products, orders, orders.count(), RUN_TIME), store
    )
    lines = store.read(shop.NEW_LINES)
    joined = lines.join(store.read(shop.NEW_ORDERS), "order_id")
    return joined.select("order_id", "line_no", *ORDERS.columns[1:], *lines.columns[2:])


def synth_update_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a reprice request per product and as many customer patches, with ids after the maximum request id."""
    customers, products = load_shop_tables(
        spark, data_dir, CUSTOMERS, PRODUCTS
    ).values()
    max_id = get_max_key(shop_requests(spark, data_dir), "request_id")
    return make_updates(customers, products, products.count(), RUN_TIME, max_id)


def order_product_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one to five distinct products from the full product table for each existing order."""
    pool = SamplingPool.of(
        load_shop_table(spark, data_dir, PRODUCTS).select("product_id"), "product_id"
    )
    return shop.sample_products(load_shop_table(spark, data_dir, ORDERS), pool, "draw")


def synth_table_from_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many shop visits as there are customers, from a spec that uses every type of column generator."""
    customers = load_shop_table(spark, data_dir, CUSTOMERS)
    column_specs = {
        "customer_id": synthesis.ForeignKey(customers, "customer_id"),
        "channel": synthesis.weighted_choice({"web": 0.6, "app": 0.3, "store": 0.1}),
        "category": synthesis.choice(*shop.CATEGORIES),
        "subcategory": synthesis.dependent_choice("category", shop.CATEGORIES),
        "items_viewed": synthesis.integers(1, 40),
        "basket_value": synthesis.uniform_doubles(0, 500, places=2),
        "visited_at": synthesis.uniform_timestamps(datetime(2025, 1, 1), RUN_TIME),
        "follow_up_on": synthesis.uniform_dates(date(2025, 5, 1), date(2025, 5, 31)),
        "voucher": synthesis.template(
            "V-%d-%04d", "visit_id", synthesis.integers(0, 9999)
        ),
    }
    return synthesis.synthesize(spark, customers.count(), "visit_id", column_specs)
