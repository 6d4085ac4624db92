"""Ledger jobs that run against a dataset directory. Each job that writes creates a new ledger."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.draws import DEFAULT_SEED, RandomDraw
from martwright.operators.constraints import TableSpec
from martwright.operators.frames import union_all
from martwright.operators.sampling import sample_rows
from martwright.plans.ledger import audits, batch, pricing
from martwright.plans.ledger.bootstrap import bootstrap_ledger
from martwright.plans.ledger.extracts import (
    RUN_TIME,
    shop_requests,
    load_shop_table,
    load_shop_tables,
)
from martwright.plans.ledger.load_window import get_next_window
from martwright.plans.ledger.requests import (
    filter_distinct_by_kind,
    find_request_violations,
)
from martwright.plans.ledger.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Ledger,
)
from martwright.session import run_in_parallel
from martwright.sources.store import TableStore
from martwright.sources.workspace import fresh_name


def _create_ledger(spark: SparkSession, data_dir: str, *opening: TableSpec) -> Ledger:
    store = TableStore.fresh(spark, "ledger")
    return Ledger(
        store, fresh_name("ledger"), load_shop_tables(spark, data_dir, *opening)
    )


def _build_ledger_with_requests(
    spark: SparkSession, data_dir: str, spec: TableSpec, kind: str
) -> Ledger:
    ledger = _create_ledger(spark, data_dir, spec)
    batch.apply_batch(
        ledger, shop_requests(spark, data_dir).filter(F.col("kind") == kind), RUN_TIME
    )
    return ledger


def ledger_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load the four extracts into a new ledger, and return loaded and rejected row counts per table."""
    extracts = load_shop_tables(spark, data_dir, *TABLES)
    return bootstrap_ledger(
        _create_ledger(spark, data_dir), extracts, fresh_name("warehouse")
    )


def ledger_batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the entire request queue, and return every order with its count of newly inserted lines."""
    ledger = _create_ledger(spark, data_dir, *TABLES)
    batch.apply_batch(ledger, shop_requests(spark, data_dir), RUN_TIME)
    first_new_id = batch.read_inserted_ids(
        ledger.store.snapshot(), "line", ORDER_ITEMS
    ).agg(F.min(ORDER_ITEMS.key))
    new_lines = ledger.read(ORDER_ITEMS).filter(
        F.col(ORDER_ITEMS.key) >= first_new_id.scalar()
    )
    line_counts = new_lines.groupBy("order_id").agg(F.count("*").alias("new_lines"))
    return (
        ledger.read(ORDERS)
        .join(line_counts, "order_id", "left")
        .fillna({"new_lines": 0})
    )


def ledger_request_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all primary key, not-null, length, precision and foreign key violations in the request queue."""
    customers, products = load_shop_tables(
        spark, data_dir, CUSTOMERS, PRODUCTS
    ).values()
    return find_request_violations(shop_requests(spark, data_dir), customers, products)


def ledger_customer_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested customers, and return them with the serial id assigned to each request."""
    ledger = _build_ledger_with_requests(spark, data_dir, CUSTOMERS, "customer")
    new_ids = batch.read_inserted_ids(ledger.store.snapshot(), "customer", CUSTOMERS)
    return (
        ledger.read(CUSTOMERS)
        .join(new_ids, "customer_id")
        .select("request_id", *CUSTOMERS.columns)
    )


def ledger_product_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested products, and return one row per orderable product with an ``is_new`` flag."""
    ledger = _build_ledger_with_requests(spark, data_dir, PRODUCTS, "product")
    new_ids = batch.read_inserted_ids(ledger.store.snapshot(), "product", PRODUCTS)
    products = ledger.read(PRODUCTS).join(new_ids, "product_id", "left")
    return products.select(
        *PRODUCTS.columns, F.col("request_id").isNotNull().alias("is_new")
    )


def ledger_line_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested order line with its product's stored price and its unrounded discounted amount."""
    lines = filter_distinct_by_kind(shop_requests(spark, data_dir), "line")
    return pricing.price_lines(lines, load_shop_table(spark, data_dir, PRODUCTS))


def order_totals_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each order's total from its lines and shipping cost, and return the updated orders table."""
    return pricing.write_back_totals(
        _create_ledger(spark, data_dir, ORDERS),
        load_shop_table(spark, data_dir, ORDER_ITEMS),
    )


def customer_field_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested email, phone, address and city patches, and return the updated customers table."""
    return _build_ledger_with_requests(spark, data_dir, CUSTOMERS, "patch").read(
        CUSTOMERS
    )


def product_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested repricing factors sequentially, and return each product's old and new price and cost."""
    old_prices = load_shop_table(spark, data_dir, PRODUCTS).select(
        "product_id", F.col("price").alias("old_price"), F.col("cost").alias("old_cost")
    )
    ledger = _build_ledger_with_requests(spark, data_dir, PRODUCTS, "reprice")
    new_prices = ledger.read(PRODUCTS).select("product_id", "price", "cost")
    applied_counts = batch.read_price_log(ledger.store.snapshot()).select(
        "product_id", "applied"
    )
    return (
        old_prices.join(new_prices, "product_id")
        .join(applied_counts, "product_id", "left")
        .fillna({"applied": 0})
    )


def next_load_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load window from one day after the latest order to the run time."""
    return get_next_window(load_shop_table(spark, data_dir, ORDERS), RUN_TIME)


def update_target_sample(
    spark: SparkSession, data_dir: str, size: int = 3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return separate random samples of customers and products to use as update targets."""

    def sample_ids(spec: TableSpec) -> DataFrame:
        ids = load_shop_table(spark, data_dir, spec).select(
            F.col(spec.key).alias("sampled_id")
        )
        sampled_df = sample_rows(
            ids, size, RandomDraw(seed, ("sampled_id",), spec.name)
        )
        return sampled_df.select(
            F.lit(spec.name).alias("table_name"),
            F.col("draw").cast("int"),
            "sampled_id",
        )

    return union_all(
        run_in_parallel(
            spark, partial(sample_ids, CUSTOMERS), partial(sample_ids, PRODUCTS)
        )
    )


def ledger_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all constraint violations in the four stored ledger tables."""
    return audits.find_constraint_violations(load_shop_tables(spark, data_dir, *TABLES))


def order_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose stored total is incorrect, with the expected total and the likely cause."""
    return audits.find_total_mismatches(
        *load_shop_tables(spark, data_dir, ORDERS, ORDER_ITEMS).values()
    )
