"""Command-line interface. Each job is a function whose parameters become the command's options."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from martwright.commands import CommandLine
from martwright.functions.draws import DEFAULT_SEED
from martwright.plans.hosts.daily_logs import DailyLogs
from martwright.plans.hosts.log_folders import load_log_folder
from martwright.plans.ledger import batch, bootstrap, pricing
from martwright.plans.ledger.extracts import (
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
    Ledger,
)
from martwright.plans.profiles import export
from martwright.plans.reviews import ingest, latest_reviews, mart
from martwright.plans.reviews.feeds import LINES_SCHEMA, read_delivery
from martwright.plans.star import loads
from martwright.plans.synthetic import shop
from martwright.plans.synthetic.subscribers import FEEDS, make_feed
from martwright.plans.warehouse import load, restatement, sync
from martwright.registry import QUERIES
from martwright.sources import filesystem
from martwright.sources.database import Database
from martwright.sources.store import TableStore
from martwright.streaming import hosts as host_streams
from martwright.streaming import ledger as ledger_streams
from martwright.streaming import reviews as review_streams
from martwright.streaming.hosts import TEXTS_SCHEMA
from martwright.streaming.micro_batches import read_arrivals

main = CommandLine("martwright", "Warehouse loads and marts on Apache Spark.")
command = main.command


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@partial(command, name="list")
def list_queries() -> None:
    """List the available queries and their descriptions."""
    for name, query_fn in QUERIES.items():
        print(f"{name}: {query_fn.__doc__}")


@command
def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | None:
    """Run a query on a dataset directory, and show the result or write it as Parquet to a new directory."""
    if name not in QUERIES:
        raise SystemExit(f"there is no query {name}; 'martwright list' names them all")
    result = QUERIES[name](spark, data)
    return result.write.parquet(output) if output else result


@command
def register_store(spark: SparkSession, store: str, namespace: str) -> DataFrame:
    """Register all tables in STORE (any job's target directory) in the catalog without reading or writing rows."""
    snapshot = TableStore(spark, store).snapshot()
    if not snapshot.names():
        raise SystemExit(f"no job has published a table in {store}")
    snapshot.register(namespace)
    return spark.sql("SHOW TABLES IN IDENTIFIER(:namespace)", {"namespace": namespace})


@command
def unused_folders(spark: SparkSession, store: str) -> None:
    """List directories in STORE left by old snapshots or failed writes, for manual cleanup. Nothing is deleted."""
    for folder in TableStore(spark, store).snapshot().unused_folders():
        print(folder)


@command
def export_profiles(
    spark: SparkSession,
    feeds: str,
    output: str,
    seed: int = DEFAULT_SEED,
    multi_line: bool = True,
) -> None:
    """Merge the demographics, usage and lifestyle CSV directories under FEEDS and export labelled profiles as CSV."""
    export.export_profiles(spark, feeds, output, seed, multi_line)


@command
def refresh_star(
    spark: SparkSession, source: str, target: str, namespace: str = "star"
) -> None:
    """Rebuild the star schema from a Parquet table of flat orders."""
    loads.refresh_star(spark.read.parquet(source), TableStore(spark, target), namespace)


@command
def refresh_star_csv(
    spark: SparkSession,
    source: str,
    target: str,
    namespace: str = "star",
    multi_line: bool = True,
) -> None:
    """Rebuild the star schema from a CSV extract, and export its four tables as CSV to TARGET/csv."""
    loads.refresh_star_from_csv(
        source, f"{target}/csv", TableStore(spark, target), namespace, multi_line
    )


@command
def refresh_star_database(
    spark: SparkSession, connection: str, source: str = "orders", schema: str = "dwh"
) -> None:
    """Rebuild the star schema in a database. CONNECTION is a JSON file with the connection url and properties."""
    database = Database(**json.loads(filesystem.read_small_text(spark, connection)))
    loads.refresh_star_in_database(spark, database, source, schema)


@command
def load_star_extracts(spark: SparkSession, source: str, target: str) -> None:
    """Incrementally load new flat order extracts into the star schema."""
    loads.load_extracts(spark.read.parquet(source), TableStore(spark, target))


@command
def ingest_feeds(
    spark: SparkSession, raw: str, processed: str, namespace: str = "reviews"
) -> DataFrame:
    """Ingest the business and review JSON Lines directories under RAW, preserving all fields."""
    return ingest.ingest_raw_feeds(spark, raw, processed, namespace)


@command
def build_mart(
    spark: SparkSession,
    business: str,
    reviews: str,
    target: str,
    namespace: str = "reviews",
    delivered_on: date | None = None,
) -> None:
    """Build the rating mart from two Parquet tables of raw lines, or add the JSON Lines files for DELIVERED_ON."""
    store = TableStore(spark, target)
    if delivered_on:
        mart.load_files(business, reviews, delivered_on, store, namespace)
    else:
        mart.build_mart(
            spark.read.parquet(business), spark.read.parquet(reviews), store, namespace
        )


@command
def run_deliveries(
    spark: SparkSession,
    business: str,
    reviews: str,
    raw: str,
    target: str,
    namespace: str = "reviews",
    run_date: date | None = None,
) -> DataFrame:
    """Land and load all pending deliveries up to RUN_DATE (default: today) from two tables of raw lines."""
    feeds = (spark.read.parquet(path) for path in (business, reviews))
    return mart.run_deliveries(
        *feeds, raw, TableStore(spark, target), namespace, run_date or _utc_now().date()
    )


@command
def upsert_reviews(
    spark: SparkSession, reviews: str, target: str, delivered_on: date | None = None
) -> None:
    """Upsert each review's latest version from a table of raw lines, or JSON Lines files if DELIVERED_ON is set."""
    lines = (
        read_delivery(spark, reviews, delivered_on)
        if delivered_on
        else spark.read.parquet(reviews)
    )
    latest_reviews.upsert_deliveries(lines, TableStore(spark, target))


@command
def bootstrap_ledger(
    spark: SparkSession,
    extracts: str,
    ledger: str,
    namespace: str = "sales",
    warehouse_namespace: str = "warehouse",
) -> DataFrame:
    """Create a ledger from the four shop tables in the dataset directory EXTRACTS."""
    target = Ledger(TableStore(spark, ledger), namespace)
    return bootstrap.bootstrap_ledger(
        target, load_shop_tables(spark, extracts, *TABLES), warehouse_namespace
    )


@command
def apply_batch(
    spark: SparkSession,
    requests: str,
    ledger: str,
    namespace: str = "sales",
    load_time: datetime | None = None,
) -> None:
    """Apply a Parquet table of requests to a ledger. LOAD_TIME is in UTC and defaults to the current time."""
    batch.apply_batch(
        Ledger(TableStore(spark, ledger), namespace),
        spark.read.parquet(requests),
        load_time or _utc_now(),
    )


@command
def write_back_totals(
    spark: SparkSession, ledger: str, namespace: str = "sales"
) -> None:
    """Recompute all order totals in a ledger from their line items."""
    pricing.write_back_totals(Ledger(TableStore(spark, ledger), namespace))


@command
def load_warehouse(
    spark: SparkSession, ledger: str, target: str, namespace: str = "warehouse"
) -> None:
    """Load the warehouse from LEDGER, a dataset directory with the four shop tables and the request queue."""
    tables = load_shop_tables(spark, ledger, *TABLES)
    load.load_warehouse(
        tables, shop_requests(spark, ledger), TableStore(spark, target), namespace
    )


@command
def sync_warehouse(
    spark: SparkSession,
    ledger: str,
    target: str,
    namespace: str = "warehouse",
    load_time: datetime | None = None,
) -> None:
    """Sync a new or existing warehouse with LEDGER, the directory that apply-batch writes to."""
    snapshot = TableStore(spark, ledger).snapshot()
    tables = {spec.name: snapshot.read(spec.name) for spec in TABLES}
    sync.sync_warehouse(
        tables, TableStore(spark, target), namespace, load_time or _utc_now()
    )


@command
def restate_profit(spark: SparkSession, ledger: str, target: str) -> None:
    """Restate the profit fact table using the request queue in the dataset directory LEDGER."""
    products, orders, order_items = load_shop_tables(
        spark, ledger, PRODUCTS, ORDERS, ORDER_ITEMS
    ).values()
    store = TableStore(spark, target)
    restatement.load_initial_fact(products, orders, order_items, store)
    restatement.restate_in_increments(
        products, shop_requests(spark, ledger), store, increments=1
    )


@command
def log_metrics(spark: SparkSession, source: str, logs: str) -> None:
    """Append metric samples from a Parquet table of raw host output to the daily text logs."""
    DailyLogs(spark, logs).append(spark.read.parquet(source))


@command
def load_logs(
    spark: SparkSession, logs: str, target: str, namespace: str = "hosts"
) -> None:
    """Load new and modified LOGS/<host>/data_log_YYYYMMDD.txt files into the log_records table."""
    store = TableStore(spark, target)
    load_log_folder(logs, store)
    store.snapshot().register(namespace)


@command
def generate(
    spark: SparkSession,
    table: Literal["subscribers", "flat-orders", "customers", "products"],
    rows: int,
    output: str,
    seed: int = DEFAULT_SEED,
) -> None:
    """Generate synthetic data: the three subscriber feeds as CSV, or another table as Parquet in a new directory."""
    if table == "subscribers":
        export.land_feeds(
            {feed: make_feed(spark, feed, rows, seed) for feed in FEEDS}, output
        )
    elif table == "flat-orders":
        shop.make_flat_orders(spark, rows, seed).write.parquet(output)
    else:
        make_table = shop.make_customers if table == "customers" else shop.make_products
        make_table(spark, rows, _utc_now(), seed=seed).write.parquet(output)


@command
def stream(
    spark: SparkSession,
    job: Literal["daily-readings", "hourly-cpu", "ratings", "business-history"],
    source: str,
    target: str,
    every: str | None = None,
) -> None:
    """Stream Parquet files from SOURCE at trigger interval EVERY (e.g. "5 minutes"), or run once if it is omitted."""
    read_stream = partial(read_arrivals, spark, source)
    store = TableStore(spark, target)
    if job == "daily-readings":
        stream_query = host_streams.append_daily_readings(
            read_stream(TEXTS_SCHEMA), target, every
        )
    elif job == "hourly-cpu":
        stream_query = host_streams.maintain_hourly_cpu(
            read_stream(TEXTS_SCHEMA), store, every
        )
    elif job == "ratings":
        stream_query = review_streams.maintain_ratings(
            read_stream(LINES_SCHEMA), store, every
        )
    else:
        stream_query = review_streams.maintain_business_history(
            read_stream(LINES_SCHEMA, files_per_batch=None), store, every
        )
    stream_query.awaitTermination()


@command
def stream_requests(
    spark: SparkSession,
    job: Literal["patches", "orders"],
    source: str,
    ledger: str,
    target: str,
    every: str | None = None,
) -> None:
    """Process the request stream in SOURCE against the shop tables in the dataset directory LEDGER."""
    start_stream, spec = {
        "patches": (ledger_streams.maintain_latest_values, CUSTOMERS),
        "orders": (ledger_streams.maintain_orders, PRODUCTS),
    }[job]
    requests = read_arrivals(spark, source, ledger_streams.REQUESTS_SCHEMA)
    start_stream(
        requests, load_shop_table(spark, ledger, spec), TableStore(spark, target), every
    ).awaitTermination()
