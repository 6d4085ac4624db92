"""Build the rating mart by full refresh, or update it incrementally for each delivery."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.money import zero_if_null
from martwright.plans.reviews.business_history import (
    DIMENSION,
    MERGE_STEP,
    merge_deliveries,
)
from martwright.plans.reviews.feeds import (
    BUSINESS,
    LINES_SCHEMA,
    REVIEW,
    Feed,
    filter_json_objects,
    read_delivery,
    get_rejected_lines,
)
from martwright.plans.reviews.ratings import (
    TOTALS,
    add_to_totals,
    rating_mart,
    rating_totals,
)
from martwright.session import run_in_parallel
from martwright.sources import filesystem
from martwright.sources.deliveries import (
    get_delivery_dates,
    mark_dates_loaded,
    get_pending_dates,
)
from martwright.sources.store import TableStore, Transaction
from martwright.sources.workspace import cached

MART = "rating_mart"
MART_SCHEMA = (
    "business_id string, business_key bigint, avg_rating double, review_count bigint"
)
RUN_LOG = "delivery_runs"
RUN_STEP = "finished_runs"

PUBLISHED_TABLES = ("business_raw", "review_raw", DIMENSION, MART)
_RUN_LOG_SCHEMA = (
    "delivered_on date, business_lines bigint, review_lines bigint, active_businesses bigint, "
    "versions bigint, mart_rows bigint, mart_reviews bigint"
)


def _ingest(
    transaction: Transaction, feed: Feed, lines: DataFrame, keep_stored: bool
) -> DataFrame:
    """Write parsed JSON objects to ``<feed>_raw`` and rejected lines to ``<feed>_rejects``; return the raw rows."""
    write = transaction.append if keep_stored else transaction.replace
    # A review without an id still counts towards its business's rating.
    required = [name for name in feed.required if name != "review_id"]
    with cached(feed.parse(lines, required=required)) as parsed_df:
        raw_df = write(f"{feed.name}_raw", filter_json_objects(parsed_df))
        write(f"{feed.name}_rejects", get_rejected_lines(parsed_df))
    return raw_df


def _filter_valid_listings(business_raw_df: DataFrame) -> DataFrame:
    return business_raw_df.dropna(subset=list(BUSINESS.required))


def build_mart(
    business_lines_df: DataFrame,
    review_lines_df: DataFrame,
    store: TableStore,
    namespace: str,
) -> DataFrame:
    """Run a full refresh of the typed raw tables and the mart, and return the published mart.

    The dimension is never rebuilt: pending deliveries are merged into the existing history.
    """
    with store.transaction() as transaction:

        def load_businesses() -> DataFrame:
            raw_df = _ingest(
                transaction, BUSINESS, business_lines_df, keep_stored=False
            )
            pending_dates = get_pending_dates(
                transaction, MERGE_STEP, get_delivery_dates(raw_df)
            )
            mark_dates_loaded(transaction, RUN_STEP, *pending_dates)
            return merge_deliveries(
                transaction, _filter_valid_listings(raw_df), pending_dates
            )

        def load_reviews() -> DataFrame:
            return _ingest(transaction, REVIEW, review_lines_df, keep_stored=False)

        dimension_df, reviews_df = run_in_parallel(
            store.spark, load_businesses, load_reviews
        )
        totals_df = rating_totals(reviews_df)
        if TOTALS in transaction:
            totals_df = transaction.replace(TOTALS, totals_df)
        transaction.replace(MART, rating_mart(totals_df, dimension_df))
    store.snapshot().register(namespace, *PUBLISHED_TABLES)
    return store.spark.table(f"{namespace}.{MART}")


def _landing_folder(raw_folder: str, feed: Feed, day: date) -> str:
    return f"{raw_folder}/{feed.name}/{day.isoformat()}"


def land_delivery(lines: DataFrame, feed: Feed, raw_folder: str, day: date) -> None:
    """Write a day's unparsed lines, with their line numbers, to the landing directory under ``raw_folder``."""
    delivery_df = lines.filter(F.col("delivered_on") == day)
    delivery_df.write.parquet(_landing_folder(raw_folder, feed, day), mode="overwrite")


def _read_landed(
    spark: SparkSession, feed: Feed, raw_folder: str, day: date
) -> DataFrame:
    landing_path = _landing_folder(raw_folder, feed, day)
    if not filesystem.exists(spark, f"{landing_path}/_SUCCESS"):
        raise FileNotFoundError(
            f"the {feed.name} delivery of {day} has not landed completely in {landing_path}"
        )
    return spark.read.schema(LINES_SCHEMA).parquet(landing_path)


def _process_delivery(
    store: TableStore, day: date, read_feed: Callable[[Feed], DataFrame]
) -> None:
    """Ingest a day's lines, merge its snapshot, refresh the mart and log the run in one atomic transaction.

    The mart is built from running totals, so earlier reviews are not rescanned. An already loaded day is skipped.
    """
    spark = store.spark
    with store.transaction() as transaction:
        if not get_pending_dates(transaction, RUN_STEP, [day]):
            return
        business_lines_df, review_lines_df = run_in_parallel(
            spark, partial(read_feed, BUSINESS), partial(read_feed, REVIEW)
        )

        def load_businesses() -> DataFrame:
            raw_df = _ingest(transaction, BUSINESS, business_lines_df, keep_stored=True)
            return merge_deliveries(transaction, _filter_valid_listings(raw_df), [day])

        def load_reviews() -> DataFrame:
            new_reviews_df = _ingest(
                transaction, REVIEW, review_lines_df, keep_stored=True
            )
            # A store built by a full refresh has reviews but no totals yet.
            add_to_totals(
                transaction,
                (
                    new_reviews_df
                    if TOTALS in transaction
                    else transaction.read("review_raw")
                ),
            )
            return transaction.read(TOTALS)

        dimension_df, totals_df = run_in_parallel(spark, load_businesses, load_reviews)
        mart_df = transaction.replace(MART, rating_mart(totals_df, dimension_df))
        metrics = {
            "business_lines": business_lines_df.agg(F.count("*")),
            "review_lines": review_lines_df.agg(F.count("*")),
            "active_businesses": dimension_df.agg(F.count_if("is_active")),
            "versions": dimension_df.agg(F.count("*")),
            "mart_rows": mart_df.agg(F.count("*")),
            "mart_reviews": mart_df.agg(zero_if_null(F.sum("review_count"))),
        }
        log_columns = [
            F.lit(day).alias("delivered_on"),
            *(metric_df.scalar().alias(name) for name, metric_df in metrics.items()),
        ]
        transaction.append(
            RUN_LOG, spark.range(1, numPartitions=1).select(*log_columns)
        )
        mark_dates_loaded(transaction, RUN_STEP, day)


def load_delivery(raw_folder: str, store: TableStore, day: date) -> None:
    """Load a landed delivery into the mart, unless that day is already loaded."""
    _process_delivery(
        store, day, lambda feed: _read_landed(store.spark, feed, raw_folder, day)
    )


def load_files(
    business_path: str, review_path: str, day: date, store: TableStore, namespace: str
) -> DataFrame:
    """Load one day's JSON-lines files, unless that day is already loaded, then register and return the mart.

    Ratings are cumulative. Reviews of an unlisted business are included once its listing arrives.
    """
    paths = {BUSINESS.name: business_path, REVIEW.name: review_path}
    _process_delivery(
        store, day, lambda feed: read_delivery(store.spark, paths[feed.name], day)
    )
    snapshot = store.snapshot()
    snapshot.register(namespace, DIMENSION, MART)
    return snapshot.read(MART)


def run_deliveries(
    business_lines_df: DataFrame,
    review_lines_df: DataFrame,
    raw_folder: str,
    store: TableStore,
    namespace: str,
    run_date: date = date.max,
) -> DataFrame:
    """Land and load every pending delivery up to ``run_date``, and return the log of completed runs."""
    due_dates = [
        day
        for day in get_delivery_dates(business_lines_df.unionByName(review_lines_df))
        if day <= run_date
    ]
    for day in get_pending_dates(store.snapshot(), RUN_STEP, due_dates):
        run_in_parallel(
            store.spark,
            partial(land_delivery, business_lines_df, BUSINESS, raw_folder, day),
            partial(land_delivery, review_lines_df, REVIEW, raw_folder, day),
        )
        load_delivery(raw_folder, store, day)
    snapshot = store.snapshot()
    if RUN_LOG in snapshot:
        snapshot.register(namespace, DIMENSION, MART)
    return snapshot.read(RUN_LOG, or_empty=_RUN_LOG_SCHEMA)
