"""Business and review jobs that run on a dataset directory. Jobs that write output use a new target."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.frames import column_summary, union_all
from martwright.plans.reviews import (
    business_history,
    feed_audits,
    ingest,
    latest_reviews,
    listing_audits,
    mart,
    models,
    reports,
)
from martwright.plans.reviews.feeds import (
    BUSINESS,
    REVIEW,
    Feed,
    parse_listings,
    parse_reviews,
    filter_valid_lines,
)
from martwright.session import run_in_parallel
from martwright.sources.datasets import empty_table, load_table
from martwright.sources.deliveries import get_delivery_dates
from martwright.sources.json_lines import write_lines
from martwright.sources.store import TableStore
from martwright.sources.workspace import new_scratch_path, fresh_name


def _load_lines(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return load_table(spark, data_dir, f"{feed.name}_json")


def _load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed.name: _load_lines(spark, data_dir, feed) for feed in (BUSINESS, REVIEW)
    }


def _load_listings(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_listings(_load_lines(spark, data_dir, BUSINESS), *fields)


def _load_reviews(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return parse_reviews(_load_lines(spark, data_dir, REVIEW), *fields)


def _load_typed_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    base_dir = new_scratch_path(spark, "reviews")
    write_lines(_load_lines(spark, data_dir, feed), f"{base_dir}/raw")
    return ingest.load_with_declared_schema(
        spark, feed, f"{base_dir}/raw", f"{base_dir}/tables", fresh_name("reviews")
    )


def review_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land both feeds as raw files, ingest all their fields, and return a summary of each table."""
    base_dir = new_scratch_path(spark, "reviews")
    feeds = _load_feeds(spark, data_dir)
    run_in_parallel(
        spark,
        *(
            partial(write_lines, lines, f"{base_dir}/raw/{name}")
            for name, lines in feeds.items()
        ),
    )
    return ingest.ingest_raw_feeds(
        spark, f"{base_dir}/raw", f"{base_dir}/processed", fresh_name("reviews")
    )


def business_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six declared fields of every business line into an external table and read it back."""
    return _load_typed_feed(spark, data_dir, BUSINESS)


def review_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four declared fields of every review line into an external table and read it back."""
    return _load_typed_feed(spark, data_dir, REVIEW)


def review_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the mart: the average rating and review count of each listed business with reviews."""
    business_lines, review_lines = _load_feeds(spark, data_dir).values()
    return mart.build_mart(
        business_lines,
        review_lines,
        TableStore.fresh(spark, "reviews"),
        fresh_name("reviews"),
    )


def review_delivery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the mart incrementally for each delivery, returning one row per run with the resulting table sizes."""
    business_lines, review_lines = _load_feeds(spark, data_dir).values()
    landing_dir = new_scratch_path(spark, "landing")
    store = TableStore.fresh(spark, "reviews")
    return mart.run_deliveries(
        business_lines, review_lines, landing_dir, store, fresh_name("reviews")
    )


def review_mart_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each day's feeds as JSON Lines files, load them into the mart, and return a mart snapshot per day."""
    feeds = _load_feeds(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    store = TableStore.fresh(spark, "reviews")
    namespace = fresh_name("reviews")
    snapshots = [empty_table(spark, f"delivered_on date, {mart.MART_SCHEMA}")]
    for day in get_delivery_dates(union_all(feeds.values())):
        files = {
            f"{landing_dir}/{name}/{day}": lines.filter(F.col("delivered_on") == day)
            for name, lines in feeds.items()
        }
        run_in_parallel(
            spark,
            *(
                partial(write_lines, lines.orderBy("line_id"), path)
                for path, lines in files.items()
            ),
        )
        snapshots.append(
            mart.load_files(*files, day, store, namespace).withColumn(
                "delivered_on", F.lit(day)
            )
        )
    return union_all(snapshots)


def stored_tables_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart tables, re-register them from their storage path alone, and profile each column."""
    store_dir = new_scratch_path(spark, "reviews")
    namespace = fresh_name("registered")
    mart.build_mart(
        *_load_feeds(spark, data_dir).values(),
        TableStore(spark, store_dir),
        fresh_name("reviews"),
    )
    TableStore(spark, store_dir).snapshot().register(namespace)
    tables = {
        name: spark.table(f"{namespace}.{name}").drop("line_id", "delivered_on")
        for name in mart.PUBLISHED_TABLES
    }
    return union_all(
        column_summary(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery in order and return the latest version of every review."""
    return latest_reviews.upsert_deliveries(
        _load_lines(spark, data_dir, REVIEW), TableStore.fresh(spark, "reviews")
    )


def feed_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type of every field in both feeds, including nested fields."""
    return feed_audits.build_schema_report(_load_feeds(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and value types in each delivery to detect schema drift."""
    return feed_audits.detect_schema_drift(_load_feeds(spark, data_dir))


def feed_line_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that are malformed or missing a required field, and read them back."""
    business_lines, review_lines = _load_feeds(spark, data_dir).values()
    return feed_audits.quarantine_invalid_lines(
        business_lines, review_lines, new_scratch_path(spark, "quarantine")
    )


def business_snapshot_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses with conflicting names or cities within a single snapshot."""
    return listing_audits.find_snapshot_conflicts(
        _load_listings(spark, data_dir, "city")
    )


def business_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect added, missing, relocated and renamed businesses between consecutive snapshots."""
    lines = _load_lines(spark, data_dir, BUSINESS)
    return listing_audits.detect_snapshot_changes(
        parse_listings(lines, "city"), get_delivery_dates(lines)
    )


def business_offset_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which businesses would get a missing or colliding key under the legacy offset-and-modulo scheme."""
    lines = _load_lines(spark, data_dir, BUSINESS)
    return listing_audits.audit_offset_keys(
        filter_valid_lines(
            BUSINESS.parse(lines, "business_id", required=["business_id"])
        )
    )


def business_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each snapshot in order and return the stored SCD Type 2 business dimension, versioned on city."""
    return business_history.merge_pending_deliveries(
        _load_lines(spark, data_dir, BUSINESS), TableStore.fresh(spark, "reviews")
    )


def business_history_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build business history with null-safe change detection on name, city and state."""
    return business_history.build_detail_history(
        _load_listings(spark, data_dir, "city", "state")
    )


def city_rating_at_review_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city ratings, attributing each review to the business's city as of the review date."""
    dimension = business_history.build_city_history(
        _load_listings(spark, data_dir, "city")
    )
    return reports.city_ratings(
        _load_reviews(spark, data_dir, "stars", "date"), dimension
    )


def mart_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses excluded from the mart because they have no reviews or were never listed."""
    return reports.find_coverage_gaps(
        _load_listings(spark, data_dir), _load_reviews(spark, data_dir)
    )


def listing_rating_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's stars and review count with the values computed from its reviews."""
    return reports.rating_drift(
        _load_listings(spark, data_dir, "stars", "review_count"),
        _load_reviews(spark, data_dir, "review_id", "stars"),
    )


def city_top_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated businesses per city, among those with at least five rated reviews."""
    return reports.top_businesses(
        _load_listings(spark, data_dir, "city", "state"),
        _load_reviews(spark, data_dir, "stars"),
    )


def business_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly and cumulative average rating of each business."""
    return reports.rating_trend(_load_reviews(spark, data_dir, "stars", "date"))


def business_rating_debias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business ratings adjusted for user bias and small sample sizes."""
    return models.compute_debiased_ratings(_load_lines(spark, data_dir, REVIEW))


def review_stars_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict star ratings from review text, so that reviews without a valid rating can be scored."""
    return models.score_review_texts(_load_lines(spark, data_dir, REVIEW))
