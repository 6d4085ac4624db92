"""Subscriber jobs that run against a dataset directory. Jobs that write output use a new scratch path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.profiles import export, models, reports
from martwright.plans.profiles.feeds import ATTRIBUTES
from martwright.sources.datasets import load_table
from martwright.sources.workspace import new_scratch_path


def _load_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        feed: load_table(spark, data_dir, f"subscriber_{feed}") for feed in ATTRIBUTES
    }


def customer_profile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feeds as CSV, merge them into labelled 30-column profiles, and read the CSV export back."""
    scratch_dir = new_scratch_path(spark, "profiles")
    export.land_feeds(_load_feeds(spark, data_dir), f"{scratch_dir}/feeds")
    return export.export_profiles(
        spark, f"{scratch_dir}/feeds", f"{scratch_dir}/export"
    )


def profile_join_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribers that would be dropped or duplicated by joining the three feeds."""
    return reports.find_join_key_mismatches(_load_feeds(spark, data_dir))


def profile_value_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the value distribution of all 27 attributes."""
    return reports.value_distribution(_load_feeds(spark, data_dir))


def profile_audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience sizes by region, age band, data usage and travel frequency, with all subtotals."""
    return reports.audience_cube(_load_feeds(spark, data_dir))


def profile_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster subscribers into three segments."""
    return models.cluster_subscribers(
        models.build_subscribers(_load_feeds(spark, data_dir))
    )


def profile_income_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's reported income category and the one predicted from usage and lifestyle."""
    return models.predict_income(models.build_subscribers(_load_feeds(spark, data_dir)))
