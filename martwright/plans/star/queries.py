"""Star schema jobs that run on a dataset directory. Jobs that write output use a new target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.star import name_matches, reports
from martwright.sources.csv_files import read_csv, write_csv
from martwright.sources.datasets import load_table
from martwright.sources.store import TableStore
from martwright.sources.workspace import new_scratch_path, fresh_name


def _load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "flat_orders")


def star_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by product and month, with monthly, yearly and grand totals."""
    return reports.revenue_rollup(_load_orders(spark, data_dir))


def star_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each month."""
    return reports.top_customers(_load_orders(spark, data_dir))


def star_customer_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fuzzy matches for each customer name and suggest the most frequent spelling."""
    return name_matches.match_names(_load_orders(spark, data_dir))
