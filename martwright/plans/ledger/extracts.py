"""Load the ledger tables and request queue from a dataset directory, where they are prefixed with ``shop_``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.constraints import TableSpec
from martwright.sources.datasets import load_table

# Logical run time for dataset queries, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 4, 18)


def load_shop_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Load the extract of one ledger table without validation."""
    return load_table(spark, data_dir, f"shop_{spec.name}")


def load_shop_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> dict[str, DataFrame]:
    """Load the extracts into a dict keyed by table name, preserving the order of ``specs``."""
    return {spec.name: load_shop_table(spark, data_dir, spec) for spec in specs}


def shop_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the request queue. None of these requests have been applied to the extracts yet."""
    return load_table(spark, data_dir, "shop_requests")
