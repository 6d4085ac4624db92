"""Dataset helpers. A dataset is a directory with one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows is empty, so joins with it are optimized away."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in as_struct(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)


def literal_table(
    spark: SparkSession, rows: Sequence[Any], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame with ``schema`` from a small sequence of tuples or dictionaries."""
    return spark.createDataFrame(rows, schema) if rows else empty_table(spark, schema)
