"""General-purpose DataFrame helpers."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.session import TASK_ROWS


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, before adaptive query execution (AQE) coalesces any."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all shuffle partitions before a fan-out, since AQE would only consider the input size."""
    return df.repartition(shuffle_partitions(df), *keys)


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores, with at most ``spark.martwright.taskRows`` rows per task."""
    return max(
        math.ceil(row_count / TASK_ROWS.value(spark)),
        spark.sparkContext.defaultParallelism,
    )


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition ``df``, scaling the partition count with its approximate ``row_count``.

    AQE sizes partitions by compressed bytes, which is a poor estimate of the memory used by narrow rows.
    """
    return df.repartition(get_partition_count(df.sparkSession, row_count), *keys)


def column_summary(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, data type, row count and null count, computed in a single pass."""
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(df[name].isNull()).alias("null_count"),
        )
        for name, data_type in df.dtypes
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
