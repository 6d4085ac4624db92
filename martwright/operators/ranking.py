"""Latest-record and top-N selection per group. Both operators reduce each input partition before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Null sorts lowest and NaN highest."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(
        *(name if name in key_cols else f"_latest.{name}" for name in df.columns)
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    name: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group by ``order_by``, ranked from 1.

    For a ``limit`` of up to 1,000, Spark keeps only that many rows per group in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, rank).filter(F.col(name) <= limit)
