"""Helpers for adding columns to DataFrames with arbitrary column names."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.sources.workspace import fresh_name, materialize


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a loop."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, dropping any existing columns with the same names."""
    struct_col = fresh_name("fields")
    df = df.withColumn(struct_col, struct)
    return (
        df.drop(*df.schema[struct_col].dataType.names)
        .select("*", f"{struct_col}.*")
        .drop(struct_col)
    )


def join_lookup(
    df: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` with a null-safe left join. Lookup keys must be unique.

    The lookup is materialised first so that Spark knows its size. Spark can then broadcast it if it is small,
    or otherwise split skewed keys across tasks.
    """
    aliases = {key: fresh_name("key") for key in join_keys}
    struct_col = fresh_name("found")
    value_cols = [name for name in lookup_df.columns if name not in join_keys]
    right_df = materialize(lookup_df).select(
        *(F.col(key).alias(aliases[key]) for key in join_keys),
        F.struct(*value_cols).alias(struct_col),
    )
    joined_df = df.join(
        right_df,
        [expr.eqNullSafe(F.col(aliases[key])) for key, expr in join_keys.items()],
        "left",
    )
    return with_struct_fields(joined_df, F.col(struct_col)).drop(
        struct_col, *aliases.values()
    )


def materialize_any(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but supports column names that Parquet rejects, such as duplicates."""
    return materialize(
        df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    ).toDF(*df.columns)
