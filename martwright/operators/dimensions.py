"""Build dimensions from a flat table and replace its values with surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.keys import get_max_key, number_rows


def build_new_members(
    df: DataFrame,
    value_col: str,
    id_col: str,
    order_col: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Return the distinct values missing from the ``existing`` dimension, with IDs starting after its maximum.

    IDs are assigned in order of first appearance (the minimum ``order_col`` per value), with ties broken by
    ascending value. Null is treated as a regular value and sorts first.
    """
    members = df.groupBy(value_col).agg(F.min(order_col).alias("_first_seen"))
    max_id = 0
    if existing is not None:
        existing_values = existing.select(F.col(value_col).alias("_known"))
        members = members.join(
            existing_values, F.col(value_col).eqNullSafe(F.col("_known")), "left_anti"
        )
        max_id = get_max_key(existing, id_col)
    return number_rows(members, ["_first_seen", value_col], id_col, max_id).select(
        value_col, id_col
    )


def replace_with_surrogate_key(
    df: DataFrame, dimension: DataFrame, value_col: str, id_col: str
) -> DataFrame:
    """Replace ``value_col`` with its surrogate key from ``dimension``, using a null-safe join."""
    members = dimension.select(F.col(value_col).alias("_member"), id_col)
    return df.join(members, F.col(value_col).eqNullSafe(F.col("_member")), "left").drop(
        value_col, "_member"
    )
