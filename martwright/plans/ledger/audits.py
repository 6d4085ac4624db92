"""Data quality checks for ledger constraints that Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.money import AMOUNT, order_total
from martwright.operators.constraints import VIOLATIONS, check_table
from martwright.operators.frames import union_all
from martwright.plans.ledger.pricing import with_lines_amount
from martwright.plans.ledger.tables import TABLES


def find_constraint_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the four ledger tables, keyed by name, returning one row per table, row, column and violated rule."""
    check_results = (
        check_table(tables[spec.name], spec, tables).select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_id"),
            F.inline_outer(VIOLATIONS),
        )
        for spec in TABLES
    )
    return union_all(check_results).filter(F.col("rule").isNotNull())


def find_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return orders whose stored total differs from their line amounts plus shipping, with the likely cause."""
    stored_total = F.col("total_amount").cast(AMOUNT)
    expected_total = order_total("lines_amount", "shipping_cost")
    cause = (
        F.when(stored_total.isNull(), "missing")
        .when(stored_total == 0, "placeholder")
        .when(
            stored_total == order_total("lines_amount", F.lit(0)), "shipping_left_out"
        )
        .otherwise("different")
    )
    return (
        with_lines_amount(orders, lines)
        .filter(~stored_total.eqNullSafe(expected_total))
        .select(
            "order_id",
            stored_total.alias("stored_total"),
            expected_total.alias("correct_total"),
            cause.alias("cause"),
        )
    )
