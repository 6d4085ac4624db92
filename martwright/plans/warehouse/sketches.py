"""Approximate aggregations using mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import month_start

MONTHLY_BUYERS = "monthly_buyers"

# 2^14 registers give a standard error of 0.8 percent.
_HLL_BITS = 14
_GRAINS = ("month", "quarter", "year")

# A frequent-items sketch with m slots has an error of at most 3.5 / m of the row count. Using this value
# divided by the frequency threshold as m keeps the error under a quarter of the threshold.
_SLOTS_PER_ITEM = 16
# Per-partition sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256


def monthly_buyer_sketches(
    products: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return the order line count and a HyperLogLog sketch of customer IDs per month and category."""
    purchases = lines.join(
        orders.dropna(subset=["customer_id", "order_date"]), "order_id"
    ).join(products, "product_id")
    return purchases.groupBy(
        month_start(F.col("order_date")).alias("month"), "category"
    ).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_agg("customer_id", _HLL_BITS).alias("sketch"),
    )


def estimate_distinct_buyers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, quarter and year, using only the monthly sketches."""
    periods = F.array(
        *(
            F.struct(
                F.lit(grain).alias("grain"),
                F.trunc("month", grain).alias("period_start"),
            )
            for grain in _GRAINS
        )
    )
    return (
        monthly_sketches.select("*", F.inline(periods))
        .groupBy("grain", "period_start", "category")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("buyers"),
        )
    )


def estimate_best_sellers(lines: DataFrame, inverse_threshold: int = 1000) -> DataFrame:
    """Find, in one scan, all products with at least ``1 / inverse_threshold`` of lines and none below half that."""
    max_items_tracked = F.lit(_SLOTS_PER_ITEM * inverse_threshold)
    sketch = F.call_function("approx_top_k_accumulate", "product_id", max_items_tracked)
    partial_sketches = (
        lines.filter(F.col("product_id").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("lines"))
    )
    # Without a grouping key, a task that has no rows would emit an empty buffer, which Spark cannot serialize.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("lines").alias("total_lines"),
    )
    top_items = merged.select(
        F.inline(
            F.call_function(
                "approx_top_k_estimate", "sketch", F.lit(2 * inverse_threshold)
            )
        ),
        "total_lines",
    )
    # The error is under a quarter of the threshold, so filtering at three quarters of it satisfies both bounds.
    frequent_items = top_items.filter(
        F.col("count") >= F.col("total_lines") * (0.75 / inverse_threshold)
    )
    return frequent_items.toDF("product_id", "line_estimate", "total_lines")
