"""Market basket analysis of co-purchased products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.baskets import Baskets
from martwright.operators.centrality import compute_centrality
from martwright.sources.workspace import materialize


def _build_baskets(lines: DataFrame) -> Baskets:
    return Baskets.of(lines.filter(F.col("quantity") > 0), "order_id", "product_id")


def find_copurchased_pairs(lines: DataFrame, min_shared_orders: int = 3) -> DataFrame:
    """Return the product pairs that co-occur in at least ``min_shared_orders`` orders, with their lift.

    Lift is the ratio of observed co-occurrences to the number expected if the products were independent.
    """
    baskets = _build_baskets(lines)
    orders_per_product = materialize(baskets.members.groupBy("item").count())
    total_orders = baskets.members.agg(F.count_distinct("basket")).scalar()
    lift = (
        F.col("shared").cast("double")
        * total_orders
        / (F.col("orders_a").cast("double") * F.col("orders_b"))
    )
    return (
        baskets.frequent_pairs(min_shared_orders)
        .join(orders_per_product.toDF("a", "orders_a"), "a", "left")
        .join(orders_per_product.toDF("b", "orders_b"), "b", "left")
        .select(
            F.col("a").alias("product_a"),
            F.col("b").alias("product_b"),
            F.col("shared").alias("shared_orders"),
            "orders_a",
            "orders_b",
            lift.alias("lift"),
        )
    )


def copurchase_rank(
    products: DataFrame, lines: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute each product's degree (neighbour count) and PageRank in the co-purchase graph."""
    baskets = _build_baskets(lines.join(products, "product_id", "left_semi"))
    centrality = compute_centrality(
        baskets, products.select(F.col("product_id").alias("item")), iterations, damping
    )
    return centrality.withColumnRenamed("item", "product_id")
