"""Recommend the products that each customer is most likely to buy for the first time.

Scores come from a mixture model. A customer picks a (category, subcategory) pair, identified by ``shelf``, in
proportion to their purchases from it, then a product within it in proportion to its buyer count. A global
popularity prior, weighted as a few purchases, smooths the scores of customers with little history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.money import zero_if_null
from martwright.operators.keys import number_rows
from martwright.operators.ranking import top_per_group
from martwright.session import run_in_parallel
from martwright.sources.workspace import materialize

_GLOBAL_WEIGHT = 3.0
# Products are ranked both per subcategory and globally. This sentinel never collides with a ``shelf`` value.
_GLOBAL_RANKING_ID = -1
_POSITIONS_PER_ROW = 1000


def purchases_before(
    products: DataFrame, orders: DataFrame, lines: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return the distinct known products that each customer bought before ``cutoff``, with their ``shelf``."""
    prior_orders = orders.filter(
        F.col("customer_id").isNotNull()
        & (F.col("order_date") < timestamp_ntz_literal(cutoff))
    )
    subcategory_key = F.shiftrightunsigned(F.xxhash64("category", "subcategory"), 1)
    subcategories = products.select("product_id", subcategory_key.alias("shelf"))
    purchases = (
        lines.filter(F.col("quantity") > 0)
        .join(prior_orders, "order_id")
        .join(subcategories, "product_id")
    )
    return purchases.select("customer_id", "product_id", "shelf").distinct()


def _explode_rankings(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "ranking", F.explode(F.array("shelf", F.lit(_GLOBAL_RANKING_ID)))
    )


def _rank_products(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all buyer-count rankings numbered in one sequence, and each one's position range and buyer stats."""
    popularity = purchases.groupBy("product_id", "shelf").agg(
        F.count("*").alias("buyers")
    )
    ranked = number_rows(
        _explode_rankings(popularity),
        ["ranking", F.desc("buyers"), "product_id"],
        "position",
    )
    ranking_stats = ranked.groupBy("ranking").agg(
        F.min("position").alias("first"),
        F.max("position").alias("last"),
        F.sum("buyers").alias("all_buyers"),
        F.max("buyers").alias("most_buyers"),
    )
    return ranked, materialize(ranking_stats)


def _get_candidate_ranges(
    purchase_counts: DataFrame, ranked: DataFrame, ranking_stats: DataFrame, top_k: int
) -> DataFrame:
    """Return the candidate position range, per-buyer ``weight`` and score threshold per customer and ranking.

    A range that is not truncated by the end of its ranking contains at least ``top_k`` unpurchased products, each
    scoring no lower than its last position. The highest such score is the customer's pruning threshold, ``bar``.
    """
    global_weight = (
        _GLOBAL_WEIGHT
        / ranking_stats.filter(F.col("ranking") == _GLOBAL_RANKING_ID)
        .select("all_buyers")
        .scalar()
    )
    subcategory_weight = F.when(F.col("ranking") == _GLOBAL_RANKING_ID, 0).otherwise(
        F.col("owned") / F.col("all_buyers")
    )
    ranges = materialize(
        purchase_counts.join(ranking_stats, "ranking")
        .withColumns(
            {
                "weight": subcategory_weight + global_weight,
                "position": F.col("first") + F.col("owned") + (top_k - 1),
            }
        )
        .join(
            ranked.select("ranking", "position", "buyers"),
            ["ranking", "position"],
            "left",
        )
        .select(
            "customer_id",
            "first",
            F.least("last", "position").alias("last"),
            "weight",
            "buyers",
            "most_buyers",
        )
    )
    thresholds = ranges.groupBy("customer_id").agg(
        F.max(zero_if_null("buyers") * F.col("weight")).alias("bar")
    )
    return (
        ranges.join(materialize(thresholds), "customer_id")
        .filter("most_buyers * weight >= bar")
        .drop("buyers")
    )


def _explode_positions(ranges: DataFrame) -> DataFrame:
    """Return one row per ``position`` from ``first`` to ``last``, spreading long ranges across tasks in chunks."""
    chunk_starts = F.sequence("first", "last", F.lit(_POSITIONS_PER_ROW).cast("bigint"))
    chunks = ranges.withColumn("first", F.explode(chunk_starts)).hint("rebalance")
    chunk_end = F.least("last", F.col("first") + (_POSITIONS_PER_ROW - 1))
    return chunks.withColumn("position", F.explode(F.sequence("first", chunk_end)))


def recommend(purchases: DataFrame, top_k: int = 10) -> DataFrame:
    """Return each customer's ``top_k`` highest-scoring products among those bought only by other customers.

    Within a subcategory, and across those a customer has never bought from, the score increases with buyer count.
    The best unpurchased products therefore fall within the first ``top_k`` + ``owned`` positions of the customer's
    subcategory rankings or the global ranking. Scoring only those gives the exact top-k of the whole catalogue.
    """
    purchases = materialize(purchases)
    purchase_counts = (
        _explode_rankings(purchases)
        .groupBy("customer_id", "ranking")
        .agg(F.count("*").alias("owned"))
    )
    (ranked, ranking_stats), materialized_counts = run_in_parallel(
        purchases.sparkSession,
        lambda: _rank_products(purchases),
        lambda: materialize(purchase_counts),
    )
    score = F.col("buyers") * F.col("weight")
    candidates = (
        _explode_positions(
            _get_candidate_ranges(materialized_counts, ranked, ranking_stats, top_k)
        )
        .join(ranked, "position")
        .filter(score >= F.col("bar"))
        .select("customer_id", "product_id", score.alias("score"))
        .join(purchases, ["customer_id", "product_id"], "left_anti")
    )
    # A product appears at most twice per customer, and its subcategory ranking gives the full score. Limiting to
    # 2 * top_k first leaves few rows to deduplicate.
    order_by = [F.desc("score"), "product_id"]
    top_candidates = top_per_group(candidates, ["customer_id"], order_by, 2 * top_k)
    deduplicated = top_candidates.groupBy("customer_id", "product_id").agg(
        F.max("score").alias("score")
    )
    return top_per_group(deduplicated, ["customer_id"], order_by, top_k).select(
        "customer_id", "place", "product_id"
    )
