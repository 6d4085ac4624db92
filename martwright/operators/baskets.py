"""Exact item co-occurrence counts that avoid enumerating all pairs in very large baskets.

A basket of n items produces O(n^2) pairs. For baskets of up to ``spark.martwright.basketItems`` items, the
work per row is bounded. Larger baskets use a separate code path but are still counted exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import repartition_for_fanout, union_all
from martwright.operators.ranking import top_per_group
from martwright.operators.timeline import PART, Timeline, find_skewed_keys
from martwright.session import BASKET_ITEMS
from martwright.sources.workspace import materialize


def _item_lists(members: DataFrame, *group_cols: str) -> DataFrame:
    return members.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _pairs_in_lists(item_lists: DataFrame) -> DataFrame:
    """Generate all pairs ``a < b`` from sorted item lists of bounded length."""
    exploded = item_lists.select("items", F.posexplode("items").alias("index", "a"))
    return exploded.select(
        "a", F.explode(F.slice("items", F.col("index") + 2, F.size("items"))).alias("b")
    )


def _pairs_in_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Generate all pairs ``a < b`` from baskets of any size, tiled so that no task holds an entire large basket."""
    chunks = _item_lists(
        Timeline.of(members, "basket", ["item"], tile_size).rows, "basket", PART
    )
    later = chunks.filter(F.col(PART) > 0).select(
        "basket",
        F.explode(F.sequence(F.lit(0), F.col(PART) - 1)).alias(PART),
        F.col("items").alias("later_items"),
    )
    tiles = repartition_for_fanout(
        chunks.join(later, ["basket", PART]), F.col("items")[0], F.col("later_items")[0]
    )
    cross_chunk = tiles.select(F.explode("items").alias("a"), "later_items")
    return _pairs_in_lists(chunks).unionByName(
        cross_chunk.select("a", F.explode("later_items").alias("b"))
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("shared"))


def _add_deferred_basket_counts(
    pairs: DataFrame, deferred: DataFrame, prefix: DataFrame, min_support: int
) -> DataFrame:
    """Add each item's deferred baskets to the pair counts and return the pairs that meet ``min_support``.

    A basket deferred by both items is shared. One deferred by only one item is looked up in the other item's
    ``prefix``, its non-deferred large baskets.
    """
    basket_lists = materialize(
        deferred.groupBy("item").agg(F.collect_list("basket").alias("baskets"))
    )
    of_a = F.coalesce("of_a", F.array())
    of_b = F.coalesce("of_b", F.array())
    candidates = materialize(
        pairs.join(basket_lists.toDF("a", "of_a"), "a", "left")
        .join(basket_lists.toDF("b", "of_b"), "b", "left")
        .filter(F.col("shared") + F.size(F.array_union(of_a, of_b)) >= min_support)
    )
    counts = [
        candidates.select(
            "a",
            "b",
            (F.col("shared") + F.size(F.array_intersect(of_a, of_b))).alias("shared"),
        )
    ]
    for baskets, other_col in (
        (F.array_except(of_a, of_b), "b"),
        (F.array_except(of_b, of_a), "a"),
    ):
        probes = candidates.withColumn("basket", F.explode(baskets))
        matches = probes.join(
            prefix.withColumnRenamed("item", other_col),
            ["basket", other_col],
            "left_semi",
        )
        counts.append(matches.select("a", "b", F.lit(1).alias("shared")))
    totals = union_all(counts).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    return totals.filter(F.col("shared") >= min_support)


@dataclass(frozen=True)
class Baskets:
    """Distinct (basket, item) rows, split by basket size. ``large`` has an extra ``size`` column and may be None."""

    members: DataFrame
    small: DataFrame
    large: DataFrame | None
    limit: int

    @classmethod
    def of(cls, df: DataFrame, basket_col: str, item_col: str) -> Baskets:
        """Build baskets from ``df``, dropping null baskets and items and deduplicating items within each basket."""
        limit = BASKET_ITEMS.value(df.sparkSession)
        members = materialize(
            df.select(basket_col, item_col).toDF("basket", "item").dropna().distinct()
        )
        large_sizes, _ = find_skewed_keys(members, "basket", limit)
        if large_sizes is None:
            return cls(members, members, None, limit)
        large = materialize(members.join(large_sizes, "basket"))
        return cls(
            members, members.join(large_sizes, "basket", "left_anti"), large, limit
        )

    def small_pairs(self) -> DataFrame:
        """Return one row for each item pair ``a < b`` in each small basket."""
        return _pairs_in_lists(_item_lists(self.small, "basket"))

    def frequent_pairs(self, min_support: int) -> DataFrame:
        """Return the pairs ``a < b`` that co-occur in at least ``min_support`` baskets, with the count as ``shared``.

        Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). The ``min_support - 1`` largest of each
        item's large baskets are deferred. A frequent pair is still generated from its smallest shared basket,
        so the deferred baskets only need to be probed for the resulting candidate pairs.
        """
        if self.large is None:
            return _count_pairs(self.small_pairs()).filter(
                F.col("shared") >= min_support
            )
        deferred = materialize(
            top_per_group(
                self.large, ["item"], [F.desc("size"), "basket"], min_support - 1
            )
        )
        prefix = materialize(
            self.large.join(deferred, ["basket", "item"], "left_anti").drop("size")
        )
        pair_counts = _count_pairs(
            self.small_pairs().unionByName(_pairs_in_tiles(prefix, self.limit))
        )
        return _add_deferred_basket_counts(pair_counts, deferred, prefix, min_support)
