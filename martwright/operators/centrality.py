"""Centrality on the item co-occurrence graph, with edges weighted by the number of shared baskets.

Only small baskets are expanded into edges. Large baskets are counted exactly without enumerating their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.baskets import Baskets
from martwright.operators.frames import repartition_for_fanout
from martwright.sources.workspace import materialize

_FINGERPRINT_COLUMNS = ["print_1", "print_2", "print_3"]


def _build_edges(baskets: Baskets) -> DataFrame:
    """Build (item, other, weight) edges in both directions from the small baskets."""
    pairs = baskets.small_pairs().groupBy("a", "b").agg(F.count("*").alias("weight"))
    return materialize(
        pairs.select(
            F.stack(F.lit(2), "a", "b", "b", "a").alias("item", "other"), "weight"
        )
    )


def _propagate_scores(
    edges: DataFrame, large_baskets: DataFrame | None, shares: DataFrame
) -> DataFrame:
    """Return incoming contributions as (item, weight, amount), given each item's ``share`` per unit of weight.

    A large basket acts as a hub node: each item receives the sum of the basket's shares minus its own.
    """
    edge_contribs = edges.join(shares, "item").select(
        F.col("other").alias("item"),
        "weight",
        (F.col("weight") * F.col("share")).alias("amount"),
    )
    if large_baskets is None:
        return edge_contribs
    member_shares = large_baskets.join(shares, "item")
    basket_totals = materialize(
        member_shares.groupBy("basket").agg(F.sum("share").alias("total"))
    )
    basket_contribs = member_shares.join(basket_totals, "basket").select(
        "item",
        (F.col("size") - 1).alias("weight"),
        (F.col("total") - F.col("share")).alias("amount"),
    )
    return edge_contribs.unionByName(basket_contribs)


def _page_rank(
    items: DataFrame,
    edges: DataFrame,
    large_baskets: DataFrame | None,
    iterations: int,
    damping: float,
) -> DataFrame:
    strength = F.sum("weight").alias("strength")
    weights = edges.select("item", "weight")
    if large_baskets is not None:
        weights = weights.unionByName(
            large_baskets.select("item", (F.col("size") - 1).alias("weight"))
        )
    connected_items = materialize(weights.groupBy("item").agg(strength))

    item_count = max(items.count(), 1)
    isolated_count = item_count - connected_items.count()
    # Every item gets the base score plus its incoming contributions, so isolated items get only the base score.
    base = 1 / item_count
    scores = connected_items.withColumn("score", F.lit(base))
    for _ in range(iterations):
        base = (1 - damping + damping * isolated_count * base) / item_count
        contribs = _propagate_scores(
            edges,
            large_baskets,
            scores.select("item", (F.col("score") / F.col("strength")).alias("share")),
        )
        scores = materialize(
            contribs.groupBy("item").agg(
                strength, (base + damping * F.sum("amount")).alias("score")
            )
        )
    return items.join(scores, "item", "left").select(
        "item", F.coalesce("score", F.lit(base)).alias("score")
    )


def _bitmap_word_index(item_col: str) -> Column:
    """Return the index of the 64-bit word that holds an integer item's bit in an item-set bitmap."""
    return F.shiftright(F.col(item_col).cast("bigint"), 6).alias("word")


def _bit_mask(item_col: str) -> Column:
    return F.expr(f"shiftleft(1L, int({item_col} & 63))")


def _membership_profiles(large_baskets: DataFrame) -> DataFrame:
    """Return each item's ``anchor`` (its largest basket) and ``profile`` (the lowest item with the same basket set).

    Sets of large baskets are compared by a 192-bit fingerprint to avoid collecting them.
    """
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(salt), "basket")).alias(salt)
        for salt in _FINGERPRINT_COLUMNS
    ]
    items = materialize(
        large_baskets.groupBy("item").agg(
            *fingerprint,
            F.max_by("basket", F.struct("size", "basket")).alias("anchor"),
            F.max("size").alias("size"),
        )
    )
    profile_ids = materialize(
        items.groupBy(*_FINGERPRINT_COLUMNS).agg(F.min("item").alias("profile"))
    )
    return materialize(
        items.join(profile_ids, _FINGERPRINT_COLUMNS).drop(*_FINGERPRINT_COLUMNS)
    )


def _non_anchor_bitmaps(
    profiles: DataFrame, large_baskets: DataFrame, tile_size: int
) -> DataFrame:
    """Build a bitmap per profile of the items in its large baskets but not in its anchor, using a tiled join."""
    bitmaps = materialize(
        large_baskets.groupBy("basket", "size", _bitmap_word_index("item")).agg(
            F.bit_or(_bit_mask("item")).alias("bits")
        )
    )
    tile_count = F.ceil(F.col("size") / tile_size)
    non_anchor_baskets = (
        profiles.filter("item = profile")
        .drop("size")
        .join(large_baskets, "item")
        .filter("basket <> anchor")
        .select(
            "profile",
            "anchor",
            "basket",
            F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("tile"),
        )
    )
    return (
        repartition_for_fanout(non_anchor_baskets, "profile")
        .join(
            bitmaps.withColumn("tile", F.pmod(F.xxhash64("word"), tile_count)),
            ["basket", "tile"],
        )
        .groupBy("profile", "anchor", "word")
        .agg(F.bit_or("bits").alias("reached"))
        .join(bitmaps.withColumnRenamed("basket", "anchor"), ["anchor", "word"], "left")
        .select("profile", "word", F.expr("reached & ~coalesce(bits, 0)").alias("bits"))
    )


def _neighbour_counts(edges: DataFrame, baskets: Baskets) -> DataFrame:
    """Count the distinct items that share a basket with each item.

    Neighbours in an item's anchor basket are counted from its size alone. Additional neighbours in other large
    baskets are computed once per membership profile. The remaining neighbours come from the edges.
    """
    large_baskets = baskets.large
    if large_baskets is None:
        return edges.groupBy("item").agg(F.count("*").alias("neighbours"))

    profiles = _membership_profiles(large_baskets)
    bitmaps = materialize(_non_anchor_bitmaps(profiles, large_baskets, baskets.limit))
    non_anchor_counts = materialize(
        bitmaps.groupBy("profile").agg(F.sum(F.bit_count("bits")).alias("beyond"))
    )
    large_basket_counts = profiles.join(non_anchor_counts, "profile", "left").select(
        "item", (F.col("size") - 1 + F.coalesce("beyond", F.lit(0))).alias("neighbours")
    )
    edge_only_counts = (
        edges.join(profiles, "item", "left")
        .join(
            large_baskets.select("basket", "item").toDF("anchor", "other"),
            ["anchor", "other"],
            "left_anti",
        )
        .withColumn("word", _bitmap_word_index("other"))
        .join(bitmaps, ["profile", "word"], "left")
        .filter(F.coalesce("bits", F.lit(0)).bitwiseAND(_bit_mask("other")) == 0)
        .select("item", F.lit(1).alias("neighbours"))
    )
    return (
        large_basket_counts.unionByName(edge_only_counts)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def compute_centrality(
    baskets: Baskets, items: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the degree (``neighbours``) and PageRank ``score`` of each integer ``item`` in ``items``.

    ``items`` must include every item that appears in a basket. Isolated items distribute their score evenly
    across all items.
    """
    edges = _build_edges(baskets)
    scores = _page_rank(items, edges, baskets.large, iterations, damping)
    metrics = scores.join(_neighbour_counts(edges, baskets), "item", "left")
    return metrics.select(
        "item", F.coalesce("neighbours", F.lit(0)).alias("neighbours"), "score"
    )
