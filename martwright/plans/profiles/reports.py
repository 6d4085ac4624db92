"""Reports on feeds keyed by name. They avoid building the merged profiles, which fan out on duplicate ids."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import repartition_by_row_count, union_all
from martwright.operators.joins import join_all
from martwright.plans.profiles.feeds import JOIN_KEY


def find_join_key_mismatches(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ids that the join drops or duplicates, with row counts per feed. Null ids form one group."""
    ids = union_all(
        df.select(JOIN_KEY, F.lit(name).alias("feed")) for name, df in feeds.items()
    )
    counts_by_id = ids.groupBy(JOIN_KEY).agg(
        *(F.count_if(F.col("feed") == name).alias(f"{name}_rows") for name in feeds)
    )
    count_cols = [F.col(f"{name}_rows") for name in feeds]
    problem = (
        F.when(F.col(JOIN_KEY).isNull(), "null_id")
        .when(F.least(*count_cols) == 0, "dropped")
        .when(F.greatest(*count_cols) > 1, "multiplied")
    )
    profile_rows = F.when(problem == "multiplied", math.prod(count_cols)).otherwise(0)
    return counts_by_id.filter(problem.isNotNull()).withColumns(
        {"problem": problem, "profile_rows": profile_rows}
    )


def value_distribution(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count and share of each attribute value per feed, including nulls and spelling variants."""

    def compute_shares(name: str, df: DataFrame) -> DataFrame:
        values = df.drop(JOIN_KEY).unpivot([], None, "attribute", "attribute_value")
        counts = values.groupBy("attribute", "attribute_value").agg(
            F.count("*").alias("row_count")
        )
        row_share = F.col("row_count") / df.agg(F.count("*")).scalar()
        return counts.select(
            F.lit(name).alias("feed"), "*", row_share.alias("row_share")
        )

    return union_all(compute_shares(name, df) for name, df in feeds.items())


def _cube_by_subscriber(
    feed: DataFrame, grouping_bits: Mapping[str, int], name: str, *measures: Column
) -> DataFrame:
    """Return one row per subscriber and cube group, with a bitmask of rolled-up attributes in column ``name``."""
    grouping_sets = [
        [JOIN_KEY, *subset]
        for size in range(len(grouping_bits) + 1)
        for subset in combinations(grouping_bits, size)
    ]
    grouping_id = sum(
        F.grouping(column).cast("int") * bit for column, bit in grouping_bits.items()
    )
    return (
        feed.dropna(subset=JOIN_KEY)
        .groupingSets(grouping_sets, JOIN_KEY, *grouping_bits)
        .agg(grouping_id.alias(name), *measures)
    )


def audience_cube(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Count distinct subscribers by region, age band, data usage and travel frequency, with all subtotals.

    Each feed is cubed per subscriber before the join. The join then yields exactly one row per subscriber
    and group, so plain counts can replace distinct counts. Broadcast joins are avoided because Spark would
    estimate a feed's size from its files, which are many times smaller than its cubed rows in memory.
    """
    calls_abroad = F.bool_or(F.col("international_calling") == "Yes").alias(
        "calls_abroad"
    )
    cubed_feeds = [
        _cube_by_subscriber(
            feeds["demographics"], {"home_emirate": 8, "age_band": 4}, "by_demographics"
        ),
        _cube_by_subscriber(
            feeds["usage"], {"data_consumption": 2}, "by_usage", calls_abroad
        ),
        _cube_by_subscriber(
            feeds["lifestyle"], {"travel_frequency": 1}, "by_lifestyle"
        ),
    ]
    row_count = union_all(feed.select(JOIN_KEY) for feed in feeds.values()).count()
    joined = join_all(
        (
            repartition_by_row_count(df, row_count, JOIN_KEY).hint("merge")
            for df in cubed_feeds
        ),
        JOIN_KEY,
    )
    grouping_id = F.col("by_demographics") + F.col("by_usage") + F.col("by_lifestyle")
    return joined.groupBy(
        grouping_id.alias("rolled_up"),
        "home_emirate",
        "age_band",
        "data_consumption",
        "travel_frequency",
    ).agg(
        F.count("*").alias("subscribers"),
        F.count_if("calls_abroad").alias("international_callers"),
    )
