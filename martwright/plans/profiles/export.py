"""Merge three CSV feeds into labelled profiles and export them as CSV."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.draws import DEFAULT_SEED, RandomDraw
from martwright.operators.joins import join_in_tiles
from martwright.plans.profiles.feeds import (
    ATTRIBUTES,
    INCOME_CATEGORIES,
    JOIN_KEY,
    SEGMENTS,
    feed_schema,
)
from martwright.session import run_in_parallel
from martwright.sources.csv_files import read_csv, write_csv


def merge_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Inner join the feeds by id. Duplicate ids fan out; ids that are null or missing from a feed are dropped."""
    return join_in_tiles(list(feeds), JOIN_KEY)


def with_labels(profiles: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add placeholder income and segment labels, sampled per subscriber independently of their attributes."""
    labels = {"income_category": INCOME_CATEGORIES, "socio_economic_segment": SEGMENTS}
    return profiles.withColumns(
        {
            name: RandomDraw(seed, (JOIN_KEY,), name).choice(values)
            for name, values in labels.items()
        }
    )


def land_feeds(feeds: Mapping[str, DataFrame], feed_dir: str) -> None:
    """Write each feed as CSV to ``<feed_dir>/<feed>``, overwriting existing files."""
    spark = next(iter(feeds.values())).sparkSession
    run_in_parallel(
        spark,
        *(partial(write_csv, df, f"{feed_dir}/{name}") for name, df in feeds.items()),
    )


def export_profiles(
    spark: SparkSession,
    feed_dir: str,
    export_dir: str,
    seed: int = DEFAULT_SEED,
    multi_line: bool = True,
) -> DataFrame:
    """Merge and label the landed feeds, overwrite the export, and return the profiles read back from it."""
    feeds = (
        read_csv(spark, f"{feed_dir}/{name}", feed_schema(name), multi_line)
        for name in ATTRIBUTES
    )
    profiles = with_labels(merge_feeds(feeds), seed)
    write_csv(profiles, export_dir)
    return read_csv(spark, export_dir, profiles.schema)
