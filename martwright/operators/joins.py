"""Many-to-many joins, in which duplicate keys cause row fan-out."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import (
    shuffle_partitions,
    repartition_for_fanout,
    union_all,
)
from martwright.session import GROUP_ROWS
from martwright.sources.workspace import materialize

_TILES_PER_TASK = 8


def join_all(dfs: Iterable[DataFrame], *keys: str) -> DataFrame:
    """Inner join all DataFrames on ``keys``. Keys that are null or missing from any input produce no rows."""
    return reduce(lambda acc, df: acc.join(df, list(keys)), dfs)


def _find_skewed_join_keys(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Return the keys whose join output is too large for one task, with each input's salt count in ``_parts``."""
    tagged = union_all(
        df.select(key, F.lit(side).alias("side")) for side, df in enumerate(dfs)
    ).dropna()
    sides = range(len(dfs))
    counts = tagged.groupBy(key).agg(
        *(F.count_if(F.col("side") == side).alias(f"_rows_{side}") for side in sides)
    )
    sizes = [F.col(f"_rows_{side}") for side in sides]
    required_tasks = math.prod(
        size.cast("double") for size in sizes
    ) / GROUP_ROWS.value(tagged.sparkSession)
    tile_count = F.least(
        required_tasks, F.lit(_TILES_PER_TASK * shuffle_partitions(tagged))
    )
    salt_counts: list[Column] = []
    for size in sizes:
        salt_counts.append(F.least(size, F.ceil(tile_count / math.prod(salt_counts))))
    return counts.filter(required_tasks > 1).select(
        key, F.array(*salt_counts).alias("_parts")
    )


def join_in_tiles(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Join like :func:`join_all`, salting skewed keys to distribute their output across tasks.

    A few hundred rows on each of three sides produce millions of output rows, but AQE only considers input size,
    so rows are counted per key first. Each side of a skewed key is split into salt buckets, and each combination
    of buckets (a tile) is joined independently. The inputs are scanned more than once.
    """
    skewed_keys = _find_skewed_join_keys(dfs, key)
    if skewed_keys.isEmpty():
        return join_all(dfs, key)

    skewed_keys = materialize(skewed_keys)
    salt_cols = [f"_part_{side}" for side in range(len(dfs))]

    def add_salts(input_side: int, df: DataFrame) -> DataFrame:
        # Duplicate rows differ only by position. Materialize the row IDs so they stay stable across task retries.
        salted = materialize(
            df.join(skewed_keys, key).withColumn(
                "_position", F.monotonically_increasing_id()
            )
        )
        for side, name in enumerate(salt_cols):
            salt_count = F.col("_parts")[side]
            salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
            salted = salted.withColumn(
                name,
                (
                    F.pmod(F.xxhash64("_position"), salt_count)
                    if side == input_side
                    else salts
                ),
            )
        return repartition_for_fanout(
            salted.drop("_parts", "_position"), key, *salt_cols
        )

    non_skewed = join_all((df.join(skewed_keys, key, "left_anti") for df in dfs), key)
    return non_skewed.unionByName(
        join_all(map(add_salts, range(len(dfs)), dfs), key, *salt_cols).drop(*salt_cols)
    )
