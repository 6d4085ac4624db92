"""Deterministic sampling without replacement."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.draws import RandomDraw
from martwright.operators.keys import number_rows

# Samples up to this size use a top-k, whose final step runs in a single task. Larger samples use a full sort.
_TOP_K_ROWS = 10_000

_ORDINAL = "_ordinal"


def sample_rows(
    df: DataFrame, size: int, draw: RandomDraw, name: str = "draw"
) -> DataFrame:
    """Sample exactly ``size`` rows (all if there are fewer), numbered from 1. ``draw.identity`` must be unique."""
    if size < 0:
        raise ValueError("a sample cannot have a negative size")
    order_by = [draw.bits(), *draw.identity]
    candidates_df = df.orderBy(*order_by).limit(size) if size <= _TOP_K_ROWS else df
    return number_rows(candidates_df, order_by, name).filter(F.col(name) <= size)


@dataclass(frozen=True)
class SamplingPool:
    """Rows to sample from, numbered consecutively so that sampling is an equi-join on a random ordinal."""

    members: DataFrame
    size: int

    @classmethod
    def of(cls, members_df: DataFrame, key: str) -> SamplingPool:
        numbered_df = number_rows(members_df, [key], _ORDINAL, after=-1)
        return cls(numbered_df, numbered_df.count())

    def draw_one(self, df: DataFrame, draw: RandomDraw) -> DataFrame:
        """Join each row to one uniformly sampled member. Return no rows if the pool is empty."""
        return self._fetch(df.withColumn(_ORDINAL, draw.below(max(self.size, 1))))

    def draw_distinct(
        self, df: DataFrame, count: Column, draw: RandomDraw, name: str
    ) -> DataFrame:
        """Join each row to ``count`` distinct members (at most the pool size), numbered from 1 in ``name``.

        Uses stratified sampling: the ordinals are rotated by a random offset and split into ``count`` strata,
        and one member is sampled from each. Every member is equally likely at every position, but not every
        combination of members is. This avoids a cross join with the pool.
        """
        counted_df = df.withColumn(
            "_count", F.least(count, F.lit(self.size)).cast("int")
        ).filter("_count > 0")
        exploded_df = counted_df.withColumn(
            name, F.explode(F.sequence(F.lit(1), "_count"))
        )
        stratum_start = F.expr(f"({name} - 1) * {self.size}L div _count")
        stratum_end = F.expr(f"{name} * {self.size}L div _count")
        stratum_offset = RandomDraw(
            draw.seed, (*draw.identity, name), draw.label
        ).below(stratum_end - stratum_start)
        modulus = max(self.size, 1)
        ordinal = (
            draw.fork("turn").below(modulus) + stratum_start + stratum_offset
        ) % modulus
        return self._fetch(exploded_df.withColumn(_ORDINAL, ordinal).drop("_count"))

    def _fetch(self, df: DataFrame) -> DataFrame:
        # Every ordinal matches a member. The left join only prevents Spark from broadcasting the input
        # side, whose row count it underestimates after an explode.
        joined_df = df.join(self.members, _ORDINAL, "left").drop(_ORDINAL)
        return joined_df if self.size else joined_df.limit(0)
