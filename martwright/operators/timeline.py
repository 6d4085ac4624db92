"""Per-key window operations that stay parallel under data skew.

A window partitioned by key sends all of a key's rows to one task. A timeline splits each key with more rows than
``spark.martwright.groupRows`` into consecutive parts of at most that size. Windows run within each part, and
one summary row per part propagates values across part boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType, StringType

from martwright.operators.keys import number_rows
from martwright.session import GROUP_ROWS
from martwright.sources.workspace import materialize

PART = "_part"

_FEW_KEYS = 32


def find_skewed_keys(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame | None, int]:
    """Return the keys exceeding ``max_rows`` with their ``size``, and the largest size; ``(None, 0)`` if none do."""
    skewed_df = (
        df.groupBy(key).agg(F.count("*").alias("size")).filter(F.col("size") > max_rows)
    )
    # The top few almost always cover every skewed key, which avoids a second aggregation to materialize them.
    top_rows = skewed_df.orderBy(F.desc("size")).take(_FEW_KEYS + 1)
    if not top_rows:
        return None, 0
    keys, sizes = map(list, zip(*top_rows))
    if len(top_rows) > _FEW_KEYS or not isinstance(
        skewed_df.schema[key].dataType, (IntegralType, StringType)
    ):
        return materialize(skewed_df), sizes[0]
    key_sizes = F.arrays_zip(F.lit(keys), F.lit(sizes)).cast(
        ArrayType(skewed_df.schema.toNullable())
    )
    return (
        df.sparkSession.range(1, numPartitions=1).select(F.inline(key_sizes)),
        sizes[0],
    )


@dataclass(frozen=True)
class Timeline:
    """Rows with a non-null ``key``, an ``order`` unique within each key, and a part index from 0 to ``last_part``."""

    rows: DataFrame
    key: str
    order: tuple[str, ...]
    last_part: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        rows_per_part: int | None = None,
    ) -> Timeline:
        """Split skewed keys into parts. ``df`` is evaluated more than once, so it should be cheap to compute."""
        max_rows = rows_per_part or GROUP_ROWS.value(df.sparkSession)
        skewed_keys_df, max_key_size = find_skewed_keys(df, key, max_rows)
        unsplit_df = df.withColumn(PART, F.lit(0).cast("bigint"))
        if skewed_keys_df is None:
            return cls(unsplit_df, key, tuple(order_by), last_part=0)
        numbered_df = number_rows(
            df.join(skewed_keys_df, key, "left_semi"), [key, *order_by], "_number"
        )
        offsets_df = materialize(
            numbered_df.groupBy(key).agg(F.min("_number").alias("_first"))
        )
        split_df = numbered_df.join(offsets_df, key).withColumn(
            PART, F.expr(f"(_number - _first) div {max_rows}")
        )
        df = unsplit_df.join(skewed_keys_df, key, "left_anti").unionByName(
            split_df.drop("_number", "_first")
        )
        return cls(df, key, tuple(order_by), last_part=(max_key_size - 1) // max_rows)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a function that filters rows or adds columns."""
        return replace(self, rows=func(self.rows))

    def with_previous(self, **exprs: Column) -> Timeline:
        """Add a column per named expression with its last non-null value among the key's preceding rows."""
        return self._with_nearest(exprs, F.asc, F.max_by)

    def with_next(self, **exprs: Column) -> Timeline:
        """Add a column per named expression with its first non-null value among the key's following rows."""
        return self._with_nearest(exprs, F.desc, F.min_by)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(PART)

    def _with_nearest(
        self,
        exprs: dict[str, Column],
        sort_direction: Callable[[str], Column],
        last_by: Callable[[Column, Column], Column],
    ) -> Timeline:
        def get_previous_non_null(
            expr: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(sort_direction, order_by)
            )
            return F.last(expr, ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        part_key = [self.key, PART]
        within_part = {
            name: get_previous_non_null(expr, part_key, self.order)
            for name, expr in exprs.items()
        }
        if self.last_part == 0:
            return replace(self, rows=self.rows.withColumns(within_part))

        sort_key = F.struct(*self.order)
        summary_df = self.rows.groupBy(*part_key).agg(
            *(
                last_by(expr, F.when(expr.isNotNull(), sort_key)).alias(name)
                for name, expr in exprs.items()
            )
        )
        carryover = F.struct(
            *(
                get_previous_non_null(name, [self.key], [PART]).alias(name)
                for name in exprs
            )
        )
        joined_df = self.rows.join(
            summary_df.select(*part_key, carryover.alias("_carried")), part_key
        )
        nearest = {
            name: F.coalesce(within_part[name], F.col("_carried")[name])
            for name in exprs
        }
        return replace(self, rows=joined_df.withColumns(nearest).drop("_carried"))
