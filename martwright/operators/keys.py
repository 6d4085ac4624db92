"""Dense, repeatable row numbers without a single-partition window."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.frames import (
    shuffle_partitions,
    repartition_by_row_count,
    get_partition_count,
)
from martwright.session import GROUP_ROWS
from martwright.sources.workspace import cached, materialize

# ``monotonically_increasing_id`` is documented to keep the partition above this many bits of row number.
_POSITION_BITS = 33
_RANGES_PER_TASK = 16


def get_max_key(rows: DataFrame, key: str) -> int:
    """The highest key so far; 0 for an empty table."""
    return rows.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add the numbers ``after + 1``, ``after + 2``, ... in an order that has no ties.

    Rows are sorted into ranges of about equal size and numbered within each. Adding the sizes of the earlier
    ranges, one count per range, gives the final number. The sorted rows are written first, because range
    bounds come from a sample and would differ in a second evaluation.
    """
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = materialize(in_order.withColumn(name, F.monotonically_increasing_id()))
    number = F.col(name).bitwiseAND(2**_POSITION_BITS - 1) + (after + 1)
    if len(ranged.inputFiles()) <= 1:
        return ranged.withColumn(name, number)

    range_index = F.shiftright(name, _POSITION_BITS).cast("int")
    sizes = dict(ranged.groupBy(range_index).count().collect())
    rows_before = np.cumsum(
        [0, *(sizes.get(index, 0) for index in range(max(sizes)))], dtype=np.int64
    )
    return ranged.withColumn(name, number + F.get(F.lit(rows_before), range_index))


def make_id_numberer(
    ids: DataFrame, name: str, after: int = 0
) -> Callable[[DataFrame], DataFrame]:
    """A function that does what :func:`number_rows` does, for rows that have exactly these unique whole numbers.

    It writes nothing. The span of the ids is cut into equal ranges, whose sizes come from the id column alone. Only
    if the ids crowd into one range are the rows sorted and written after all.
    """
    (key,) = ids.columns
    with cached(ids):
        lowest, highest, count = (
            value or 0
            for value in ids.agg(F.min(key), F.max(key), F.count("*")).first()
        )
        tasks = max(
            shuffle_partitions(ids), get_partition_count(ids.sparkSession, count)
        )
        shift = ((highest - lowest) // (tasks * _RANGES_PER_TASK)).bit_length()
        range_index = (
            F.shiftright(F.col(key).cast("bigint"), shift) - (lowest >> shift)
        ).cast("int")
        sizes = dict(ids.groupBy(range_index).count().collect())
    if max(sizes.values(), default=0) > max(
        count // tasks, GROUP_ROWS.value(ids.sparkSession)
    ):
        return lambda rows: number_rows(rows, [key], name, after)

    rows_before = np.cumsum(
        [after, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))],
        dtype=np.int64,
    )
    number = F.get(F.lit(rows_before), "_range") + F.row_number().over(
        Window.partitionBy("_range").orderBy(key)
    )

    def numbered(rows: DataFrame) -> DataFrame:
        ranged = repartition_by_row_count(
            rows.withColumn("_range", range_index), count, "_range"
        )
        return ranged.withColumn(name, number).drop("_range")

    return numbered
