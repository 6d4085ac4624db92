"""Join keys to their prefixes with a sort-merge range join. Neither side has to fit in memory."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.tasks import ship_package
from martwright.operators.frames import shuffle_partitions

_SAMPLES_PER_RANGE = 20
_BOUND_BYTES = 512
# This byte never occurs in UTF-8, so the keys with prefix p are exactly those in [p, p + sentinel).
_MAX_KEY_SENTINEL = b"\xff"


def _range_bounds(keys: DataFrame, num_ranges: int) -> list[bytes]:
    """Sample bounds for range partitions of roughly equal size. The bounds affect task skew, not the result."""
    step = max(keys.count() // (num_ranges * _SAMPLES_PER_RANGE), 1)
    sampled = keys.filter(F.pmod(F.xxhash64("key"), F.lit(step)) == 0)
    sample = sorted(
        bytes(key)
        for key, in sampled.select(F.substring("key", 1, _BOUND_BYTES))
        .distinct()
        .collect()
    )
    return sorted(
        {
            sample[len(sample) * index // num_ranges]
            for index in range(1, num_ranges)
            if sample
        }
    )


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Match sorted keys to prefixes. Prefix intervals are nested or disjoint, so a stack tracks the open ones."""
    stack: list[tuple[bytes, str]] = []
    for batch in batches:
        row_indices, values = [], []
        for row_index, (key, value) in enumerate(
            zip(batch["key"].to_pylist(), batch["value"].to_pylist())
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if value is not None:
                stack.append((key, value))
            else:
                row_indices += [row_index] * len(stack)
                values += [prefix_value for _, prefix_value in stack]
        payload = batch["carried"].take(pa.array(row_indices, pa.int64()))
        yield pa.record_batch(
            {"carried": payload, "value": pa.array(values, pa.string())}
        )


def join_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each row to the ``value`` of every prefix matching its ``key``, and drop the join key.

    ``prefixes`` has string columns ``key`` and ``value``. Keys must be non-null and unique on each side. Rows are
    range-partitioned by key, each prefix is replicated to every partition its interval overlaps, and each partition
    is sorted and scanned once. A task's only state is the prefixes of the current key. ``df`` is read three times.
    """
    spark = df.sparkSession
    ship_package(spark)
    key = F.col("key").cast("binary").alias("key")
    points = df.select(
        key, F.struct(*(name for name in df.columns if name != "key")).alias("carried")
    )
    broadcast_bounds = spark.sparkContext.broadcast(
        _range_bounds(points, shuffle_partitions(df))
    )

    @F.arrow_udf("int")
    def get_range_id(keys: pa.Array) -> pa.Array:
        bounds = broadcast_bounds.value
        return pa.array(
            [bisect_right(bounds, key_bytes) for key_bytes in keys.to_pylist()],
            pa.int32(),
        )

    overlapping_ranges = F.sequence(
        get_range_id("key"), get_range_id(F.concat("key", F.lit(_MAX_KEY_SENTINEL)))
    )
    intervals = prefixes.select(key, "value").withColumn(
        "range", F.explode(overlapping_ranges)
    )
    events = points.withColumn("range", get_range_id("key")).unionByName(
        intervals, allowMissingColumns=True
    )
    partitioned = events.repartitionById(len(broadcast_bounds.value) + 1, "range").drop(
        "range"
    )
    sorted_events = partitioned.sortWithinPartitions("key", F.col("value").isNull())
    return sorted_events.mapInArrow(
        _match_sorted_prefixes, events.select("carried", "value").schema
    ).select("carried.*", "value")
