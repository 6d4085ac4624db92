"""Synthetic tables of any size from a column specification, deterministic for a given seed on any cluster."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal, seconds_between
from martwright.functions.draws import DEFAULT_SEED, RandomDraw
from martwright.operators.sampling import SamplingPool

# Builds a column from its own random draw. It may reference columns defined earlier in the specification.
Generator = Callable[[RandomDraw], Column]

_ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class ForeignKey:
    """A column sampled uniformly from the unique ``key`` of a parent table."""

    parent: DataFrame
    key: str


def choice(*values: Any) -> Generator:
    """Choose uniformly from ``values``. Repeating a value increases its weight."""
    return lambda draw: draw.choice(values)


def weighted_choice(weights: Mapping[Any, float]) -> Generator:
    """Choose a key with probability proportional to its weight."""
    return lambda draw: draw.choice(list(weights), list(weights.values()))


def dependent_choice(
    parent_col: str, choices: Mapping[Any, Sequence[Any]]
) -> Generator:
    """Choose from the values that ``choices`` lists for the row's ``parent_col`` value."""

    def generate(draw: RandomDraw) -> Column:
        branches = (
            F.when(F.col(parent_col) == key, F.lit(list(values)))
            for key, values in choices.items()
        )
        return draw.element(F.coalesce(*branches))

    return generate


def _validate_range(low: Any, high: Any) -> None:
    if low > high:
        raise ValueError(f"the range from {low} to {high} is inverted")


def integers(low: int, high: int) -> Generator:
    """Generate uniformly distributed integers from ``low`` to ``high``, inclusive."""
    _validate_range(low, high)
    return lambda draw: draw.below(high - low + 1) + low


def uniform_doubles(low: float, high: float, places: int | None = None) -> Generator:
    """Generate uniformly distributed doubles, rounded half to even if ``places`` is given."""
    _validate_range(low, high)

    def generate(draw: RandomDraw) -> Column:
        value = draw.fraction() * (high - low) + low
        return value if places is None else F.bround(value, places)

    return generate


def uniform_dates(start: date, end: date) -> Generator:
    """Generate uniformly distributed dates from ``start`` to ``end``, inclusive."""
    _validate_range(start, end)
    return lambda draw: F.date_add(
        F.lit(start), draw.below((end - start).days + 1).cast("int")
    )


def random_timestamp_between(draw: RandomDraw, start: Column, end: Column) -> Column:
    """Return a ``timestamp_ntz`` sampled uniformly in one-second steps from ``start`` to ``end``, inclusive."""
    return start + draw.below(seconds_between(start, end) + 1).cast("interval second")


def uniform_timestamps(start: datetime, end: datetime) -> Generator:
    """Generate uniformly distributed ``timestamp_ntz`` values from ``start`` to ``end``, inclusive."""
    _validate_range(start, end)
    return lambda draw: random_timestamp_between(
        draw, timestamp_ntz_literal(start), timestamp_ntz_literal(end)
    )


def template(pattern: str, *args: Generator | str) -> Generator:
    """Generate strings from a ``printf`` pattern. Each argument is a generator or a column name."""

    def generate(draw: RandomDraw) -> Column:
        values = (
            F.col(arg) if isinstance(arg, str) else arg(draw.fork(str(index)))
            for index, arg in enumerate(args)
        )
        return F.format_string(pattern, *values)

    return generate


def synthesize(
    spark: SparkSession,
    num_rows: int,
    id_column: str,
    columns: Mapping[str, Generator | ForeignKey],
    seed: int = DEFAULT_SEED,
    after: int = 0,
) -> DataFrame:
    """Generate ``num_rows`` rows with IDs starting at ``after + 1`` and independently sampled columns.

    Each value depends only on the seed, the column name and the row ID, so adding columns or rows
    does not change existing values.
    """
    if num_rows < 0:
        raise ValueError("a table cannot have a negative size")
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    df = spark.range(
        after + 1, after + num_rows + 1, numPartitions=num_partitions
    ).toDF(id_column)
    for name, spec in columns.items():
        draw = RandomDraw(seed, (id_column,), name)
        if isinstance(spec, ForeignKey):
            pool = SamplingPool.of(
                spec.parent.select(F.col(spec.key).alias(name)), name
            )
            if num_rows and not pool.size:
                raise ValueError(f"the parent of {name} has no rows")
            df = pool.draw_one(df, draw)
        else:
            df = df.withColumn(name, spec(draw))
    return df
