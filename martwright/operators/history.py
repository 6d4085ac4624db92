"""Slowly changing dimensions (SCD Type 2): one row per version, valid over the interval [start, end)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martwright.operators.keys import get_max_key, number_rows
from martwright.operators.timeline import PART, Timeline
from martwright.session import PROBED_VERSIONS
from martwright.sources.workspace import materialize


@dataclass(frozen=True)
class Versioning:
    """Column names for an SCD Type 2 dimension. A change in a ``tracked`` column creates a new version."""

    key: str
    surrogate: str
    tracked: tuple[str, ...]
    start: str = "valid_from"
    end: str = "valid_to"
    current: str = "is_active"


def current_versions(dimension: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the current version of each key."""
    return dimension.filter(F.col(versioning.current))


def _has_tracked_changes(
    versioning: Versioning, window: WindowSpec, null_is_value: bool
) -> Column:
    """Return whether a row's tracked values differ from those of the version in effect before it."""
    if null_is_value:
        values = F.struct(*versioning.tracked)
        return values != F.lag(values).over(window)
    if len(versioning.tracked) != 1:
        raise ValueError("ignoring nulls needs exactly one tracked column")
    value = F.col(versioning.tracked[0])
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    # A comparison with null never counts as a change, so a version with a null value is never superseded.
    return F.first(value).over(preceding).isNotNull() & (
        value != F.last(value, ignorenulls=True).over(preceding)
    )


def merge_snapshots(
    dimension: DataFrame,
    snapshots: DataFrame,
    versioning: Versioning,
    null_is_value: bool = True,
    key_first: bool = False,
) -> DataFrame:
    """Merge one or more snapshots into a dimension in a single pass and return the full dimension.

    ``snapshots`` has the dimension's key, attribute and start columns, with one row per key and start. A new
    key or a change in tracked values creates a version. Keys missing from a snapshot and closed versions are
    left unchanged. New surrogate keys continue from the existing maximum, ordered by (start, key), or by
    (key, start) if ``key_first`` is set. If ``null_is_value`` is false, changes to or from null are ignored.

    The merge fails if a snapshot contains a duplicate key or a row older than its key's current version. Each
    key therefore has at most one row per snapshot, which bounds the size of the window partitions.
    """
    key = versioning.key
    surrogate = versioning.surrogate
    start = versioning.start
    end = versioning.end
    current = current_versions(dimension, versioning).drop(end, versioning.current)

    window = Window.partitionBy(key).orderBy(start, F.asc_nulls_last(surrogate))
    is_new = F.col(surrogate).isNull()
    previous_start = F.lag(start).over(window)

    def build_error(message: str) -> Column:
        return F.raise_error(
            F.concat(F.lit(f"{message} {key} "), F.col(key).cast("string"))
        )

    opens_version = (
        F.when(previous_start.isNull(), is_new)
        .when(~is_new, build_error("a snapshot is older than the current version of"))
        .when(
            F.lag(is_new).over(window) & (previous_start == F.col(start)),
            build_error("a snapshot repeats"),
        )
        .otherwise(_has_tracked_changes(versioning, window, null_is_value))
    )
    candidates = current.unionByName(snapshots.withColumn(surrogate, F.lit(None)))
    new_versions = (
        candidates.withColumn("_opens", opens_version)
        .filter("_opens")
        .drop("_opens", surrogate)
    )
    order = [key, start] if key_first else [start, key]
    new_versions = number_rows(
        new_versions, order, surrogate, after=get_max_key(dimension, surrogate)
    )

    next_start = F.lead(start).over(Window.partitionBy(key).orderBy(surrogate))
    merged = current.unionByName(new_versions).withColumns(
        {end: next_start, versioning.current: next_start.isNull()}
    )
    return dimension.filter(~F.col(versioning.current)).unionByName(merged)


def versions_from_changes(
    initial: DataFrame, changes: DataFrame, versioning: Versioning, order: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 versions from initial records and timestamped changes, without surrogate keys.

    ``initial`` has one row per key, with its attributes and the start of its first version. ``changes`` has
    the key, the tracked columns (null means unchanged) and the ``order`` columns, the first of which is the
    timestamp. Changes with the same timestamp are combined, and those at or before the initial start update
    the first version. Changes for unknown keys are ignored.
    """
    key = versioning.key
    tracked = versioning.tracked
    start = versioning.start
    end = versioning.end
    clamped_changes = changes.join(initial.select(key, start), key).withColumn(
        start, F.greatest(start, order[0])
    )
    events = initial.select(key, start, *tracked).unionByName(
        clamped_changes, allowMissingColumns=True
    )
    # Initial records have nulls in the order columns, so they sort before all changes.
    sort_key = F.struct(*order)
    merged_events = events.groupBy(key, start).agg(
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
            for name in tracked
        )
    )

    def get_version_starts(df: DataFrame) -> DataFrame:
        forward_filled = df.withColumns(
            {name: F.coalesce(name, f"_old_{name}") for name in tracked}
        )
        old_values = F.struct(*(F.col(f"_old_{name}").alias(name) for name in tracked))
        return forward_filled.filter(
            F.col(f"_old_{start}").isNull() | (F.struct(*tracked) != old_values)
        )

    timeline = (
        Timeline.of(materialize(merged_events), key, [start])
        .with_previous(**{f"_old_{name}": F.col(name) for name in (start, *tracked)})
        .transform(get_version_starts)
        .with_next(**{end: F.col(start)})
    )
    versions = timeline.to_frame().join(initial.drop(start, *tracked), key)
    return versions.select(
        *initial.columns, end, F.col(end).isNull().alias(versioning.current)
    )


def _span_levels(spans: DataFrame, fan_out: int) -> list[DataFrame]:
    """Build a multi-level index of validity intervals, finest level first.

    Intervals are grouped into parts of ``fan_out`` rows, and the parts' own intervals form the next level, until
    no key needs splitting. A lookup with no match at one level falls back to part 0 of the level below. Part 0
    is therefore omitted from the next level, as is every key that fits in a single part.
    """
    timeline = Timeline.of(spans, "_key", ["_start"], fan_out)
    levels = [timeline.rows]
    last_part = timeline.last_part
    while last_part > 0:
        later_parts = (
            levels[-1]
            .filter(F.col(PART) > 0)
            .groupBy("_key", F.col(PART).alias("_found"))
        )
        parent_spans = later_parts.agg(
            F.min("_start").alias("_start"), F.max_by("_end", "_start").alias("_end")
        )
        levels.append(
            materialize(parent_spans.withColumn(PART, F.expr(f"_found div {fan_out}")))
        )
        last_part //= fan_out
    return levels


def lookup_versions(
    facts: DataFrame,
    versions: DataFrame,
    versioning: Versioning,
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``columns`` from the version valid at each fact's ``time_col``, or nulls if there is none.

    A plain point-in-time join compares each fact with every version of its key, which is quadratic for keys
    with many of both. For keys with more than ``spark.martwright.probedVersions`` versions, facts first locate
    the relevant part of the history through a tree-like index. This also distributes them across the tasks of
    the final join. If no key exceeds the limit, only that join runs. ``versions`` is scanned more than once,
    so pass a materialized table.
    """
    # Zero-length versions match no facts and would tie with the next version when sorted by start.
    nonempty_versions = versions.filter(
        ~F.col(versioning.start).eqNullSafe(F.col(versioning.end))
    )
    spans = nonempty_versions.select(
        versioning.key, versioning.start, versioning.end, F.struct(*columns)
    )
    levels = _span_levels(
        spans.toDF("_key", "_start", "_end", "_found"),
        PROBED_VERSIONS.value(facts.sparkSession),
    )

    event_time, end = F.col(time_col), F.col("_end")
    is_candidate = (F.col(versioning.key) == F.col("_key")) & (
        F.coalesce("_within", F.lit(0)) == F.col(PART)
    )
    is_valid = (F.col("_start") <= event_time) & (end.isNull() | (event_time < end))
    result = facts.withColumn("_found", F.lit(0))
    for level in reversed(levels):
        probes = result.withColumnRenamed("_found", "_within")
        result = probes.join(level, is_candidate & is_valid, "left").select(
            *facts.columns, "_found"
        )
    return result.select(*facts.columns, "_found.*")
