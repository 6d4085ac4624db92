"""Ordered per-key folds for non-associative step functions, such as those that round.

Events for one key must be applied sequentially, but keys run in parallel. A skewed key is processed in bounded
parts, each starting from the previous part's final state, so no task holds more than one of its parts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.frames import union_all
from martwright.operators.timeline import PART, Timeline
from martwright.sources.workspace import materialize

STATE = "state"

# Maps (state, event), both structs, to the next state. The state type must not change.
Step = Callable[[Column, Column], Column]

# Collecting running states copies the array at every step, so long parts are scanned in short blocks.
_BLOCK_SIZE = 128


def _parts_with_initial_state(
    events: DataFrame, initial: DataFrame, key: str, order: Sequence[str], step: Step
) -> DataFrame:
    """Return one row per key and part, with the part's sorted ``_events`` and its initial state."""
    timeline = Timeline.of(events, key, order)
    event = F.struct(
        *order, *(name for name in events.columns if name not in (key, *order))
    )
    parts = timeline.rows.groupBy(key, PART).agg(
        F.sort_array(F.collect_list(event)).alias("_events")
    )
    if timeline.last_part == 0:
        return parts.join(initial, key)

    parts = materialize(parts, partition_by=[PART])
    initial_by_part = [initial.withColumn(PART, F.lit(0))]
    for part in range(timeline.last_part):
        next_part = parts.filter(F.col(PART) == part + 1).select(key, PART)
        current_part = (
            parts.filter(F.col(PART) == part)
            .join(initial_by_part[-1], [key, PART])
            .drop(PART)
        )
        final_state = F.aggregate("_events", F.col(STATE), step).alias(STATE)
        initial_by_part.append(
            materialize(
                current_part.join(next_part, key).select(key, final_state, PART)
            )
        )
    return parts.join(union_all(initial_by_part), [key, PART])


def _all_states(events: Column, initial: Column, step: Step) -> Column:
    """Return an array of the initial state followed by the state after each event."""
    return F.aggregate(
        events,
        F.array(initial),
        lambda states, event: F.array_append(
            states, step(F.element_at(states, -1), event)
        ),
    )


def final_states(
    events: DataFrame, initial: DataFrame, key: str, order: Sequence[str], step: Step
) -> DataFrame:
    """Return the final ``state`` of each key that has both an initial state and events.

    ``initial`` has one row per key, containing the key and its initial ``state``.
    """
    parts = _parts_with_initial_state(events, initial, key, order, step)
    final_by_part = parts.select(
        key, PART, F.aggregate("_events", F.col(STATE), step).alias(STATE)
    )
    return final_by_part.groupBy(key).agg(F.max_by(STATE, PART).alias(STATE))


def running_states(
    events: DataFrame, initial: DataFrame, key: str, order: Sequence[str], step: Step
) -> DataFrame:
    """Return each event with the ``state`` after applying it, for the keys present in ``initial``."""
    offsets = F.sequence(F.lit(1), F.size("_events"), F.lit(_BLOCK_SIZE))
    parts = _parts_with_initial_state(events, initial, key, order, step).select(
        key,
        STATE,
        F.transform(
            offsets, lambda offset: F.slice("_events", offset, _BLOCK_SIZE)
        ).alias("_block"),
    )

    leading_blocks = F.slice("_block", 1, F.size("_block") - 1)
    block_start_states = _all_states(
        leading_blocks,
        F.col(STATE),
        lambda state, block: F.aggregate(block, state, step),
    )
    blocks = parts.select(
        key, F.inline(F.arrays_zip("_block", block_start_states)).alias("_block", STATE)
    )

    post_event_states = F.slice(
        _all_states(F.col("_block"), F.col(STATE), step), 2, _BLOCK_SIZE
    )
    events_with_state = blocks.select(
        key, F.inline(F.arrays_zip("_block", post_event_states)).alias("_event", STATE)
    )
    return events_with_state.select(key, "_event.*", STATE)
