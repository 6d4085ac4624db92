"""Deterministic pseudorandom values derived from a seed and a row key.

``rand()`` depends on partitioning, so its values can change on a task retry or on another cluster.
Hashing the seed, a label and the row key gives reproducible values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class RandomDraw:
    """A deterministic pseudorandom value keyed by the ``identity`` columns.

    All sampling methods derive from the same hash. Use :meth:`fork` for an independent draw.
    """

    seed: int
    identity: tuple[str, ...]
    label: str = ""

    def fork(self, label: str) -> RandomDraw:
        return replace(self, label=f"{self.label}/{label}")

    def bits(self) -> Column:
        """Return a uniformly distributed 64-bit integer."""
        return F.xxhash64(F.lit(f"{self.seed}:{self.label}"), *self.identity)

    def fraction(self) -> Column:
        """Return a uniformly distributed double in ``[0, 1)``."""
        return F.shiftrightunsigned(self.bits(), 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def below(self, bound: Column | int) -> Column:
        """Return a uniformly distributed integer in ``[0, bound)``."""
        return F.pmod(self.bits(), F.lit(bound))

    def choice(
        self, values: Sequence[Any], weights: Sequence[float] | None = None
    ) -> Column:
        """Sample one of ``values``, uniformly or in proportion to ``weights``."""
        if not values:
            raise ValueError("there are no values to choose from")
        if weights is None:
            return self.element(F.lit(list(values)))
        if len(weights) != len(values) or min(weights) < 0 or sum(weights) <= 0:
            raise ValueError(
                "weights must be one per value, not negative and not all zero"
            )
        cum_weights = list(accumulate(weights))
        fraction = self.fraction()
        return F.coalesce(
            *(
                F.when(fraction < bound / cum_weights[-1], F.lit(value))
                for value, bound in zip(values, cum_weights)
            )
        )

    def element(self, array: Column) -> Column:
        """Sample one element from a non-empty array column."""
        return F.get(array, self.below(F.size(array)).cast("int"))
