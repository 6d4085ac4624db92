"""Plan sequence packing from a histogram of piece lengths (Krell et al., 2021).

Lengths are measured in whole cells. ``histogram[n]`` is the number of pieces of n cells, and its last index is the
window size. The cost depends on the window size, not on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7


class PackingStrategy(NamedTuple):
    """A layout shared by ``repeats`` sequences, each holding ``pieces[n]`` pieces of n cells."""

    pieces: Counter[int]
    repeats: int


def exact_fit_combinations(
    cells: int, depth: int, max_length: int | None = None
) -> Iterator[tuple[int, ...]]:
    """Yield each combination of up to ``depth`` lengths that sums to ``cells``, sorted descending and zero-padded."""
    if depth == 1:
        yield (cells,)
        return
    for first in range(
        -(-cells // depth), min(cells, cells if max_length is None else max_length) + 1
    ):
        for rest in exact_fit_combinations(cells - first, depth - 1, first):
            yield (first, *rest)


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the repeat counts that best fit the histogram using non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects at most one combination per length, so the rounding error is
    small. The inverse Gram matrix is updated incrementally as combinations enter and leave the active set.
    """
    scale = max(int(histogram.max()), 1)
    target = np.append(0.0, histogram[1:] / scale)
    active = np.empty(0, int)
    counts = np.empty(0)
    gram_inv = np.empty((0, 0))

    def build_histogram(indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        totals = np.bincount(
            combinations[indices].ravel(),
            np.repeat(weights, combinations.shape[1]),
            len(target),
        )
        return np.append(0.0, totals[1:])

    error = np.inf
    while True:
        residual = target - build_histogram(active, counts)
        gains = sum(residual[lengths] for lengths in combinations.T)
        entering = gains.argmax(keepdims=True)
        if gains[entering] <= _TOLERANCE or residual @ residual >= error:
            break
        error = residual @ residual

        column = build_histogram(entering, np.ones(1))
        gram_column = column[combinations[active]].sum(axis=1)
        direction = np.append(gram_inv @ gram_column, -1.0)
        schur_complement = column @ column - gram_column @ direction[:-1]
        if schur_complement <= _TOLERANCE:
            break
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        active = np.append(active, entering)
        counts = np.append(counts, 0.0)

        while (
            solution := gram_inv @ target[combinations[active]].sum(axis=1)
        ).min() < 0:
            negative = np.flatnonzero(solution < 0)
            steps = counts[negative] / (counts[negative] - solution[negative])
            leaving = negative[steps.argmin()]
            keep_mask = np.arange(len(active)) != leaving
            gram_inv -= np.outer(
                gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
            )
            counts += steps.min() * (solution - counts)
            active = active[keep_mask]
            counts = counts[keep_mask]
            gram_inv = gram_inv[keep_mask][:, keep_mask]
        counts = solution
    return np.bincount(active, counts * scale, len(combinations))


def _allocate_pieces(
    remaining: np.ndarray, pieces: Counter[int], max_repeats: float = np.inf
) -> PackingStrategy:
    """Repeat a combination as often as ``max_repeats`` and ``remaining`` allow, decrementing ``remaining`` in place."""
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in pieces.items()),
        )
    )
    for length, count in pieces.items():
        remaining[length] -= repeats * count
    return PackingStrategy(pieces, repeats)


def _fill_greedily(remaining: np.ndarray) -> Counter[int]:
    """Fill one sequence by repeatedly adding the longest remaining piece that fits."""
    pieces: Counter[int] = Counter()
    capacity = len(remaining) - 1
    for length in np.flatnonzero(remaining)[::-1].tolist():
        if length <= capacity:
            pieces[length] = min(capacity // length, int(remaining[length]))
            capacity -= length * pieces[length]
    return pieces


def plan_sequences(histogram: np.ndarray, depth: int = 3) -> list[PackingStrategy]:
    """Return strategies that pack every piece exactly once: the rounded NNLS solution, then the remainder greedily."""
    combinations = np.array(list(exact_fit_combinations(len(histogram) - 1, depth)))
    target_repeats = np.rint(solve_repeats(combinations, histogram))
    remaining = np.append(0, histogram[1:]).astype(np.int64)
    strategies = [
        _allocate_pieces(
            remaining,
            Counter(filter(None, combinations[index].tolist())),
            target_repeats[index],
        )
        for index in np.argsort(-target_repeats, kind="stable")[
            : np.count_nonzero(target_repeats)
        ]
    ]
    while remaining.any():
        strategies.append(_allocate_pieces(remaining, _fill_greedily(remaining)))
    return [strategy for strategy in strategies if strategy.repeats]
