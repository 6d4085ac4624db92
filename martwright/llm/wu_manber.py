"""Wu-Manber (1994) multi-pattern matching over sequences of word IDs."""

from __future__ import annotations

import numpy as np

from martwright.llm.tasks import expand_ranges

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_STRIPE_SYMBOLS = 256
_BLOCK_SYMBOLS = 2


def _hash(rows: np.ndarray) -> np.ndarray:
    """Hash each row of symbols. Use the high bits of the result, as they are the best mixed."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column.astype(np.uint64)) * _MULTIPLIER
    return hashes


class PatternSet:
    """A search index of distinct, equal-length patterns, one per row of ``patterns``.

    The shift table maps the hash of a window's last block to the distance the window can advance without missing
    a match. A shift of 0 means a pattern may end in that block. Patterns are bucketed by the hash of their last
    block and sorted by the hash of their remaining symbols, so lookups stay fast when many share a suffix.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(_BLOCK_SYMBOLS, self.length)
        self._table_bits = max(patterns.size.bit_length(), 16)
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._bucket(patterns[:, end - self._block : end])] = (
                self.length - end
            )
        keys = self._keys(patterns)
        self._by_key = keys.argsort().astype(np.int32)
        self._sorted_keys = keys[self._by_key]

    def _bucket(self, blocks: np.ndarray) -> np.ndarray:
        return _hash(blocks) >> np.uint64(64 - self._table_bits)

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        bucket = self._bucket(windows[:, -self._block :]) << np.uint64(
            64 - self._table_bits
        )
        return bucket | _hash(windows[:, : -self._block]) >> np.uint64(self._table_bits)

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the start offsets of candidate windows that the shift table cannot rule out.

        To vectorize the scan, the text is split into stripes with one cursor each, and all cursors advance together.
        """
        blocks = np.lib.stride_tricks.sliding_window_view(
            text[self.length - self._block :], self._block
        )
        cursors = np.arange(0, len(blocks), _STRIPE_SYMBOLS)
        stripe_ends = np.minimum(cursors + _STRIPE_SYMBOLS, len(blocks))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._bucket(blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < stripe_ends
            cursors = cursors[is_active]
            stripe_ends = stripe_ends[is_active]
        return np.sort(np.concatenate(candidates))

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of each match, sorted by offset. Matches may overlap."""
        if len(text) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int32)
        starts = self.stops(text)
        windows = np.lib.stride_tricks.sliding_window_view(text, self.length)
        keys = self._keys(windows[starts])
        lower_bounds = np.searchsorted(self._sorted_keys, keys)
        counts = np.searchsorted(self._sorted_keys, keys, side="right") - lower_bounds
        starts = np.repeat(starts, counts)
        pattern_indices = self._by_key[expand_ranges(lower_bounds, counts)]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]
