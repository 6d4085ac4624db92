"""Caches of tokenizer results for frequently occurring words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Value = TypeVar("Value")

_MAX_CACHED_WORD_LENGTH = 48


class WordCache(Generic[Value]):
    """Two-tier cache of short words, with up to ``capacity`` entries each for words seen once and words seen again.

    Most distinct words in a corpus are rare. A separate tier stops them from evicting the frequent ones.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Iterable[Value]], capacity: int = 300_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._frequent: dict[bytes, Value] = {}
        self._recent: dict[bytes, Value] = {}

    def look_up(self, words: pa.Array) -> tuple[list[Value], np.ndarray]:
        """Return the values of the distinct words, and each input word's index into those values."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._frequent.get, distinct))
        misses = []
        for index in [index for index, value in enumerate(values) if value is None]:
            values[index] = value = self._recent.pop(distinct[index], None)
            if value is None:
                misses.append(index)
            else:
                self._frequent[distinct[index]] = value
        for index, value in zip(
            misses, self._compute([distinct[index] for index in misses]), strict=True
        ):
            values[index] = value
            if len(distinct[index]) <= _MAX_CACHED_WORD_LENGTH:
                self._recent[distinct[index]] = value
        self._make_room()
        return values, encoded.indices.to_numpy()

    def _make_room(self) -> None:
        """Evict from tiers over capacity: the oldest words seen once, and the most recently promoted frequent words."""
        target_size = self._capacity * 3 // 4
        if len(self._recent) > self._capacity:
            self._recent = {
                word: self._recent[word]
                for word in list(self._recent)[len(self._recent) - target_size :]
            }
        if len(self._frequent) > self._capacity:
            while len(self._frequent) > target_size:
                self._frequent.popitem()


class PackedWordCache:
    """Caches binary values for up to ``capacity`` short words in Arrow arrays, avoiding a Python object per word.

    The cache is compact enough to stay in a worker between tasks. Each lookup scans all cached words, so it suits
    large batches of text. Eviction is LFU, counting one use per lookup call, with ties evicted oldest first.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], list[bytes]], capacity: int = 400_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._words = self._values = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self._words)

    def look_up(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct words, and each input word's index into those values."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        matches = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        positions = np.full(len(distinct), -1, np.int32)
        positions[matches[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        positions[misses] = np.arange(len(hits), len(distinct))

        new_words = distinct.take(misses)
        new_values = pa.array(
            self._compute(new_words.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        values = pa.concat_arrays([self._values.take(hits), new_values])
        self._uses[hits] += 1
        self._remember(new_words, new_values)
        return values, positions[encoded.indices.to_numpy()]

    def _remember(self, words: pa.Array, values: pa.Array) -> None:
        is_short = pc.less_equal(pc.binary_length(words), _MAX_CACHED_WORD_LENGTH)
        words = pa.concat_arrays([self._words, words.filter(is_short)])
        values = pa.concat_arrays([self._values, values.filter(is_short)])
        use_counts = np.pad(self._uses, (0, len(words) - len(self)), constant_values=1)
        if len(words) > self._capacity:
            keep_indices = np.sort(
                np.argsort(use_counts, kind="stable")[
                    len(words) - self._capacity * 3 // 4 :
                ]
            )
            words = words.take(keep_indices)
            values = values.take(keep_indices)
            use_counts = use_counts[keep_indices]
        self._words, self._values, self._uses = words, values, use_counts
        # Arrow's allocator would otherwise retain the memory pages of the replaced arrays.
        pa.default_memory_pool().release_unused()
