"""Exact BPE token counts, computed without generating token ids."""

from __future__ import annotations

import base64
from collections.abc import Callable, Sequence
from functools import partial
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import with_struct_fields
from martwright.llm.piece_model import SentencePieceModel, parse_sentencepiece_model
from martwright.llm.tasks import (
    sizes_to_offsets,
    map_texts,
    read_model_file,
    utf8_bytes,
)
from martwright.llm.word_cache import WordCache

# Standard byte-level BPE pre-tokenization: contractions, and runs of letters, digits, other symbols or whitespace.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def count_merges(word: Sequence, get_rank: Callable[[Sequence], int | None]) -> int:
    """Count the BPE merges in a word, merging the lowest-ranked pair first and breaking ties by leftmost position.

    Symbols form a linked list: the symbol starting at ``i`` ends at ``next_start[i]``. A heap holds every candidate
    pair seen so far. An entry is stale once either of its symbols has merged with another.
    """
    size = len(word)
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapify(heap)
    merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        if left and (rank := get_rank(word[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], left, end))
        if end < size and (rank := get_rank(word[left : next_start[end]])) is not None:
            heappush(heap, (rank, left, end, next_start[end]))
    return merges


class TokenCounter:
    """Counts tokens in UTF-8 texts using a SentencePiece model.

    Two bytes can only merge if they are adjacent in some vocabulary piece. Texts are split between all other byte
    pairs, and BPE runs once per distinct segment.
    """

    def __init__(self, model: SentencePieceModel):
        self._model = model
        self._characters = {piece for piece in model.ranks if len(piece) == 1}
        self._parts = WordCache(lambda segments: map(self._count_part, segments))
        pieces = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.ranks), np.uint8
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[pieces[:-1], pieces[1:]] = False
        # Never split before a UTF-8 continuation byte.
        self._separable[:, 0x80:0xC0] = False

    def _count_part(self, segment: bytes) -> int:
        word = segment.decode(errors="replace")
        n_symbols = len(word)
        if not self._characters.issuperset(word):
            n_symbols = sum(
                1 if character in self._characters else len(character.encode())
                for character in word
            )
        return n_symbols - count_merges(word, self._model.ranks.get)

    def __call__(self, texts: list[bytes]) -> pa.Array:
        texts = [self._model.normalize(text) for text in texts]
        offsets = sizes_to_offsets(map(len, texts))
        data = np.frombuffer(b"".join(texts), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        counts, indices = self._parts.look_up(segments)
        return pa.array(
            np.diff(
                sizes_to_offsets(np.array(counts, np.int64)[indices])[
                    np.searchsorted(bounds, offsets)
                ]
            )
        )


def parse_byte_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a tiktoken file, where each line holds a base64-encoded token and its rank."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("cannot count with ranks that lack a token for some byte")
    return ranks


class ByteTokenCounter:
    """Counts tokens in UTF-8 texts using byte-level BPE ranks. Merges stay within each match of ``pattern``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = WORD_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._words = WordCache(lambda words: map(self._count_word, words))

    def _count_word(self, word: bytes) -> int:
        return (
            1
            if word in self._ranks
            else len(word) - count_merges(word, self._ranks.get)
        )

    def __call__(self, texts: list[bytes]) -> pa.Array:
        matches = (
            [
                match[0]
                for match in self._pattern.finditer(text.decode(errors="replace"))
            ]
            for text in texts
        )
        words = pa.array(matches, pa.large_list(pa.large_binary()))
        counts, indices = self._words.look_up(words.values)
        return pa.array(
            np.diff(
                sizes_to_offsets(np.array(counts, np.int64)[indices])[
                    words.offsets.to_numpy()
                ]
            )
        )


def count_tokens(
    docs: DataFrame,
    model_path: str,
    limit: int = 4096,
    text: str = "text",
    pattern: str = WORD_PATTERN,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens), in one pass without a shuffle.

    ``model_path`` points to a SentencePiece BPE model, and counts match that library's encoding: no BOS or EOS
    token, byte fallback for unknown characters, and a literal ``<s>`` treated as ordinary text. Null and empty
    texts have zero bytes and zero tokens. Duplicate rows are each counted.

    A path ending in ``.tiktoken`` is loaded as byte-level BPE ranks instead, and counts match tiktoken's ordinary
    encoding. These files do not define pre-tokenization, so ``pattern`` is used to split texts into words.
    """
    spark = docs.sparkSession
    content = read_model_file(spark, model_path)
    if model_path.endswith(".tiktoken"):
        counter_factory = partial(ByteTokenCounter, parse_byte_ranks(content), pattern)
    else:
        counter_factory = partial(TokenCounter, parse_sentencepiece_model(content))
    broadcast_factory = spark.sparkContext.broadcast(counter_factory)
    n_tokens = map_texts(spark, text, lambda: broadcast_factory.value(), "bigint")
    sizes = F.struct(
        F.octet_length(utf8_bytes(text)).cast("bigint").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )
    return with_struct_fields(docs, sizes.withField("over_limit", n_tokens > limit))
