"""Detect benchmark contamination by n-gram overlap, to keep evaluation data out of the training set."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.columns import let, with_struct_fields, join_lookup
from martwright.llm.tasks import (
    sizes_to_offsets,
    expand_ranges,
    iter_slices,
    map_texts,
    utf8_bytes,
)
from martwright.llm.wu_manber import PatternSet
from martwright.operators.frames import union_all
from martwright.sources.workspace import fresh_name, materialize

Item = tuple[str | None, list[bytes]]

_MATCH_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"
_WORD_BYTES = {*(string.ascii_letters + string.digits).encode(), *range(128, 256)}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


class BenchmarkIndex:
    """An n-gram index over benchmark items. Word ids start at 1, with 0 reserved for out-of-vocabulary words.

    Each n-gram length has its own tables, since one short pattern would otherwise limit every Wu-Manber shift.
    """

    def __init__(self, items: Sequence[Item], window: int):
        self._item_ids = [item_id for item_id, _ in items]
        self._numbers: dict[bytes, int] = {}
        ngrams_by_length = defaultdict(list)
        for item_idx, (_, words) in enumerate(items):
            word_ids = np.array(
                [
                    self._numbers.setdefault(word, len(self._numbers) + 1)
                    for word in words
                ],
                np.int32,
            )
            ngrams = np.lib.stride_tricks.sliding_window_view(
                word_ids, min(window, len(words))
            )
            ngrams_by_length[ngrams.shape[1]].append(
                np.column_stack((ngrams, np.full(len(ngrams), item_idx, np.int32)))
            )

        self._tables = []
        for ngram_arrays in ngrams_by_length.values():
            rows = np.concatenate(ngram_arrays)
            rows = rows[np.lexsort(rows.T[::-1])]
            offsets = np.flatnonzero(
                np.append(True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))
            )
            self._tables.append(
                (
                    PatternSet(rows[offsets, :-1]),
                    np.append(offsets, len(rows)),
                    rows[:, -1].copy(),
                )
            )

    def _symbols(self, text: bytes) -> np.ndarray:
        """Encode text as word ids, with a trailing 0 sentinel so that matches cannot cross document boundaries."""
        words = split_words(text)
        return np.fromiter(
            chain(map(self._numbers.get, words, repeat(0)), [0]),
            np.int32,
            len(words) + 1,
        )

    def __call__(self, texts: list[bytes]) -> pa.Array:
        """Return the word count, matched word spans and matching benchmark item ids for each text."""
        encoded_texts = list(map(self._symbols, texts))
        word_ids = np.concatenate(encoded_texts)
        text_offsets = sizes_to_offsets(map(len, encoded_texts))
        coverage_deltas = np.zeros(len(word_ids), np.int32)
        item_ids = [set() for _ in texts]
        for patterns, posting_offsets, postings in self._tables:
            starts, pattern_ids = patterns.search(word_ids)
            coverage_deltas[starts] += 1
            coverage_deltas[starts + patterns.length] -= 1
            for matched_item_ids, (first, end) in zip(
                item_ids, pairwise(np.searchsorted(starts, text_offsets).tolist())
            ):
                if first < end:
                    unique_ids = np.unique(pattern_ids[first:end])
                    item_indices = postings[
                        expand_ranges(
                            posting_offsets[unique_ids],
                            posting_offsets[unique_ids + 1]
                            - posting_offsets[unique_ids],
                        )
                    ]
                    matched_item_ids.update(
                        self._item_ids[item_idx] for item_idx in np.unique(item_indices)
                    )

        spans = np.flatnonzero(
            np.diff(coverage_deltas.cumsum() > 0, prepend=False)
        ).reshape(-1, 2)
        span_offsets = np.searchsorted(spans[:, 0], text_offsets)
        spans -= np.repeat(text_offsets[:-1], np.diff(span_offsets))[:, None]
        columns = [
            pa.array(np.diff(text_offsets) - 1),
            pa.ListArray.from_arrays(
                span_offsets,
                pa.StructArray.from_arrays(list(spans.T), ["start", "end"]),
            ),
            pa.array(
                [sorted(matched_item_ids - {None}) for matched_item_ids in item_ids],
                pa.list_(pa.string()),
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "item_ids"])


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[list[Item]]:
    """Yield benchmark items in size-bounded blocks, chunking long items with an overlap of ``window - 1`` words."""
    stride = max(block_bytes // 16, 1)

    def iter_chunks() -> Iterator[Item]:
        for item_id, text in benchmark.select(
            F.col("item_id").cast("string"), utf8_bytes("text")
        ).toLocalIterator():
            words = split_words(bytes(text))
            for start in range(0, max(len(words) - window + 1, bool(words)), stride):
                yield item_id, words[start : start + stride + window - 1]

    return iter_slices(
        iter_chunks(), lambda item: sum(map(len, item[1])) + len(item[1]), block_bytes
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With starts and ends sorted separately, a start past the prior end marks a gap."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            *(
                F.sort_array(spans[field]).alias(f"{field}s")
                for field in ("start", "end")
            )
        ),
        merge_sorted,
    )


def _merge_block_matches(
    df: DataFrame, matches_df: DataFrame, digest_col: str
) -> DataFrame:
    """Merge spans and item ids from other blocks into ``df``. ``matches_df`` has one row per block and matched text."""
    prior_col = fresh_name("earlier")
    agg_expr = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in ("spans", "item_ids"))
    )
    joined_df = join_lookup(
        df,
        {digest_col: F.col(digest_col)},
        matches_df.groupBy(digest_col).agg(agg_expr.alias(prior_col)),
    )
    merged_cols = {
        "spans": F.coalesce(
            _merge_spans(F.concat("spans", f"{prior_col}.spans")), "spans"
        ),
        "item_ids": F.coalesce(
            F.sort_array(F.array_union("item_ids", f"{prior_col}.item_ids")), "item_ids"
        ),
    }
    return joined_df.withColumns(merged_cols).drop(prior_col)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 8 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Flag benchmark overlap by adding ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` columns.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each n-gram of ``window`` words in an item is a pattern, and
    shorter items are matched in full. ``n_hit`` counts the words covered by any match, ``spans`` holds their 0-based,
    end-exclusive ranges, and ``item_ids`` lists the distinct matching items, sorted as strings. Null and empty texts
    have no words and never match. Items with a null id still match but are omitted from ``item_ids``. Duplicate
    items count once, and duplicate documents get identical results.

    The index is broadcast, so the documents are scanned once without a shuffle. If the benchmark's words exceed
    ``block_bytes``, it is split into blocks of that size. Each block requires a full scan of the documents, and matches
    from earlier blocks are joined to the final scan. An index uses about 15 times its block's size in memory.
    """
    if window < 1:
        raise ValueError(f"a window cannot have {window} words")
    spark = docs.sparkSession
    digest_col = fresh_name("digest")
    docs = docs.withColumn(digest_col, F.sha2(utf8_bytes(text_col), 256))

    def scan(index: Broadcast) -> DataFrame:
        return with_struct_fields(
            docs, map_texts(spark, text_col, lambda: index.value, _MATCH_SCHEMA)
        )

    blocks = _iter_benchmark_blocks(benchmark, window, block_bytes)
    index_bc = spark.sparkContext.broadcast(BenchmarkIndex(next(blocks, []), window))
    prior_matches = []
    for block in blocks:
        matches_df = (
            scan(index_bc)
            .filter(F.size("spans") > 0)
            .select(digest_col, "spans", "item_ids")
        )
        prior_matches.append(materialize(matches_df.distinct()))
        index_bc.destroy()
        index_bc = spark.sparkContext.broadcast(BenchmarkIndex(block, window))
    result_df = (
        _merge_block_matches(scan(index_bc), union_all(prior_matches), digest_col)
        if prior_matches
        else scan(index_bc)
    )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return with_struct_fields(
        result_df.drop(digest_col),
        F.struct(n_hit.alias("n_hit"), (F.size("spans") > 0).alias("contaminated")),
    )
