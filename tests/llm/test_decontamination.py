"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from __future__ import annotations

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import duckdb_sql, queries
from martwright.llm.decontamination import find_contamination
from martwright.llm.wu_manber import PatternSet
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lower,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_matches_sql, assert_rows, physical_plan
from tests.support.frames import make_df

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated")


def split(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def brute_force_contamination(text, items, window):
    words = split(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split(item_text)
        size = min(window, len(item_words))
        patterns = {
            item_words[pos : pos + size]
            for pos in range(len(item_words) - size + 1)
            if item_words
        }
        for pos in (
            pos for pos in range(len(words)) if words[pos : pos + size] in patterns
        ):
            hit_positions.update(range(pos, pos + size))
            item_ids.add(item_id)
    runs = [
        [pos for _, pos in run]
        for _, run in groupby(
            enumerate(sorted(hit_positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        len(words),
        len(hit_positions),
        spans,
        sorted(map(str, item_ids - {None})),
        bool(hit_positions),
    )


@settings(max_examples=150, deadline=None)
@given(st.integers(1, 7), st.integers(2, 6), st.integers(0, 900), st.integers(0, 2**32))
def test_pattern_search_matches_brute_force(
    pattern_length, alphabet_size, text_length, seed
):
    rng = np.random.default_rng(seed)
    patterns = np.unique(rng.integers(0, alphabet_size, (20, pattern_length)), axis=0)
    text = rng.integers(0, alphabet_size, text_length)
    row_by_pattern = {tuple(pattern): row for row, pattern in enumerate(patterns)}
    ngrams = [
        (pos, tuple(text[pos : pos + pattern_length])) for pos in range(text_length)
    ]
    assert list(zip(*PatternSet(patterns).search(text))) == [
        (pos, row_by_pattern[ngram]) for pos, ngram in ngrams if ngram in row_by_pattern
    ]


def test_shift_table_skips_most_positions_in_clean_text():
    rng = np.random.default_rng(0)
    assert (
        len(
            PatternSet(rng.integers(1, 5000, (500, 10))).stops(
                rng.integers(1, 5000, 100_000)
            )
        )
        < 500
    )


@pytest.mark.parametrize("block_bytes", [8 << 20, 500])
def test_handles_edge_cases_with_single_and_multiple_blocks(strained, block_bytes):
    item_text, other_text = prose(1, 40), prose(2, 30)
    words = item_text.split()
    items = [
        (9, item_text),
        (10, item_text),
        (9, item_text),
        (2, other_text),
        (3, "Zulu yankee"),
        (4, None),
        (5, "?!"),
        (None, "xray"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "--".join(words[5:15]).upper().replace("É", "é"),
        " ".join(words[5:14]),
        " ".join(words[:5]),
        " ".join(words[5:10]),
        f"{item_text} {other_text} gap {item_text} zulu, YANKEE",
        "zulu zulu yankee yankee xray",
        "zulu zulu yankee yankee xray",
        f"{LONG_TEXT} {other_text}",
    ]
    docs_df = with_conflicting_columns(
        documents(strained, texts), "spans", "n_words", "digest", "item_id"
    )
    result_df = find_contamination(
        docs_df, make_df(strained, ITEMS_SCHEMA, items), block_bytes=block_bytes
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        [
            (n, *brute_force_contamination(text, items, 10))
            for n, text in enumerate(texts)
        ],
    )
    assert ("Exchange" in physical_plan(result_df)) == (block_bytes == 500)


def test_small_vocabulary_texts_match_brute_force(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 40))) for _ in range(80)]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(3, 8))))
        for item_id in range(12)
    ]
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items), window=5
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        [
            (n, *brute_force_contamination(text, items, 5))
            for n, text in enumerate(texts)
        ],
    )


def test_handles_empty_benchmark_or_corpus(spark):
    result_df = find_contamination(
        documents(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, [])
    )
    assert_rows(result_df.select(*RESULT_COLUMNS), [(0, 2, 0, [], [], False)])
    assert find_contamination(
        documents(spark, []), make_df(spark, ITEMS_SCHEMA, [(1, "a")])
    ).isEmpty()


def test_benchmark_overlap_query_matches_reference_sql(spark, small_dir):
    overlap_df = queries.benchmark_overlap(spark, small_dir)
    assert_matches_sql(overlap_df, small_dir, duckdb_sql.BENCHMARK_OVERLAP)
    assert not overlap_df.filter("contaminated").isEmpty()
