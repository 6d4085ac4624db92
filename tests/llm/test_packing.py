from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from martwright.llm.packing_plan import (
    exact_fit_combinations,
    plan_sequences,
    solve_repeats,
)
from martwright.llm.queries import END_ID, TRAINING_TOKENIZER, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.support.frames import make_df

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint"
COUNTS = st.integers(0, 9) | st.integers(0, 10**11)
HISTOGRAMS = st.lists(COUNTS, min_size=1, max_size=24).map(
    lambda counts: np.array([0, *counts])
)


def get_validated_sequence_lengths(placements, window):
    """Return the token count per sequence, asserting contiguous IDs and offsets and no window overflow."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )
    return list(sequence_lengths.values())


def test_exact_fit_combinations_match_brute_force():
    expected = [
        combo
        for combo in combinations_with_replacement(range(11, -1, -1), 3)
        if sum(combo) == 11
    ]
    assert sorted(exact_fit_combinations(11, 3)) == sorted(expected)


@settings(max_examples=100, deadline=None)
@given(HISTOGRAMS, st.integers(1, 4))
def test_repeats_are_optimal_and_plan_uses_each_piece_once(histogram, depth):
    capacity = len(histogram) - 1
    combinations = np.array(list(exact_fit_combinations(capacity, depth)))
    matrix = np.array(
        [np.bincount(combo, minlength=capacity + 1) for combo in combinations]
    ).T[1:]
    repeats = solve_repeats(combinations, histogram)
    neg_gradient = (
        matrix.T @ (histogram[1:] - matrix @ repeats) / max(histogram.max(), 1)
    )
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[repeats > 0]).max(initial=0) < 1e-5
    )

    used_counts = np.zeros_like(histogram)
    for piece_counts, n_repeats in plan_sequences(histogram, depth):
        assert sum(piece_counts.elements()) <= capacity and n_repeats > 0
        used_counts[list(piece_counts)] += (
            np.array(list(piece_counts.values())) * n_repeats
        )
    assert used_counts.tolist() == histogram.tolist()


def test_least_squares_finds_perfect_packing_missed_by_longest_first():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    assert plan_sequences(histogram) == [(Counter([4, 3, 3]), 100)]
    assert sum(pattern.repeats for pattern in plan_sequences(histogram, depth=1)) == 117


def test_sequences_contain_each_input_token_exactly_once(strained):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        prose(0, 3000),
        *(prose(n, n) for n in range(40)),
    ]
    docs_df = documents(strained, texts)
    duplicated_df = with_conflicting_columns(docs_df.union(docs_df), "length", "ids")
    packed_df = pack_pieces(
        split_into_pieces(
            duplicated_df, tokenizer_path(TRAINING_TOKENIZER), END_ID, window=64
        ),
        window=64,
    )

    token_counts, placements = Counter(), []
    for sequence_id, n_tokens, token_bytes, pieces in collect_sorted_rows(
        assemble_sequences(packed_df, window=64, pad_id=7)
    ):
        ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert ids[n_tokens:] == [7] * (64 - n_tokens)
        for offset, length, doc_id, start in map(dict.values, pieces):
            placements.append((sequence_id, offset, length))
            token_counts.update(
                (doc_id, pos, token)
                for pos, token in enumerate(ids[offset : offset + length], start)
            )
    assert token_counts == {
        (n, pos, token): 2
        for n, text in enumerate(texts)
        for pos, token in enumerate(library_ids(text))
    }
    assert np.mean(get_validated_sequence_lengths(placements, 64)) > 0.98 * 64


@pytest.mark.parametrize(
    ("pad_powers_of_two", "widths"), [(True, [8, 8, 8, 8]), (False, [1, 8, 4, 8])]
)
def test_padding_is_optional_for_power_of_two_lengths(spark, pad_powers_of_two, widths):
    rows = [(n, 0, size, n, 0) for n, size in enumerate([1, 3, 4, 8])]
    placements_df = make_df(
        spark, f"{PIECES_SCHEMA}, sequence_id bigint, offset bigint", rows
    )
    packed_df = placements_df.selectExpr(
        "*", "CAST(repeat('abcd', CAST(length AS int)) AS binary) AS ids"
    )
    sequences_df = assemble_sequences(
        packed_df, window=8, pad_powers_of_two=pad_powers_of_two
    )
    assert_rows(
        sequences_df.selectExpr("sequence_id", "length(ids) div 4"),
        list(enumerate(widths)),
    )


def test_coarse_packing_fits_window_and_is_independent_of_partitioning(spark):
    lengths = [*np.random.default_rng(1).integers(1, 101, 400).tolist(), *[33] * 200]
    base_df = make_df(
        spark, PIECES_SCHEMA, [(n, 0, size) for n, size in enumerate(lengths)]
    )
    pieces_df = with_conflicting_columns(base_df, "offset", "rank", "cells")
    original_rows, repartitioned_rows = (
        collect_sorted_rows(
            pack_pieces(df, window=100, resolution=7).select(
                "sequence_id", "offset", "length", "doc_id", "rank"
            )
        )
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert original_rows == repartitioned_rows and sum(
        get_validated_sequence_lengths([row[:3] for row in original_rows], 100)
    ) == sum(lengths)


def test_empty_input_returns_no_pieces_and_invalid_lengths_raise(spark):
    assert pack_pieces(queries.training_pieces(documents(spark, []))).isEmpty()
    with pytest.raises(ValueError, match="3 pieces do not have a length from 1 to 8"):
        pack_pieces(
            make_df(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            window=8,
        )


def test_packed_pieces_query_covers_all_documents_with_little_padding(spark, small_dir):
    pieces = collect_sorted_rows(queries.packed_pieces(spark, small_dir))
    expected = []
    for doc_id, text in sorted(
        fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    ):
        ids = np.array(library_ids(text), "<u4")
        chunks = {
            start: ids[start : start + 4096] for start in range(0, len(ids), 4096)
        }
        expected += [
            (doc_id, start, len(chunk), zlib.crc32(chunk), len(ids))
            for start, chunk in chunks.items()
        ]
    assert [piece[:5] for piece in pieces] == expected
    sequence_lengths = get_validated_sequence_lengths(
        [(*piece[5:], piece[2]) for piece in pieces], 4096
    )
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 4096 + 1


def test_packed_pieces_query_computes_checksums_from_assembled_sequences(
    spark, tmp_path, monkeypatch
):
    def assemble_zeroed_sequences(*args, **kwargs):
        sequences_df = assemble_sequences(*args, **kwargs)
        return sequences_df.selectExpr(
            "sequence_id",
            "n_tokens",
            "pieces",
            "unhex(repeat('00', length(ids))) AS ids",
        )

    documents(spark, [prose(1), prose(2)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    monkeypatch.setattr(
        queries, "assemble_sequences", assemble_zeroed_sequences, raising=False
    )
    pieces = collect_sorted_rows(
        queries.packed_pieces(spark, str(tmp_path)).select("length", "ids_crc32")
    )
    assert len(pieces) == 2 and all(
        checksum == zlib.crc32(bytes(4 * length)) for length, checksum in pieces
    )
