from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm import queries
from martwright.llm.gray_index import build_levels, group_neighbours
from martwright.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
    gray_rank,
    link_fingerprints,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    lower,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.support.frames import make_df


def fingerprint(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def brute_force_clusters(fingerprints, max_distance):
    pairs = (
        (a, b)
        for a in range(len(fingerprints))
        for b in range(a)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(range(len(fingerprints)), pairs)


def generate_similar_fingerprints(seed, count):
    """Generate distinct fingerprints, mostly by flipping a few bits of earlier ones to create chains and near misses."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    for _ in range(count):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.1
            else rng.choice(fingerprints) ^ flip_mask
        )
    return list(dict.fromkeys(fingerprints))


def expected_rows(rows):
    doc_ids, texts = zip(*sorted(rows, key=lambda row: row[0]))
    fingerprints = list(map(fingerprint, texts))
    return zip(
        doc_ids,
        (f"{fp:016x}" for fp in fingerprints),
        (doc_ids[root] for root in brute_force_clusters(fingerprints, 4)),
    )


@settings(max_examples=40, deadline=None)
@given(st.integers(0, 2**32), st.integers(0, 300), st.integers(0, 7))
def test_index_clusters_match_brute_force(seed, count, max_distance):
    fingerprints = sorted(generate_similar_fingerprints(seed, count))
    clusters = group_neighbours(
        np.array(fingerprints, np.uint64),
        np.array([len(fingerprints)]),
        np.array([0]),
        max_distance,
    )
    assert clusters.tolist() == brute_force_clusters(fingerprints, max_distance)


def test_each_bit_is_stored_once_per_root_to_leaf_path():
    fingerprints = np.array(sorted(generate_similar_fingerprints(1, 100)), np.uint64)
    levels = build_levels(fingerprints, np.array([len(fingerprints)]))
    for leaf, fp in enumerate(fingerprints):
        path = [
            (level, np.searchsorted(level.first_leaf, leaf, side="right") - 1)
            for level in levels
        ]
        assert sum(int(level.mask[node]) for level, node in path) == 2**64 - 1
        assert (
            sum(int(level.mask[node] & level.pattern[node]) for level, node in path)
            == fp
        )


def test_links_dense_cluster_without_enumerating_pairs():
    ranks = np.arange(1 << 15, dtype=np.uint64)
    assert not group_neighbours(
        ranks ^ ranks >> 1, np.array([len(ranks)]), np.array([0]), 4
    ).any()


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    patterns_df = (
        spark.range(64)
        .select(F.shiftleft("id", 58).alias("bits"))
        .orderBy(gray_rank(F.col("bits")))
    )
    assert [row.bits >> 58 & 63 for row in patterns_df.collect()] == [
        rank ^ rank >> 1 for rank in range(64)
    ]


@pytest.mark.parametrize(
    "search",
    [
        SimHashConfig(),
        SimHashConfig(run_size=7),
        SimHashConfig(distance=3, equal_blocks=2, run_size=40),
    ],
)
def test_components_match_brute_force_across_bucket_configs(strained, search):
    fingerprints = list(
        dict.fromkeys(
            generate_similar_fingerprints(2, 500) + [n << 20 for n in range(256)]
        )
    )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_sorted_rows(
        link_fingerprints(
            make_df(
                strained, "fingerprint bigint", [(fp,) for fp in signed_fingerprints]
            ),
            search,
        )
    )
    positions = {fp: index for index, fp in enumerate(signed_fingerprints)}
    components = find_connected_components(
        range(len(fingerprints)), ((positions[a], positions[b]) for a, b in edges)
    )
    assert components == brute_force_clusters(fingerprints, search.distance)


def test_hash_table_count_grows_with_corpus_size():
    assert [
        len(SimHashConfig().bucket_masks(size)) for size in (0, 10**7, 10**9, 10**11)
    ] == [5, 5, 15, 35]


def test_clusters_edge_case_texts_duplicates_and_edit_chains(strained):
    words = prose(5, 600).split()
    edit_chain = [" ".join(words[start : start + 300]) for start in range(0, 300, 2)]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        LONG_TEXT,
        f"{LONG_TEXT} more",
        "ONE",
        *[prose(6)] * 80,
    ]
    rows = [
        *zip(random.Random(1).sample(range(-500, 500), len(texts)), texts),
        (700, "twice"),
        (700, "twice"),
    ]
    docs_df = with_conflicting_columns(
        make_df(strained, DOCS_SCHEMA, rows), "fingerprint", "digest", "component_id"
    )
    assert_rows(find_near_duplicates(docs_df), expected_rows(rows))


def test_deduplication_keeps_one_row_per_cluster(spark):
    first, second, third, fourth = map(prose, range(4))
    rows = [
        (5, first),
        (3, first.replace(" ", "  ")),
        (None, first),
        (3, second),
        (8, third),
        (8, third),
    ]
    rows += [(None, fourth), (None, fourth), (10, None), (11, " ")]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows), "fingerprint", "digest", "leader"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[1], (3, second), (8, third), (None, fourth), (10, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    expected = list(
        expected_rows(fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents"))
    )
    assert_rows(queries.near_duplicates(spark, medium_dir), expected)
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
