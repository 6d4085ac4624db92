from __future__ import annotations

import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import queries
from martwright.llm.encoding import encoder_for
from martwright.llm.queries import END_ID, TRAINING_TOKENIZER, tokenizer_path
from martwright.llm.token_files import TokenShard, read_token_files, write_token_files
from martwright.llm.word_cache import PackedWordCache, WordCache
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    library_ids,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, fetch_sql_rows
from tests.support.frames import make_df

FRAGMENTS = st.sampled_from(
    [
        *" \n\x0b.,'?é\u0301İΣ\u00a0\u0958",
        "the",
        "Word",
        "'s",
        "'ll",
        "42",
        "<|endoftext|>",
    ]
)


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module", params=[TRAINING_TOKENIZER, "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, encoder_for(Path(tokenizer_path(request.param)).read_bytes())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1, max_size=4
    )
)
def test_encoder_matches_reference_tokenizer(named_encoder, texts):
    tokenizer_name, encoder = named_encoder
    ids, offsets = encoder.encode([text.encode() for text in texts], END_ID)
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        library_ids(text, tokenizer_name) for text in texts
    ]


def test_word_cache_retains_frequent_words_and_evicts_rare_words():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), capacity=8
    )
    for suffix in [*range(50), 0]:
        words = [b"the", b"rare%d" % suffix, b"the"]
        values, indices = cache.look_up(pa.array(words))
        assert [values[index] for index in indices] == list(map(len, words))
    assert (cache_misses.count(b"the"), cache_misses.count(b"rare0")) == (1, 2)


def test_round_trip_preserves_document_order_and_supports_indexed_access(
    spark, tmp_path
):
    rows = [
        (None, "no id"),
        *(
            (3 * n - 9, text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, *map(prose, range(30))])
        ),
    ]
    rows += [(1000, "twice")] * 2
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, rows[::-1]), "origin", "start", "ids"
    )
    manifest_df = write_token_files(
        docs_df,
        str(tmp_path),
        tokenizer_path(TRAINING_TOKENIZER),
        END_ID,
        sequence_length=16,
    )

    ids_per_doc = [library_ids(text) for _, text in rows]
    start_offsets = accumulate(map(len, ids_per_doc), initial=0)
    expected = [
        (doc_id, start, len(ids), packed(ids))
        for (doc_id, _), start, ids in zip(rows, start_offsets, ids_per_doc)
    ]
    assert_rows(read_token_files(spark, str(tmp_path)), expected)

    shards = [TokenShard(str(path)) for path in sorted(tmp_path.glob("*.arrow"))]
    assert len(shards) > 1
    assert list(map(len, shards)) == [
        row.n_sequences for row in manifest_df.orderBy("shard").collect()
    ]
    allocated_before = pa.total_allocated_bytes()
    sequences = [shard[index] for shard in shards for index in range(len(shard))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 16 and ids.type == pa.uint16()
        for ids, mask in sequences
    )
    assert [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ] == sum(ids_per_doc, [])


def test_round_trip_supports_multi_batch_documents_and_32_bit_ids(spark, tmp_path):
    docs_df = documents(spark, ["first", "a b " * 1_200_000, "last"])
    write_token_files(
        docs_df, str(tmp_path), tokenizer_path(TRAINING_TOKENIZER), end_id=70_000
    )
    first_ids, pair_ids, last_ids = (
        library_ids(text, end_id=70_000) for text in ("first", "a b", "last")
    )
    expected = [
        packed(first_ids),
        packed(pair_ids[:-1]) * 1_200_000 + packed(pair_ids[-1:]),
        packed(last_ids),
    ]
    assert_rows(
        read_token_files(spark, str(tmp_path)).select("doc_id", "ids"),
        enumerate(expected),
    )


def test_empty_input_writes_no_shards(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(TRAINING_TOKENIZER), END_ID
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.arrow")
    )


def test_query_matches_reference_tokenizer(spark, small_dir):
    doc_ids, texts = zip(
        *sorted(fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents"))
    )
    ids_per_doc = list(map(library_ids, texts))
    expected = zip(
        doc_ids,
        accumulate(map(len, ids_per_doc), initial=0),
        map(len, ids_per_doc),
        map(zlib.crc32, map(packed, ids_per_doc)),
    )
    assert_rows(queries.token_file_round_trip(spark, small_dir), expected)


def test_packed_cache_respects_capacity_and_retains_frequent_words():
    cache_misses, long_word = [], b"x" * 100
    cache = PackedWordCache(
        lambda words: cache_misses.extend(words) or [word[1:] for word in words],
        capacity=8,
    )
    for batch_index in range(20):
        words = [b"%d-%d" % (batch_index, n) for n in range(batch_index % 7)] + [
            b"the",
            long_word,
            b"a",
            b"the",
        ] * bool(batch_index % 5)
        values, indices = cache.look_up(pa.array(words, pa.large_binary()))
        assert values.take(indices).to_pylist() == [word[1:] for word in words]
        assert len(cache) <= 8
    assert (
        cache_misses.count(b"the"),
        cache_misses.count(b"a"),
        cache_misses.count(long_word),
    ) == (1, 1, 16)
