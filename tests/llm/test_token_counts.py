from __future__ import annotations

from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from martwright.llm import queries
from martwright.llm.piece_model import parse_sentencepiece_model
from martwright.llm.token_counts import (
    WORD_PATTERN,
    ByteTokenCounter,
    TokenCounter,
    count_merges,
    count_tokens,
    parse_byte_ranks,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, physical_plan, fetch_sql_rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "   ",
        "▁",
        "\n",
        "\r",
        "the",
        "in",
        "ing",
        ");",
        "<s>",
        "é",
        "--",
        "12",
        "梦",
    ]
)


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_path(queries.COUNTING_MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(parse_sentencepiece_model(Path(path).read_bytes()))


def expected_token_counts(tokenizer, rows, limit):
    counts = [
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in rows
    ]
    return [(*row, row[2] > limit) for row in counts]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert count_merges("abcd", {"bc": 0, "ab": 1, "cd": 2}.get) == 1
    assert count_merges("abcd", {"bc": 3, "ab": 1, "cd": 2, "abcd": 4}.get) == 3
    assert count_merges("aaab", {"aa": 0, "ab": 1}.get) == 2
    assert count_merges("", {}.get) == 0


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=4
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter([text.encode() for text in texts]).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_counts_tokens_in_edge_case_and_long_documents(spark, path, library):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT, "a" * 200_000, " " * 50_000]
    counts_df = count_tokens(
        with_conflicting_columns(documents(spark, texts), "n_tokens"), path, limit=3
    )
    assert_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        expected_token_counts(library, enumerate(texts), 3),
    )
    assert physical_plan(counts_df).count(
        "over_texts("
    ) == 1 and "Exchange" not in physical_plan(counts_df)
    assert count_tokens(documents(spark, []), path).isEmpty()


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k.tiktoken", WORD_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", r"(\s?)\S+|\s+"),
    ],
)
def test_byte_level_bpe_counts_match_tiktoken(spark, name, pattern):
    path = queries.tokenizer_path(name)
    ranks = parse_byte_ranks(Path(path).read_bytes())
    tokenizer = Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT, "a" * 20_000]
    counts_df = count_tokens(documents(spark, texts), path, pattern=pattern)
    assert_rows(
        counts_df.drop("text"), expected_token_counts(tokenizer, enumerate(texts), 4096)
    )
    assert ByteTokenCounter(ranks, pattern)([b"", b""]).to_pylist() == [0, 0]


def test_rejects_unsupported_tokenizer_models():
    with pytest.raises(ValueError, match="lack a token for some byte"):
        parse_byte_ranks(b"YQ== 0\n")
    with pytest.raises(ValueError, match="is not a BPE model"):
        parse_sentencepiece_model(b"\x12\x02\x18\x01")


def test_token_counts_query_matches_sentencepiece(spark, small_dir, library):
    rows = fetch_sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    assert_rows(
        queries.token_counts(spark, small_dir),
        expected_token_counts(library, rows, 4096),
    )
