from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCS_SCHEMA,
    LONG_TEXT,
    documents,
    junk,
    library_ids,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.frames import make_df

BENCHMARK_TEXT = prose(500, 20)
CLEAN_TEXTS = [*map(prose, range(60)), LONG_TEXT]
TEXTS = [
    *CLEAN_TEXTS,
    *map(junk, range(100, 124)),
    None,
    "Too short.",
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].replace(" ", "  "),
    f"{LONG_TEXT} Nearly.",
    f"{prose(600)} {BENCHMARK_TEXT}",
]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(spark, TEXTS).selectExpr(
            "*", "CAST(NULL AS string) AS lang"
        ),
        "labels": make_df(
            spark,
            "doc_id bigint, quality int",
            [(n, int(n < len(CLEAN_TEXTS))) for n in range(85)],
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_packs_only_clean_documents_without_truncation(spark, corpus_dir):
    tokens_by_doc = {}
    for doc_id, _, ids in collect_sorted_rows(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "start", "ids")
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(np.frombuffer(ids, "<u4").tolist())
    assert tokens_by_doc == {
        doc_id: library_ids(text) for doc_id, text in enumerate(CLEAN_TEXTS)
    }


@pytest.mark.parametrize(
    ("texts", "widths"), [([prose(1, 20), prose(2, 30), None], [4096]), ([None], [1])]
)
def test_packing_stage_returns_complete_padded_sequences(spark, texts, widths):
    pieces_df = corpus_pipeline.pack_sequences(spark, documents(spark, texts), "")
    sequences = {}
    for sequence_id, offset, doc_id, ids, padding in collect_sorted_rows(
        pieces_df["sequence_id", "offset", "doc_id", "ids", "padding"]
    ):
        sequence = sequences.setdefault(sequence_id, [])
        assert offset == len(sequence) and not any(padding)
        assert np.frombuffer(ids, "<u4").tolist() == library_ids(texts[doc_id])
        sequence.extend(np.frombuffer(ids + padding, "<u4"))
    assert list(map(len, sequences.values())) == widths


def test_failed_build_resumes_and_reports_dropped_documents(
    spark, corpus_dir, tmp_path, monkeypatch
):
    def make_filter_stage(limit):
        return lambda spark, docs, sf_dir: docs.filter(f"doc_id < {limit}")

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 50, 'stopped while writing') IS NULL")

    target_dir = str(tmp_path)
    last_id = len(TEXTS) - 1
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(last_id)), ("second", failing_stage)],
    )
    with pytest.raises(Exception, match="stopped while writing"):
        corpus_pipeline.build_corpus(spark, corpus_dir, target_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage(last_id - 2))],
    )
    corpus_df = corpus_pipeline.build_corpus(spark, corpus_dir, target_dir)
    assert_rows(
        corpus_df.select("doc_id"), [(doc_id,) for doc_id in range(last_id - 2)]
    )
    dropped_df = corpus_pipeline.dropped_documents(spark, corpus_dir, target_dir)
    assert_rows(
        dropped_df,
        [(last_id - 2, "second"), (last_id - 1, "second"), (last_id, "first")],
    )


def test_rejects_target_built_from_different_dataset(
    spark, corpus_dir, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("all", lambda spark, docs, sf_dir: docs)]
    )
    corpus_pipeline.build_corpus(spark, corpus_dir, str(tmp_path))
    with pytest.raises(ValueError, match="holds the corpus of"):
        corpus_pipeline.build_corpus(spark, small_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 1, 1, 2, 4]),
        ("quality_classifier", [None, 1, 1, 2, 4]),
        ("simhash_near_dedup", [None, 1, 3, 4, 5]),
        ("benchmark_decontamination", [None, 1, 1, 2, 3, 5, 6]),
        ("packing", [None, 1, 1, 2, 3, 4, 5, 6]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, corpus_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, prose(700)),
        (1, prose(701)),
        (1, prose(701)),
        (2, prose(701)),
        (3, junk(704)),
        (4, TEXTS[-1]),
    ]
    conflicting_cols = (
        "kept",
        "n_words",
        "score",
        "predicted",
        "fingerprint",
        "contaminated",
        "spans",
        "column_0",
        "offset",
    )
    docs_df = with_conflicting_columns(
        make_df(spark, DOCS_SCHEMA, [*rows, (5, None), (6, "")]), *conflicting_cols
    )
    result_df = stage(spark, docs_df, corpus_dir)

    # Exclude empty texts for the classifier, since their predictions depend on the training data.
    actual_df = (
        result_df.filter("text <> ''") if name == "quality_classifier" else result_df
    )
    if name == "packing":
        assert_rows(actual_df.select("doc_id"), [(doc_id,) for doc_id in kept])
    else:
        assert result_df.columns == docs_df.columns
        assert_rows(
            actual_df.select("doc_id", *conflicting_cols),
            [(doc_id, *["mine"] * len(conflicting_cols)) for doc_id in kept],
        )
    assert stage(spark, documents(spark, []), corpus_dir).isEmpty()
