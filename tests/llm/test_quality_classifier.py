from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.boosting import BoostingConfig, fit_forest
from martwright.llm.quality_classifier import (
    STATISTICS,
    score_quality,
    text_statistics,
    train_classifier,
)
from martwright.sources.datasets import load_table
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import physical_plan, collect_sorted_rows, fetch_sql_rows
from tests.support.frames import make_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_forest_learns_xor_feature_interaction():
    features = np.random.default_rng(1).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(int)
    forest = fit_forest(features[:2000], labels[:2000])
    assert (
        (forest.probabilities(features[2000:]) > 0.5) == labels[2000:]
    ).mean() > 0.96


def test_vectorized_traversal_matches_recursive_traversal():
    features = np.random.default_rng(2).integers(0, 6, size=(300, 3)).astype(float)
    forest = fit_forest(
        features,
        (features.sum(axis=1) > 7).astype(int),
        BoostingConfig(trees=7, depth=3),
    )

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaf[tree, node - 7]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + (
                2
                if row[forest.feature[tree, node]] > forest.threshold[tree, node]
                else 1
            ),
        )

    margins = np.array(
        [
            forest.base + sum(get_leaf_value(tree, row) for tree in range(7))
            for row in features
        ]
    )
    assert forest.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(STATISTICS, text_statistics(b"go go go go.\n\nAB #\nAB #"), strict=True)
    )
    expected = {
        "upper_share": 4 / 23,
        "symbol_share": 2 / 23,
        "top_word_share": 3 / 8,
        "doubled_word_share": 2 / 8,
    }
    expected |= {
        "words_per_line": 8 / 3,
        "repeated_line_share": 1 / 3,
        "finished_line_share": 1 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not any(text_statistics(b""))


def test_scores_unseen_and_edge_case_texts_without_shuffle(spark):
    docs_df = documents(spark, [prose(n) if n < 60 else junk(n) for n in range(100)])
    edge_case_labels = [(None, 1), (3, None), (4, 7), (500, 0), (5, 1)]
    forest = train_classifier(
        with_conflicting_columns(docs_df.union(docs_df), "label", "features"),
        make_df(
            spark,
            LABELS_SCHEMA,
            [(n, int(n < 60)) for n in range(100)] + edge_case_labels,
        ),
    )
    noisy_tail_text = prose(1) + " ### ".join(LONG_TEXT.split())
    texts = [
        prose(200),
        prose(200),
        LONG_TEXT,
        noisy_tail_text,
        *map(junk, range(200, 204)),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, texts), "score", "predicted"), forest
    )
    _, scores, predicted = zip(
        *collect_sorted_rows(scored_df.select("doc_id", "score", "predicted"))
    )

    assert predicted[:8] == (1, 1, 1, 0, 0, 0, 0, 0)
    assert (
        scores[0] == scores[1]
        and scores[8] == scores[9]
        and all(0 <= score <= 1 for score in scores)
    )
    assert predicted == tuple(int(score >= 0.3) for score in scores)
    assert scored_df.columns == [
        "doc_id",
        "text",
        "a.b c",
        "twice",
        "twice",
        "score",
        "predicted",
    ]
    assert "Exchange" not in physical_plan(scored_df)


@pytest.mark.parametrize(
    ("max_rows", "label", "base_odds"), [(5, 1, 6), (50, 0, 1 / 21), (50, None, 1)]
)
def test_training_respects_max_rows_and_handles_single_class_or_null_labels(
    spark, max_rows, label, base_odds
):
    docs_df = documents(spark, [prose(n, 10) for n in range(20)])
    forest = train_classifier(
        docs_df,
        make_df(spark, LABELS_SCHEMA, [(n, label) for n in range(20)]),
        max_rows=max_rows,
    )
    assert np.exp(forest.base) == pytest.approx(base_odds)
    assert score_quality(documents(spark, []), forest).isEmpty()


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = collect_sorted_rows(queries.quality_scores(spark, medium_dir))
    labels = dict(fetch_sql_rows(medium_dir, "SELECT doc_id, quality FROM labels"))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert len(is_correct) > 50 and np.mean(is_correct) > 0.97

    flipped_label = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    load_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = load_table(spark, medium_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.quality_scores(spark, str(tmp_path))) == scores
