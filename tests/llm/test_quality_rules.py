from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.llm import queries
from martwright.llm.quality_rules import (
    REPORTED_METRICS,
    fit_vote_model,
    judge_quality,
    compute_text_metrics,
)
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import (
    assert_rows,
    physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.frames import make_df


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_long_texts(spark):
    rng = random.Random(3)
    distinct_words = [f"w{index}" for index in range(75)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "spam " * 40_000,
        "#" * 200_000,
    ]
    texts += ["".join(rng.choices("ab \n", k=60)) for _ in range(60)]
    texts += [" ".join((distinct_words * 2)[:size]) for size in (49, 50, 100, 101)]
    result_df = judge_quality(
        with_conflicting_columns(
            documents(spark, texts), "n_words", "kept", "words", "c0"
        )
    )
    expected = [(doc_id, *base_counts(text)) for doc_id, text in enumerate(texts)]
    assert_rows(result_df.select("doc_id", *REPORTED_METRICS, "base_failed"), expected)
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert result_df.filter(
        "base_failed AND kept OR kept IS NULL OR words <> 'mine'"
    ).isEmpty()


def test_trigram_hash_collisions_are_not_counted_as_repeats(spark):
    words_df = spark.range(300_000).select(F.hex(F.xxhash64("id")).alias("word"))
    hash_groups_df = words_df.groupBy(F.hash(F.lit("x"), F.lit("y"), "word")).agg(
        F.collect_list("word").alias("words")
    )
    first, second = hash_groups_df.filter("size(words) = 2").first()["words"]
    texts = [f"x y {first} x y {second}", f"x y {first} x y {second} x y {first}"]
    assert_rows(
        documents(spark, texts).select(
            "doc_id", compute_text_metrics("text")["n_repeat_words"]
        ),
        [(0, 0), (1, 6)],
    )


def test_text_metrics_match_hand_computed_values(spark):
    text = 'Just 12 words  -- or "SO." \r\nand a2 3b  4 \n\nthe end ! ) '
    metrics_df = (
        documents(spark, [text])
        .select(compute_text_metrics("text").alias("counts"))
        .select("counts.*")
    )
    actual_df = metrics_df.select(
        "n_lines",
        "n_finished_lines",
        "n_capitals",
        "n_non_letters",
        "n_letterless_words",
    )
    assert_rows(actual_df, [(3, 2, 3, 12, 5)])


def test_text_metrics_require_no_python_udf_or_shuffle(spark, small_dir):
    metrics_df = spark.read.parquet(f"{small_dir}/documents.parquet").select(
        compute_text_metrics("text")
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(metrics_df))


def test_vote_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(7)
    sensitivities = (0.98, 0.95, 0.9, 0.7, 0.6)
    specificities = (0.9, 0.6, 0.85, 0.8, 0.55)

    def simulate_votes(label):
        accuracies = sensitivities if label > 0 else specificities
        return [
            0 if rng.random() < 0.2 else label if rng.random() < accuracy else -label
            for accuracy in accuracies
        ]

    rows = [simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)]
    model = fit_vote_model(make_df(spark, "a int, b int, c int, d int, e int", rows))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.on_good == pytest.approx(
        sensitivities, abs=0.03
    ) and model.on_bad == pytest.approx(specificities, abs=0.03)


def test_rejects_junk_but_keeps_documents_failing_one_rule(spark):
    texts_without_periods = [prose(seed).replace(".", "") for seed in range(300, 310)]
    texts = [*map(prose, range(150)), *texts_without_periods, *map(junk, range(40))]
    verdicts = collect_sorted_rows(
        judge_quality(documents(spark, texts), keep_text=False).select(
            "doc_id", "kept", "objections"
        )
    )
    assert [kept for _, kept, _ in verdicts] == [True] * 160 + [False] * 40
    assert verdicts[150][2] == ["finished_lines"] and "symbols" in verdicts[160][2]


@pytest.mark.parametrize(
    ("clean", "copies_of_junk"), [(0, 0), (1, 0), (40, 0), (40, 40), (0, 5)]
)
def test_verdicts_are_robust_to_class_imbalance(spark, clean, copies_of_junk):
    result_df = judge_quality(
        documents(spark, [*map(prose, range(clean)), *[junk(1)] * copies_of_junk])
    )
    assert_rows(
        result_df.select("doc_id", "kept"),
        [(n, n < clean) for n in range(clean + copies_of_junk)],
    )


def test_quality_verdicts_query_matches_reference_counts_and_labels(spark, medium_dir):
    verdicts = collect_sorted_rows(queries.quality_verdicts(spark, medium_dir))
    doc_rows = sorted(fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents"))
    assert [row[:7] for row in verdicts] == [
        (doc_id, *base_counts(text)) for doc_id, text in doc_rows
    ]
    labels = dict(fetch_sql_rows(medium_dir, "SELECT doc_id, quality FROM labels"))
    is_correct = [
        row[7] == labels[row[0]] for row in verdicts if row[0] in labels and not row[6]
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) > 300
