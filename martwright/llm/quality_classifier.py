"""Score document quality with gradient-boosted trees, using only text statistics as features."""

from __future__ import annotations

import math
import operator
import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.boosting import BoostingConfig, TreeEnsemble, fit_forest
from martwright.llm.columns import with_struct_fields
from martwright.llm.tasks import map_texts

_BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#*$%&|<>@^~=+\\/_",
    "bracket": b"()[]{}\"'",
    "non_ascii": bytes(range(128, 256)),
}
_IN_CLASS = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')

STATISTICS = (
    *(f"{name}_share" for name in _BYTE_CLASSES),
    "byte_entropy",
    "log_words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "repeated_triple_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)


def text_statistics(text: bytes) -> list[float]:
    """Compute the ``STATISTICS`` features over the full text. They need no word list, so they are language-agnostic."""
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_counts = Counter(words)
    length_counts = Counter(map(len, words))
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    n_trigrams = max(len(words) - 2, 0)
    return [
        *(_IN_CLASS * byte_freqs).sum(axis=1),
        -(nonzero_freqs * np.log2(nonzero_freqs)).sum(),
        math.log1p(len(words)),
        sum(length * count for length, count in length_counts.items()) / n_words,
        max(length_counts, default=0),
        (length_counts[1] + length_counts[2] + length_counts[3]) / n_words,
        len(word_counts) / n_words,
        max(word_counts.values(), default=0) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (n_trigrams - len(set(zip(words, words[1:], words[2:])))) / n_words,
        len(words) / n_lines,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / n_lines,
    ]


def _extract_features(texts: list[bytes]) -> np.ndarray:
    return np.array([text_statistics(text) for text in texts])


def _extract_packed_features(texts: list[bytes]) -> pa.Array:
    return pa.array([row.tobytes() for row in _extract_features(texts)], pa.binary())


def _sample_by_hash(df: DataFrame, size: int, *key_cols: str) -> DataFrame:
    """Return the ``size`` rows with the lowest key hashes. Prefilter so that tasks transfer few extra rows."""
    hash_fraction = F.pmod(F.xxhash64(*key_cols), F.lit(1 << 52)) / (1 << 52)
    return (
        df.filter(hash_fraction * df.count() < 1.1 * size + 100)
        .orderBy(hash_fraction, *key_cols)
        .limit(size)
    )


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
    text: str = "text",
) -> TreeEnsemble:
    """Train a binary text classifier on a deterministic sample of at most ``max_rows`` labelled documents.

    The sample is drawn from ``labels`` and broadcast, so the corpus is scanned once and never shuffled. Labels that
    are null, are not 0 or 1, or match no document are ignored. Examples are deduplicated by ``doc_id``, using the
    minimum label and a deterministically chosen text. With no training examples, every score is 0.5.
    """
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    sample = _sample_by_hash(
        valid_labels.groupBy("doc_id").agg(F.min(label).cast("int").alias("label")),
        max_rows,
        "doc_id",
    )
    labelled = docs.select("doc_id", F.col(text).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    featurized = labelled.withColumn(
        "features",
        map_texts(
            docs.sparkSession, "text", lambda: _extract_packed_features, "binary"
        ),
    )
    examples = (
        featurized.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(b"".join(examples["features"].to_pylist())).reshape(
        -1, len(STATISTICS)
    )
    return fit_forest(features, examples["label"].to_numpy(), config)


def score_quality(
    docs: DataFrame, model: TreeEnsemble, threshold: float = 0.3, text: str = "text"
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    Runs in a single pass with no shuffle. Null and empty texts are scored with all-zero features, and identical
    texts get identical scores.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(model.probabilities(_extract_features(texts)))

    score = map_texts(docs.sparkSession, text, lambda: score_batch, "double")
    return with_struct_fields(
        docs,
        F.struct(
            score.alias("score"), (score >= threshold).cast("int").alias("predicted")
        ),
    )
