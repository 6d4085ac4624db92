"""Queries that run the corpus operators on a dataset folder's tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.boosting import TreeEnsemble
from martwright.llm.decontamination import find_contamination
from martwright.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    split_sequences,
)
from martwright.llm.quality_classifier import score_quality, train_classifier
from martwright.llm.quality_rules import judge_quality
from martwright.llm.simhash import find_near_duplicates
from martwright.llm.token_counts import count_tokens
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.url_filter import apply_url_rules
from martwright.llm.warc import read_archives, write_archives
from martwright.sources.datasets import literal_table, load_table
from martwright.sources.workspace import new_scratch_path

COUNTING_MODEL = "piece_bpe_32k.model"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{folder}/{name}"


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def quality_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Train the quality classifier on a dataset's labelled documents, excluding the holdout set."""
    labels = load_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_classifier(load_table(spark, data_dir, "documents"), labels)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in a training sequence, each with its token ids."""
    return split_into_pieces(docs, tokenizer_path(TRAINING_TOKENIZER), END_ID)


def sequence_pieces(docs: DataFrame) -> DataFrame:
    """Build the training sequences and return each packed piece with its padding and a checksum of its token ids."""
    sequences = assemble_sequences(
        pack_pieces(training_pieces(docs)), pad_powers_of_two=False, keep=["doc_tokens"]
    )
    return split_sequences(sequences).withColumn("ids_crc32", F.crc32("ids"))


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(_load_texts(spark, data_dir), quality_model(spark, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, along with the matching rule."""
    rules = literal_table(spark, URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(load_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the training sequence length."""
    return count_tokens(
        _load_texts(spark, data_dir), tokenizer_path(COUNTING_MODEL)
    ).drop("text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it passes the rule-based quality filter."""
    results = judge_quality(_load_texts(spark, data_dir), keep_text=False)
    return results.withColumn("objections", F.array_join("objections", ","))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each record's metadata."""
    folder = new_scratch_path(spark, "warc")
    write_archives(load_table(spark, data_dir, "pages"), folder)
    records, gaps = read_archives(spark, folder, with_payloads=False)
    if gap := gaps.first():
        raise OSError(f"an archive was damaged as soon as it was written: {gap}")
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words in each document that overlap benchmark items, and a digest of the item ids."""
    contamination = find_contamination(
        _load_texts(spark, data_dir), load_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to Arrow files, read them back and return each document's metadata."""
    folder = new_scratch_path(spark, "tokens")
    write_token_files(
        _load_texts(spark, data_dir), folder, tokenizer_path(TRAINING_TOKENIZER), END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, unpack them and return each piece's metadata."""
    return sequence_pieces(_load_texts(spark, data_dir)).select(*PIECE_COLUMNS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its cluster of exact and near duplicates."""
    return find_near_duplicates(_load_texts(spark, data_dir))
