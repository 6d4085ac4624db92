"""CLI for the corpus operators. Tables are Parquet, and each OUTPUT is a directory that must not already exist."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martwright.commands import CommandLine
from martwright.llm import (
    decontamination,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    url_filter,
    warc,
)

main = CommandLine(
    "martwright.llm", "Training data for language models on Apache Spark."
)
command = main.command


@command
def judge_urls(
    spark: SparkSession, pages: str, rules: str, output: str, default: str = "allow"
) -> None:
    """Mark each page's URL as allowed or blocked. RULES is a table with host, path and verdict columns."""
    url_filter.apply_url_rules(
        spark.read.parquet(pages), spark.read.parquet(rules), default
    ).write.parquet(output)


@command
def write_warc(
    spark: SparkSession, pages: str, output: str, captured_at: datetime | None = None
) -> DataFrame:
    """Write a table with page_id, url and html columns to WARC archives, deduplicating payloads."""
    return warc.write_archives(spark.read.parquet(pages), output, captured_at)


@command
def salvage_warc(spark: SparkSession, archives: str, output: str) -> DataFrame:
    """Read a directory of WARC archives into OUTPUT/records, and log corrupt byte ranges to OUTPUT/gaps."""
    records, gaps = warc.read_archives(spark, archives)
    records.write.parquet(f"{output}/records")
    gaps.write.parquet(f"{output}/gaps")
    return gaps


@command
def scan_licenses(
    spark: SparkSession, files: str, output: str, threshold: float = 0.6
) -> None:
    """Detect the declared or inherited licence of each file in a table with path and text columns."""
    licenses.scan_licenses(
        spark.read.parquet(files), threshold=threshold
    ).write.parquet(output)


@command
def judge_quality(
    spark: SparkSession, docs: str, output: str, threshold: float = 0.5
) -> None:
    """Evaluate each document by combining the votes of the quality rules."""
    quality_rules.judge_quality(
        spark.read.parquet(docs), threshold=threshold
    ).write.parquet(output)


@command
def score_quality(
    spark: SparkSession, docs: str, labels: str, output: str, threshold: float = 0.3
) -> None:
    """Train a classifier on LABELS, a table with doc_id and quality columns, and score each document."""
    corpus = spark.read.parquet(docs)
    model = quality_classifier.train_classifier(corpus, spark.read.parquet(labels))
    quality_classifier.score_quality(corpus, model, threshold).write.parquet(output)


@command
def drop_near_duplicates(
    spark: SparkSession, docs: str, output: str, distance: int = 4
) -> None:
    """Remove exact and near duplicates, keeping one document per cluster."""
    simhash.drop_near_duplicates(
        spark.read.parquet(docs), simhash.SimHashConfig(distance=distance)
    ).write.parquet(output)


@command
def find_contamination(
    spark: SparkSession, docs: str, benchmark: str, output: str, window: int = 10
) -> None:
    """Flag word spans in each document that match BENCHMARK, a table with item_id and text columns."""
    result_df = decontamination.find_contamination(
        spark.read.parquet(docs), spark.read.parquet(benchmark), window
    )
    result_df.write.parquet(output)


@command
def count_tokens(
    spark: SparkSession, docs: str, model: str, output: str, limit: int = 4096
) -> None:
    """Count the tokens in each document using MODEL, a SentencePiece model or a .tiktoken file."""
    token_counts.count_tokens(spark.read.parquet(docs), model, limit).write.parquet(
        output
    )


@command
def write_tokens(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    output: str,
    window: int = 4096,
) -> None:
    """Write the token ids of all documents, in order, to Arrow files as sequences of WINDOW tokens."""
    token_files.write_token_files(
        spark.read.parquet(docs), output, tokenizer, end_id, window
    )


@command
def pack(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    output: str,
    window: int = 4096,
) -> None:
    """Pack documents into padded sequences of WINDOW tokens, splitting only documents that exceed that length."""
    pieces = packing.split_into_pieces(
        spark.read.parquet(docs), tokenizer, end_id, window
    )
    packing.assemble_sequences(
        packing.pack_pieces(pieces, window), window
    ).write.parquet(output)
