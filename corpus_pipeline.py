"""Corpus pipeline: quality rules, quality classifier, near-deduplication, decontamination and sequence packing.

Each stage takes a session, the previous stage's output and the dataset directory. Filter stages return the passing
rows with their columns unchanged. Null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import find_contamination
from martwright.llm.quality_classifier import score_quality
from martwright.llm.quality_rules import judge_quality
from martwright.llm.queries import PIECE_COLUMNS, quality_model, sequence_pieces
from martwright.llm.simhash import drop_near_duplicates
from martwright.operators.frames import union_all
from martwright.sources.datasets import load_table
from martwright.sources.store import TableStore
from martwright.sources.workspace import new_scratch_path


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter on an operator's output, temporarily aliasing input columns so the operator cannot overwrite them."""
    temp_names = [
        name if name == "text" else f"column_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*temp_names))
        .filter(condition)
        .select(*temp_names)
        .toDF(*docs.columns)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short (including null or empty), too repetitive or voted low quality by the rules."""
    return _filter_by_operator(docs, judge_quality, F.col("kept"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, keep all documents.

    The classifier is trained on the unfiltered labelled documents, since few negative examples pass the rules.
    """
    model = quality_model(spark, sf_dir)
    return _filter_by_operator(
        docs, lambda df: score_quality(df, model), F.col("predicted") == 1
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or a shorter item in full."""
    benchmark = load_table(spark, sf_dir, "benchmark")
    return _filter_by_operator(
        docs, lambda df: find_contamination(df, benchmark), ~F.col("contaminated")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences: one row per piece with its position, ``ids`` and trailing ``padding``."""
    return sequence_pieces(docs).select(*PIECE_COLUMNS, "ids", "padding")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def build_corpus(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the final stage's output.

    Each stage's output is checkpointed under the stage name as a Parquet table in the ``target`` store, then read
    back by the next stage. A restarted job resumes after the last completed stage, so the dataset must not change
    between runs. Raises ``ValueError`` if the target was initialised with a different dataset.
    """
    store = TableStore(spark, target)
    dataset = str(sf_dir).rstrip("/")
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with store.transaction() as transaction:
            if (
                stored_dataset := transaction.progress.setdefault("dataset", dataset)
            ) != dataset:
                raise ValueError(f"{target} holds the corpus of {stored_dataset}")
            if name not in transaction:
                transaction.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def dropped_documents(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Return each ``doc_id`` missing from a completed corpus with its ``dropped_by`` stage. Only ids are read.

    Rows with the same id (including null) count as one document, attributed to the stage that drops its last row.
    """
    stage_names = [name for name, _ in STAGES]
    snapshot = TableStore(spark, target).snapshot()
    tables = [load_table(spark, sf_dir, "documents"), *map(snapshot.read, stage_names)]
    progress_df = union_all(
        df.select("doc_id", F.lit(n_passed).alias("passed"))
        for n_passed, df in enumerate(tables)
    )
    status_df = progress_df.groupBy("doc_id").agg(
        F.get(F.lit(stage_names), F.max("passed")).alias("dropped_by")
    )
    return status_df.filter("dropped_by IS NOT NULL")


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a dataset's corpus under a new path in the shared scratch directory."""
    return build_corpus(spark, sf_dir, new_scratch_path(spark, "corpus"))
