"""Near-duplicate detection with SimHash (Charikar, 2002), comparing 64-bit fingerprints by Hamming distance."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, filterfalse, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm.columns import join_lookup
from martwright.llm.gray_index import group_neighbours
from martwright.llm.tasks import iter_slices, map_texts, ship_package, utf8_bytes
from martwright.operators.components import connected_components
from martwright.operators.frames import repartition_for_fanout
from martwright.operators.keys import number_rows
from martwright.sources.workspace import fresh_name, materialize

SEED = 42

_HASH_BATCH_SIZE = 1 << 16
_FINGERPRINT_BATCH_SIZE = 1 << 15
# Tasks emit each group as a star graph, and stars in the same component usually share their centre.
_STAR_PASSES = 4
_MAX_EQUAL_BLOCKS = 3


@dataclass(frozen=True)
class SimHashConfig:
    """Texts match if the fingerprints of their ``shingle_words``-grams differ in at most ``distance`` bits.

    The other two settings affect performance only. The 64 bits are split into ``distance + equal_blocks`` blocks,
    so matching fingerprints agree on at least ``equal_blocks`` blocks and share a bucket keyed on them. Buckets are
    indexed in runs of at most ``run_size`` fingerprints. Raising ``equal_blocks`` gives more, smaller buckets. It
    defaults to the lowest value at which a typical bucket fits in one run: 1 for up to about 67 million fingerprints.
    """

    shingle_words: int = 4
    distance: int = 4
    equal_blocks: int | None = None
    run_size: int = 16_384

    def __post_init__(self) -> None:
        equal_blocks = 1 if self.equal_blocks is None else self.equal_blocks
        if min(self.shingle_words, equal_blocks, self.run_size) < 1:
            raise ValueError(
                "shingle_words, equal_blocks and run_size must be at least 1"
            )
        if not 0 <= self.distance <= 64 - equal_blocks:
            raise ValueError(
                f"fingerprints cannot be searched at a distance of {self.distance} bits"
            )

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
        ``shingle_words`` words forms a single shingle, and a text with no words returns 0.
        """
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, start, None) for start in range(width)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
        )

    def bucket_masks(self, num_fingerprints: int) -> np.ndarray:
        """Return the bucket key bitmask for each hash table used to search ``num_fingerprints`` fingerprints."""

        def exceeds_run_size(equal_blocks: int) -> bool:
            return (
                num_fingerprints
                >> equal_blocks * (64 // (self.distance + equal_blocks))
                > self.run_size
            )

        equal_blocks = self.equal_blocks or next(
            filterfalse(exceeds_run_size, range(1, _MAX_EQUAL_BLOCKS)),
            _MAX_EQUAL_BLOCKS,
        )
        num_blocks = self.distance + equal_blocks
        masks = [
            (1 << 64 * (block + 1) // num_blocks) - (1 << 64 * block // num_blocks)
            for block in range(num_blocks)
        ]
        return np.array(
            list(map(sum, combinations(masks, equal_blocks))), np.uint64
        ).view(np.int64)


def gray_rank(fingerprint: Column) -> Column:
    """Return a fingerprint's rank in Gray code order, minus 2**63 so that it sorts as a signed integer."""

    def xor_shift(acc: Column, shift: Column) -> Column:
        return acc.bitwiseXOR(F.call_function("shiftrightunsigned", acc, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), fingerprint, xor_shift).bitwiseXOR(
        -(1 << 63)
    )


def _sorted_runs(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Split buckets into runs in Gray code order. Each run is a top-level index node that stores its common bits."""
    fingerprint = F.col("fingerprint")
    masks = config.bucket_masks(fingerprints.count())
    entries = fingerprints.select(
        fingerprint, F.posexplode(F.lit(masks)).alias("table", "mask")
    )
    bucket = fingerprint.bitwiseAND(F.col("mask")).alias("bucket")
    bucketed = entries.select(
        "table", bucket, gray_rank(fingerprint).alias("rank"), fingerprint
    )
    numbered = number_rows(bucketed, ["table", "bucket", "rank"], "number")
    common_mask = F.bitwise_not(
        F.bit_and(fingerprint).bitwiseXOR(F.bit_or(fingerprint))
    )
    runs = numbered.groupBy(
        "table", "bucket", F.floor(F.col("number") / config.run_size).alias("cut")
    ).agg(
        F.min("number").alias("run"),
        common_mask.alias("mask"),
        F.bit_and(fingerprint).alias("pattern"),
        F.sort_array(F.collect_list(F.struct("number", fingerprint)))[
            "fingerprint"
        ].alias("members"),
    )
    return materialize(runs.drop("cut"))


def _plan_searches(runs: DataFrame, distance: int) -> DataFrame:
    """Plan a search within each ``indexed`` run, plus one with the ``queries`` of each later run that may match it."""
    early = runs.alias("early")
    late = runs.alias("late")
    common_mask = F.col("early.mask").bitwiseAND(F.col("late.mask"))
    min_distance = F.bit_count(
        F.col("early.pattern").bitwiseXOR(F.col("late.pattern")).bitwiseAND(common_mask)
    )
    candidates = early.join(late, ["table", "bucket"]).filter(
        F.expr("early.run < late.run") & (min_distance <= distance)
    )
    run_pairs = candidates.select(
        F.col("early.run").alias("first"), F.col("late.run").alias("second")
    )
    members = run_pairs.withColumn("run", F.explode(F.array("first", "second"))).join(
        runs.select("run", "members"), "run"
    )
    across_runs = (
        repartition_for_fanout(members, "first", "second")
        .groupBy("first", "second")
        .agg(
            F.min_by("members", "run").alias("indexed"),
            F.max_by("members", "run").alias("queries"),
        )
    )
    within_runs = runs.filter(F.size("members") > 1).select(
        F.col("members").alias("indexed")
    )
    return across_runs.select("indexed", "queries").unionByName(
        within_runs, allowMissingColumns=True
    )


def _search_edges(
    searches: list[tuple[np.ndarray, ...]], distance: int
) -> pa.RecordBatch:
    """Execute a batch of searches and return edges linking each fingerprint to the minimum of its group."""
    runs, targets = [], []
    for search_runs in searches:
        targets += [len(runs)] if len(search_runs) == 1 else [-1, len(runs)]
        runs += search_runs
    fingerprints = np.concatenate(runs)
    sizes = np.array([len(run) for run in runs])
    groups = group_neighbours(
        fingerprints.view(np.uint64), sizes, np.array(targets), distance
    )
    group_min = fingerprints.copy()
    np.minimum.at(group_min, groups, fingerprints)
    has_edge = group_min[groups] != fingerprints
    return pa.record_batch(
        {"a": group_min[groups][has_edge], "b": fingerprints[has_edge]}
    )


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges (a, b), without self-loops, that have the same connected components as the near-duplicate graph."""
    ship_package(fingerprints.sparkSession)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                tuple(run.values.to_numpy() for run in row if run.is_valid)
                for row in zip(*batch.columns)
            )
            for searches in iter_slices(
                rows, lambda runs: sum(map(len, runs)), _FINGERPRINT_BATCH_SIZE
            ):
                yield _search_edges(searches, config.distance)

    return _plan_searches(
        _sorted_runs(fingerprints, config), config.distance
    ).mapInArrow(search_partition, "a bigint, b bigint")


def _compute_fingerprints(
    docs: DataFrame, config: SimHashConfig, text: str
) -> DataFrame:
    def fingerprint_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(map(config.fingerprint, texts), pa.int64())

    fingerprint = map_texts(
        docs.sparkSession, text, lambda: fingerprint_batch, "bigint"
    )
    return materialize(
        docs.select(
            "doc_id",
            F.xxhash64(utf8_bytes(text)).alias("digest"),
            fingerprint.alias("fingerprint"),
        )
    )


def _component_representatives(
    fingerprinted: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Map each distinct fingerprint to its component's representative row (``leader``): lowest id, nulls last."""
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min(sort_key).alias("leader"))
    )
    labels = connected_components(
        link_fingerprints(distinct, config), ordered_passes=_STAR_PASSES
    )
    linked = materialize(
        distinct.join(labels.toDF("fingerprint", "component"), "fingerprint")
    )
    representatives = linked.groupBy("component").agg(F.min("leader").alias("leader"))
    assignments = join_lookup(
        linked, {"component": F.col("component")}, representatives
    ).drop("component")
    return (
        distinct.unionByName(assignments)
        .groupBy("fingerprint")
        .agg(F.min("leader").alias("leader"))
    )


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig(), text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each input row.

    ``component_id`` is the lowest ``doc_id`` in the connected component, and is null only if all its ids are null.
    No match is missed and bucket sizes are not capped. Null and empty texts have fingerprint zero and are matched
    like any other. Texts are read once and never shuffled, and fingerprints are deduplicated before the search.
    """
    fingerprinted = _compute_fingerprints(docs, config, text)
    components = _component_representatives(fingerprinted, config).select(
        "fingerprint", F.col("leader.doc_id").alias("component_id")
    )
    joined = join_lookup(
        fingerprinted, {"fingerprint": F.col("fingerprint")}, components
    )
    return joined.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig(), text: str = "text"
) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping all columns of the row with the lowest ``doc_id``.

    Rows are identified by id and text, so unrelated texts that share an id are all kept, and duplicate rows are
    kept once.
    """
    fingerprinted = _compute_fingerprints(docs, config, text)
    doc_id_col = fresh_name("doc_id")
    digest_col = fresh_name("digest")
    row_num_col = fresh_name("copy")
    representatives = (
        _component_representatives(fingerprinted, config)
        .select("leader.doc_id", "leader.digest")
        .distinct()
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col(doc_id_col)) & (
        F.xxhash64(utf8_bytes(text)) == F.col(digest_col)
    )
    representative_docs = docs.join(
        materialize(representatives).toDF(doc_id_col, digest_col),
        is_representative,
        "left_semi",
    )
    if fingerprinted.groupBy("doc_id", "digest").count().filter("count > 1").isEmpty():
        return representative_docs
    dedup_window = Window.partitionBy("doc_id", F.xxhash64(utf8_bytes(text))).orderBy(
        F.xxhash64(F.struct("*").cast("string"))
    )
    return (
        representative_docs.withColumn(row_num_col, F.row_number().over(dedup_window))
        .filter(F.col(row_num_col) == 1)
        .drop(row_num_col)
    )
