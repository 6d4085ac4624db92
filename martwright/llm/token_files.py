"""Store token ids in Arrow IPC files as fixed-length sequences, for zero-copy random access during training.

A folder holds ``shard-*.arrow`` files and a Parquet table ``manifest``, written last, with one row per shard. Read
in filename order, the shards hold the token ids of all documents in ascending ``doc_id`` order. The shard schema is:

- ``input_ids``: a fixed-size list of uint16, or of uint32 if the ids require it. Documents can span rows.
- ``attention_mask``: a fixed-size list of booleans, false for the zero padding in a shard's last row.
- ``documents``: ``doc_id``, ``offset`` in the row and ``n_tokens`` of each document that starts in the row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.encoding import ID_TYPE, encoder_for
from martwright.llm.shared_files import create_file, create_output_folder, open_file
from martwright.llm.tasks import iter_slices, read_model_file, ship_package, utf8_bytes
from martwright.operators.frames import shuffle_partitions
from martwright.sources import filesystem
from martwright.sources.workspace import materialize

_SHARD_SCHEMA = "shard int, n_documents bigint, n_tokens bigint, n_sequences bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_DOCUMENT_STRUCT = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int32()), ("n_tokens", pa.int64())]
)
_BATCH_TOKENS = 1 << 20


def _shard_path(folder: str, shard_id: int) -> str:
    return f"{folder}/shard-{shard_id:07d}.arrow"


class _ShardWriter:
    """Packs a stream of documents into fixed-length sequences and writes them in fixed-size record batches."""

    def __init__(self, stream: pa.NativeFile, sequence_length: int, id_type: type):
        columns = {
            "input_ids": pa.list_(pa.from_numpy_dtype(id_type), sequence_length),
            "attention_mask": pa.list_(pa.bool_(), sequence_length),
            "documents": pa.list_(_DOCUMENT_STRUCT),
        }
        self._schema = pa.schema(columns)
        self._writer = pa.ipc.new_file(stream, self._schema)
        self._length = sequence_length
        self._batch_tokens = max(_BATCH_TOKENS // sequence_length, 1) * sequence_length
        self._waiting = np.empty(0, id_type)
        self._starting: dict[int, list[tuple]] = {}
        self.n_documents = self.n_tokens = self.n_sequences = 0

    def add(
        self, doc_ids: Iterable[int | None], ids: np.ndarray, doc_offsets: np.ndarray
    ) -> None:
        for doc_id, size in zip(doc_ids, np.diff(doc_offsets).tolist(), strict=True):
            row, offset = divmod(self.n_tokens, self._length)
            self._starting.setdefault(row, []).append((doc_id, offset, size))
            self.n_documents += 1
            self.n_tokens += size
        self._waiting = np.concatenate((self._waiting, ids.astype(self._waiting.dtype)))
        while len(self._waiting) >= self._batch_tokens:
            self._write(self._batch_tokens)

    def finish(self) -> None:
        if len(self._waiting):
            self._write(len(self._waiting))
        self._writer.close()

    def _write(self, size: int) -> None:
        ids = np.pad(self._waiting[:size], (0, -size % self._length))
        rows = range(self.n_sequences, self.n_sequences + len(ids) // self._length)
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(ids), self._length),
            pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(ids)) < size), self._length
            ),
            pa.array(
                [self._starting.pop(row, []) for row in rows],
                pa.list_(_DOCUMENT_STRUCT),
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, self._schema))
        self._waiting, self.n_sequences = self._waiting[size:], rows.stop


class TokenShard:
    """Reader for one shard. ``shard[n]`` returns the n-th sequence's token ids and attention mask as Arrow views."""

    def __init__(self, path: str):
        self._reader = pa.ipc.open_file(open_file(path))
        self._batch_rows = self._reader.get_batch(0).num_rows
        last_index = self._reader.num_record_batches - 1
        self._rows = range(
            last_index * self._batch_rows + self._reader.get_batch(last_index).num_rows
        )

    def __len__(self) -> int:
        return len(self._rows)

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        batch_index, row = divmod(self._rows[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Yield each document's id, its starting token offset in the shard, and its token ids."""
        length = self._reader.schema.field("input_ids").type.list_size
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            ids = batch["input_ids"].values.to_numpy()
            for row, row_docs in enumerate(batch["documents"].to_pylist()):
                for doc_id, offset, size in map(dict.values, row_docs):
                    start = row * length + offset
                    next_batches = range(
                        batch_index + 1,
                        batch_index
                        + 1
                        + (start + size - 1) // (self._batch_rows * length),
                    )
                    chunks = [
                        self._reader.get_batch(i)["input_ids"].values.to_numpy()
                        for i in next_batches
                    ]
                    doc_tokens = np.concatenate([ids[start : start + size], *chunks])[
                        :size
                    ]
                    yield doc_id, batch_index * self._batch_rows * length + start, doc_tokens


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    text: str = "text",
) -> DataFrame:
    """Tokenize documents into an empty or new folder, appending ``end_id`` to each, and return the manifest.

    Texts are range-partitioned by ``doc_id`` in a single shuffle. Each partition streams through the tokenizer into
    one shard, so ``spark.sql.shuffle.partitions`` sets the number of shards. Null or empty text encodes to just
    ``end_id``. Rows with duplicate ids are all written, and null ids sort first. Empty input produces an empty
    manifest. Other columns are ignored.
    """
    if sequence_length < 1:
        raise ValueError(f"a sequence cannot have {sequence_length} tokens")
    spark = docs.sparkSession
    ship_package(spark)
    broadcast_tokenizer = spark.sparkContext.broadcast(
        read_model_file(spark, tokenizer_path)
    )
    folder = create_output_folder(spark, folder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc_id.as_py(), body.as_py())
            for batch in batches
            for doc_id, body in zip(*batch.columns)
        )
        if (first_row := next(rows, None)) is None:
            return
        encoder = encoder_for(broadcast_tokenizer.value)
        shard_id = TaskContext.get().partitionId()
        id_type = np.uint16 if max(encoder.highest_id, end_id) < 1 << 16 else np.uint32
        with create_file(_shard_path(folder, shard_id)) as stream:
            writer = _ShardWriter(stream, sequence_length, id_type)
            for chunk in iter_slices(chain([first_row], rows), lambda row: len(row[1])):
                doc_ids, texts = zip(*chunk)
                writer.add(doc_ids, *encoder.encode(list(texts), end_id))
            writer.finish()
        counts = {
            "n_documents": writer.n_documents,
            "n_tokens": writer.n_tokens,
            "n_sequences": writer.n_sequences,
        }
        yield pa.RecordBatch.from_pylist([{"shard": np.int32(shard_id), **counts}])

    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), utf8_bytes(text).alias("text")
    )
    # Only exact duplicates tie on the first two keys. The third salts them to avoid skew; their order is irrelevant.
    partitioned_df = texts.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(
        shuffle_partitions(docs), "doc_id", F.xxhash64("text"), "origin"
    )
    sorted_df = partitioned_df.drop("origin").sortWithinPartitions(
        "doc_id", F.xxhash64("text")
    )
    shards = materialize(sorted_df.mapInArrow(write_shard, _SHARD_SCHEMA))
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    for unit in ("token", "sequence"):
        shards = shards.withColumn(
            f"first_{unit}",
            F.coalesce(F.sum(f"n_{unit}s").over(preceding_window), F.lit(0)),
        )
    shards.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard, with its counts and the global offsets of its first token and sequence."""
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents in a folder of shards, using one task per shard.

    ``start`` is the document's global token offset, excluding padding, and ``ids`` holds little-endian uint32.
    """
    ship_package(spark)
    folder = filesystem.qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            documents = TokenShard(_shard_path(folder, entry["shard"])).documents()
            for chunk in iter_slices(documents, lambda document: document[2].nbytes):
                doc_ids, starts, ids = zip(*chunk)
                columns = {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": np.array(starts) + entry["first_token"],
                    "n_tokens": list(map(len, ids)),
                    "ids": [doc_tokens.astype(ID_TYPE).tobytes() for doc_tokens in ids],
                }
                yield pa.record_batch(columns)

    manifest = read_manifest(spark, folder)
    return manifest.repartitionById(max(manifest.count(), 1), "shard").mapInArrow(
        read_shards, _DOCUMENT_SCHEMA
    )
