"""Pack tokenized documents into training sequences with little padding and no unnecessary splits."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.llm.columns import materialize_any
from martwright.llm.encoding import ID_TYPE, encoder_for
from martwright.llm.packing_plan import PackingStrategy, plan_sequences
from martwright.llm.shared_files import open_file
from martwright.llm.tasks import (
    sizes_to_offsets,
    iter_slices,
    read_model_file,
    ship_package,
    utf8_bytes,
)
from martwright.operators.keys import number_rows
from martwright.sources.workspace import fresh_name

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_READ_BATCH_ROWS = 256


def split_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    window: int = 4096,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into full windows plus any remainder.

    Each piece has ``doc_id``, its ``start`` offset in the document, its ``length``, the document's token count
    ``doc_tokens``, and its ``ids`` as little-endian uint32. A null or empty text yields only the EOS token.
    Duplicate rows each produce their own pieces.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = spark.sparkContext.broadcast(read_model_file(spark, tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (doc_id.as_py(), text.as_py())
            for batch in batches
            for doc_id, text in zip(*batch.columns)
        )
        for row_batch in iter_slices(rows, lambda row: len(row[1])):
            doc_ids, texts = zip(*row_batch)
            ids, offsets = encoder_for(definition.value).encode(list(texts), eos_id)
            pieces = [
                (
                    doc_id,
                    pos - start,
                    min(window, end - pos),
                    end - start,
                    ids[pos : min(pos + window, end)].tobytes(),
                )
                for doc_id, (start, end) in zip(doc_ids, pairwise(offsets.tolist()))
                for pos in range(start, end, window)
            ]
            *int_columns, packed = zip(*pieces)
            columns = [
                *(pa.array(column, pa.int64()) for column in int_columns),
                pa.array(packed, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return docs.select(
        F.col("doc_id").cast("bigint"), utf8_bytes(text_col).alias("text")
    ).mapInArrow(tokenize_and_split, _PIECE_SCHEMA)


def _sequence_id_for_piece(rank: Column, strategies: list[PackingStrategy]) -> Column:
    """Map a piece's zero-based rank, ordered by size in cells, to its sequence id.

    Pieces of a given size fill the strategies that use it in order, so each (size, strategy) allocation covers a
    contiguous range of ranks.
    """
    start_ids = accumulate((strategy.repeats for strategy in strategies), initial=0)
    allocations = sorted(
        (cells, start_id, count, count * strategy.repeats)
        for strategy, start_id in zip(strategies, start_ids)
        for cells, count in strategy.pieces.items()
    )
    _, first_sequence, per_sequence, sizes = (
        np.array(allocations, np.int64).reshape(-1, 4).T
    )
    first_rank = sizes_to_offsets(sizes)

    def lookup_sequence_ids(ranks: pa.Array) -> pa.Array:
        values = ranks.to_numpy()
        indices = np.searchsorted(first_rank, values, side="right") - 1
        return pa.array(
            first_sequence[indices]
            + (values - first_rank[indices]) // per_sequence[indices]
        )

    return F.arrow_udf(lookup_sequence_ids, "bigint")(rank)


def _with_placements(stored: DataFrame, placements: DataFrame) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized rows, given one placement per row by ``file`` and ``order``.

    Placements are sent to the task that reads their file, because a join would shuffle all the token ids again.
    """
    schema = StructType(
        stored.toDF(
            *(f"c{index}" for index in range(len(stored.columns)))
        ).schema.fields[:]
    )
    arrow_schema = to_arrow_schema(
        schema.add("sequence_id", "long").add("offset", "long")
    )

    def read_with_placements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file, file_placements in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            remaining = file_placements.values
            with open_file(unquote(file.as_py())) as source:
                for rows in pq.ParquetFile(source).iter_batches(
                    _READ_BATCH_ROWS, use_threads=False
                ):
                    yield pa.record_batch(
                        [*rows.columns, *remaining[: len(rows)].flatten()],
                        schema=arrow_schema,
                    )
                    remaining = remaining[len(rows) :]

    by_file = placements.repartition(max(len(stored.inputFiles()), 1), "file").groupBy(
        "file"
    )
    grouped = by_file.agg(
        F.sort_array(F.collect_list(F.struct("order", "sequence_id", "offset"))).alias(
            "places"
        )
    )
    grouped = grouped.withColumn(
        "places", F.transform("places", lambda placement: placement.dropFields("order"))
    )
    return grouped.mapInArrow(read_with_placements, schema).toDF(
        *stored.columns, "sequence_id", "offset"
    )


def pack_pieces(
    pieces: DataFrame, window: int = 4096, depth: int = 3, resolution: int = 512
) -> DataFrame:
    """Assign each (``doc_id``, ``start``, ``length``) row a ``sequence_id`` and ``offset``, both contiguous from 0.

    The window is divided into ``resolution`` cells and lengths are rounded up to whole cells, which wastes half a
    cell per piece on average. Only the size histogram is collected to the driver. Non-negative least squares gives
    the repeat count for each combination of up to ``depth`` sizes that fills the window, and the pieces remaining
    after rounding are packed greedily. Each piece is then mapped to a sequence by its rank.

    Pieces of the same size are ranked by a hash, so each sequence mixes documents from across the corpus and a skewed
    size (e.g. a third of all pieces) is sorted by many tasks. Duplicate rows are placed separately. Raises
    ``ValueError`` if a length is null, less than 1 or greater than ``window``.
    """
    resolution = min(resolution, window)
    key = fresh_name("piece")
    stored = materialize_any(
        pieces.drop("sequence_id", "offset").withColumn(
            key, F.monotonically_increasing_id()
        )
    )
    cells = F.when(
        F.col("length").between(1, window),
        F.ceil(F.col("length").cast("bigint") * resolution / window),
    )
    row_hash = F.xxhash64("doc_id", "start", "length")
    sized = stored.select(
        key,
        "length",
        cells.alias("cells"),
        row_hash.alias("lot"),
        F.input_file_name().alias("file"),
    )

    counts = dict(sized.groupBy("cells").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {window}"
        )
    strategies = plan_sequences(
        np.array([counts.get(size, 0) for size in range(resolution + 1)]), depth
    )

    ranked = number_rows(sized, ["cells", "lot", key], "rank", after=-1)
    assigned = ranked.withColumn(
        "sequence_id", _sequence_id_for_piece(F.col("rank"), strategies)
    )
    longest_first = Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    offset = F.sum("length").over(longest_first) - F.col("length")
    placements = assigned.select(
        "file", F.col(key).alias("order"), "sequence_id", offset.alias("offset")
    )
    return _with_placements(stored, placements).drop(key)


def assemble_sequences(
    packed: DataFrame,
    window: int = 4096,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, ``ids`` padded to the window, and ``pieces`` for attention masks.

    Disable ``pad_powers_of_two`` for trainers that accept shorter shapes: sequences whose length is a power of two
    are then left unpadded. ``keep`` lists additional columns to include in ``pieces``.
    """
    members = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", *keep, "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), members.alias("members")
    )
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    should_pad = F.lit(pad_powers_of_two) | (F.bit_count("n_tokens") > 1)
    target_length = F.when(should_pad, window).otherwise(F.col("n_tokens").cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, target_length * ID_TYPE.itemsize, padding).alias("ids"),
        F.transform("members", lambda member: member.dropFields("ids")).alias("pieces"),
    )


def split_sequences(sequences: DataFrame) -> DataFrame:
    """Explode assembled sequences into one row per piece, with its slice of ``ids`` and any trailing ``padding``.

    Only the last piece of a sequence can have padding. Concatenating both columns in ``offset`` order reconstructs
    the sequence.
    """

    def extract_piece(piece: Column) -> Column:
        start = piece["offset"]
        end = piece["offset"] + piece["length"]
        itemsize = ID_TYPE.itemsize
        ids = F.substr(
            "ids",
            (start * itemsize + 1).cast("int"),
            (piece["length"] * itemsize).cast("int"),
        )
        trailing_bytes = F.substr("ids", (end * itemsize + 1).cast("int"))
        padding = F.when(end == F.col("n_tokens"), trailing_bytes).otherwise(F.lit(b""))
        return piece.withField("ids", ids).withField("padding", padding)

    return sequences.select(
        "sequence_id", F.inline_outer(F.transform("pieces", extract_piece))
    )
