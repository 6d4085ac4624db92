"""Integer ID sets stored as bitmaps, with one row per block of 512 consecutive IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.session import TASK_ROWS
from martwright.sources.workspace import materialize

_WORD_SHIFT, _BLOCK_SHIFT = 6, 9
_WORDS = 2 ** (_BLOCK_SHIFT - _WORD_SHIFT)


def _join_id_blocks(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, Column]:
    """Join ``left`` to the ID bitmaps built from ``right`` and return the result with a membership predicate."""
    id_value = F.col(key).cast("bigint")
    block_index = F.shiftright(id_value, _BLOCK_SHIFT)
    word_index = F.shiftright(id_value, _WORD_SHIFT).bitwiseAND(_WORDS - 1).cast("int")
    mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        id_value.bitwiseAND(2**_WORD_SHIFT - 1).cast("int"),
    )

    words = F.array(
        *(F.bit_or(F.when(word_index == index, mask)) for index in range(_WORDS))
    )
    blocks = materialize(
        right.groupBy(block_index.alias("_block")).agg(words.alias("_words"))
    )
    join_strategy = (
        "broadcast" if blocks.count() <= TASK_ROWS.value(left.sparkSession) else "merge"
    )
    is_member = F.coalesce(F.get("_words", word_index).bitwiseAND(mask), F.lit(0)) != 0
    return (
        left.join(blocks.hint(join_strategy), block_index == F.col("_block"), "left"),
        is_member,
    )


def semi_join_ids(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``left`` whose integer ``key`` appears in ``right``.

    ``left`` is not shuffled if the IDs in ``right`` fit in ``spark.martwright.taskRows`` blocks (256 million
    sequential IDs by default). Sparse IDs take one block each and fall back to a sort-merge join above that limit.
    """
    joined, is_member = _join_id_blocks(left, right, key)
    return joined.filter(is_member).select(*left.columns)


def anti_join_ids(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the rows that :func:`semi_join_ids` excludes, including those with a null ID."""
    joined, is_member = _join_id_blocks(left, right, key)
    return joined.filter(~is_member).select(*left.columns)
