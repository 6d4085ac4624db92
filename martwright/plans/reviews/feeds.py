"""Schemas, parsing and validation for the business and review JSON feeds.

A feed has one row per line: ``line_id`` (increasing in file order), ``delivered_on`` and ``json_text``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.keys import number_rows
from martwright.operators.ranking import latest_per_key
from martwright.sources.json_lines import TEXT_COLUMN, is_blank, parse_lines, read_lines

LINES_SCHEMA = "line_id bigint, delivered_on date, json_text string"

_UNPARSEABLE_REASONS = ("blank", "malformed")


@dataclass(frozen=True)
class Feed:
    """A feed's declared schema and required fields."""

    name: str
    fields: Mapping[str, str]
    required: tuple[str, ...]

    def parse(
        self, lines_df: DataFrame, *fields: str, required: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse the given fields (all by default) and add each line's first rejection ``reason``, if any.

        Only rejected lines keep their raw text, so the result is small enough to cache.
        """
        required = self.required if required is None else required
        selected_fields = {*(fields or self.fields), *required}
        parsed_df = parse_lines(
            lines_df,
            {
                name: data_type
                for name, data_type in self.fields.items()
                if name in selected_fields
            },
        )
        reason = F.when(
            ~F.col("is_object"),
            F.when(is_blank(F.col(TEXT_COLUMN)), "blank").otherwise("malformed"),
        )
        for name in required:
            reason = reason.when(F.col(name).isNull(), f"missing_{name}")
        return parsed_df.withColumns(
            {
                "reason": reason,
                TEXT_COLUMN: F.when(reason.isNotNull(), F.col(TEXT_COLUMN)),
            }
        ).drop("is_object")


BUSINESS = Feed(
    "business",
    {
        "business_id": "string",
        "name": "string",
        "city": "string",
        "state": "string",
        "stars": "double",
        "review_count": "int",
    },
    required=("business_id", "name"),
)

REVIEW = Feed(
    "review",
    {
        "review_id": "string",
        "business_id": "string",
        "stars": "double",
        "date": "timestamp",
    },
    required=("business_id", "review_id"),
)


def read_delivery(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one delivery's JSON-lines files as one row per line, numbered by file path and then position."""
    position = F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
    numbered_df = number_rows(
        read_lines(spark, path).withColumn("position", position),
        ["position"],
        "line_id",
    )
    return numbered_df.select("line_id", F.lit(day).alias("delivered_on"), TEXT_COLUMN)


def filter_json_objects(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that are a single JSON object, even if required fields are missing."""
    return parsed_df.filter(
        F.col("reason").isNull() | ~F.col("reason").isin(*_UNPARSEABLE_REASONS)
    ).drop("reason", TEXT_COLUMN)


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that have every required field."""
    return parsed_df.filter(F.col("reason").isNull()).drop("reason", TEXT_COLUMN)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their lineage columns, rejection reason and raw text."""
    lineage_columns = [
        name for name in ("line_id", "delivered_on") if name in parsed_df.columns
    ]
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        *lineage_columns, "reason", TEXT_COLUMN
    )


def parse_listings(business_lines_df: DataFrame, *fields: str) -> DataFrame:
    """Parse ``business_id``, ``name`` and the given fields, dropping lines that lack an id or a name."""
    return filter_valid_lines(BUSINESS.parse(business_lines_df, "business_id", *fields))


def parse_reviews(review_lines_df: DataFrame, *fields: str) -> DataFrame:
    """Parse the given fields from review lines that have a ``business_id``, keeping duplicates."""
    return filter_valid_lines(
        REVIEW.parse(review_lines_df, "business_id", *fields, required=["business_id"])
    )


def deduplicate_listings(listings_df: DataFrame) -> DataFrame:
    """Deduplicate listings by delivery and business, keeping the highest ``line_id``."""
    return latest_per_key(listings_df, ["delivered_on", "business_id"], ["line_id"])


def get_latest_listings(listings_df: DataFrame) -> DataFrame:
    """Return the latest listing for each business, by delivery date and then ``line_id``."""
    return latest_per_key(listings_df, ["business_id"], ["delivered_on", "line_id"])
