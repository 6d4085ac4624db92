"""Ingest JSON-lines files into tables using an inferred or a declared schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from contextlib import suppress
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from martwright.operators.frames import union_all
from martwright.plans.reviews.feeds import (
    BUSINESS,
    REVIEW,
    Feed,
    get_rejected_lines,
    filter_valid_lines,
)
from martwright.session import run_in_parallel, create_isolated_session
from martwright.sources import catalog
from martwright.sources.json_lines import (
    ALL_FIELDS_SETTINGS,
    STRICT_OPTIONS,
    TEXT_COLUMN,
    infer_schema,
    is_blank,
    json_text,
    read_lines,
    with_parsed_object,
)
from martwright.sources.workspace import cached, materialize

log = logging.getLogger(__name__)

# Corrupt record column: the raw text of a line that is not a single JSON object, otherwise null.
MALFORMED = "_malformed_line"

_PREVIEW_ROWS = 5


def load_with_declared_schema(
    spark: SparkSession, feed: Feed, source_path: str, target_path: str, namespace: str
) -> DataFrame:
    """Load a feed's files into the external table ``<namespace>.<feed>_raw``, and return that table.

    Overwrites the table's directory under ``target_path`` and ``<feed>_rejects``, which holds the lines that are
    not a single JSON object.
    """
    catalog.create_namespace(spark, namespace, target_path)
    table_name = f"{feed.name}_raw"
    with cached(feed.parse(read_lines(spark, source_path), required=())) as parsed_df:
        get_rejected_lines(parsed_df).write.parquet(
            f"{target_path}/{feed.name}_rejects", mode="overwrite"
        )
        return catalog.replace_external_table(
            filter_valid_lines(parsed_df),
            f"{namespace}.{table_name}",
            f"{target_path}/{table_name}",
        )


def _read_all_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per non-blank line using an inferred schema, preserving nested fields.

    A ``business_id`` inferred as a double is read as a string, since precision loss would merge distinct ids.
    """
    lines_df = read_lines(spark, path).filter(~is_blank(F.col(TEXT_COLUMN)))
    schema = infer_schema(lines_df)
    string_fields = [
        field.name
        for field in schema
        if field.dataType == StringType()
        or (field.name, field.dataType) == ("business_id", DoubleType())
    ]
    raw_text = F.col(TEXT_COLUMN)
    parsed_object = F.col("found")
    non_string_schema = StructType(
        [field for field in schema if field.name not in string_fields]
    )
    typed_struct = F.explode(
        F.array(
            F.from_json(
                F.when(parsed_object.isNotNull(), raw_text),
                non_string_schema,
                STRICT_OPTIONS,
            )
        )
    )
    columns = (
        (
            json_text(parsed_object[name])
            if name in string_fields
            else F.col("typed")[name]
        )
        for name in schema.names
    )
    parsed_df = with_parsed_object(lines_df, string_fields, "found").withColumn(
        "typed", typed_struct
    )
    return parsed_df.select(*columns, F.when(parsed_object.isNull(), raw_text)).toDF(
        *schema.names, MALFORMED
    )


def describe_schema(df: DataFrame) -> list[tuple[str, str, bool]]:
    """Return the name, type and nullability of each column."""
    return [
        (field.name, field.dataType.simpleString(), field.nullable)
        for field in df.schema
    ]


def _build_load_report(feed: str, table_df: DataFrame) -> DataFrame:
    field_names = sorted(name for name in table_df.columns if name != MALFORMED)
    business_id = F.col("business_id") if "business_id" in field_names else F.lit(None)
    return table_df.agg(
        F.lit(feed).alias("feed"),
        F.count("*").alias("row_count"),
        F.count(MALFORMED).alias("malformed_count"),
        F.count_distinct(business_id).alias("business_ids"),
        F.lit(",".join(field_names)).alias("field_names"),
    )


def _ingest_feed(
    spark: SparkSession, raw: str, processed: str, namespace: str, feed: str
) -> DataFrame:
    parsed_df = _read_all_fields(spark, f"{raw}/{feed}")
    output_path = f"{processed}/{feed}"
    table_name = f"{namespace}.raw_{feed}"
    parsed_df.write.parquet(output_path, mode="overwrite")
    # Load the table from the Parquet output so the JSON is parsed once and both contain the same rows.
    parquet_df = spark.read.schema(parsed_df.schema).parquet(output_path)
    table_df = catalog.replace_managed_table(
        parquet_df, namespace, f"raw_{feed}", processed
    )
    log.info("%s has the columns %s", table_name, describe_schema(table_df))
    log.info("%s begins with %s", table_name, table_df.take(_PREVIEW_ROWS))
    return _build_load_report(feed, table_df)


def ingest_raw_feeds(
    spark: SparkSession,
    raw_folder: str,
    processed_folder: str,
    namespace: str,
    feeds: Sequence[str] = (BUSINESS.name, REVIEW.name),
) -> DataFrame:
    """Ingest ``<raw_folder>/<feed>`` with an inferred schema, and return a load report with one row per feed.

    Each feed overwrites the managed table ``<namespace>.raw_<feed>`` and the Parquet directory
    ``<processed_folder>/<feed>``. Its schema and five sample rows are logged.
    """
    catalog.create_namespace(spark, namespace, processed_folder)
    ingest = partial(
        _ingest_feed,
        create_isolated_session(spark, ALL_FIELDS_SETTINGS),
        raw_folder,
        processed_folder,
        namespace,
    )
    feeds_to_refresh = [
        feed for feed in feeds if spark.catalog.tableExists(f"{namespace}.raw_{feed}")
    ]
    reports = run_in_parallel(spark, *(partial(ingest, feed) for feed in feeds))
    for feed in feeds_to_refresh:
        # The caller's session may be unable to read columns that differ only in case, leaving nothing to refresh.
        with suppress(AnalysisException):
            spark.catalog.refreshTable(f"{namespace}.raw_{feed}")
    return materialize(union_all(reports), reader=spark)
