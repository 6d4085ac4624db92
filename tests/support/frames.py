"""Helpers for building small test DataFrames and injecting job failures."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from typing import Any
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.plans.reviews.feeds import LINES_SCHEMA
from martwright.sources import filesystem

REQUESTS_SCHEMA = """
    request_id bigint, kind string, requested_at timestamp_ntz, customer_id bigint, product_id bigint,
    order_request_id bigint,
    new_customer struct<customer_name: string, email: string, phone: string, address: string, city: string,
                        state: string, country: string, postal_code: string>,
    new_product struct<product_name: string, category: string, subcategory: string, price: decimal(14,2),
                       cost: decimal(14,2), supplier_id: bigint>,
    new_order struct<order_date: timestamp_ntz, status: string, shipping_method: string,
                     shipping_cost: decimal(14,2)>,
    quantity int, discount decimal(5,2), omitted array<string>, field_name string, new_value string,
    factor decimal(6,4)"""


def make_df(spark: SparkSession, schema: str, rows: Sequence[Any]) -> DataFrame:
    """Create a DataFrame from tuples or dictionaries, filling missing columns with null."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def json_lines(spark: SparkSession, deliveries: dict[date, Sequence[str]]) -> DataFrame:
    dated_lines = [(day, text) for day, lines in deliveries.items() for text in lines]
    return make_df(
        spark,
        LINES_SCHEMA,
        [(line_id, day, text) for line_id, (day, text) in enumerate(dated_lines)],
    )


def make_requests_df(spark: SparkSession, *requests: dict[str, Any]) -> DataFrame:
    """Create a requests DataFrame, defaulting to sequential IDs from 1 and a fixed `requested_at` timestamp."""
    rows = [
        {"request_id": n, "requested_at": datetime(2025, 4, 2), **row}
        for n, row in enumerate(requests, start=1)
    ]
    return make_df(spark, REQUESTS_SCHEMA, rows)


@contextmanager
def stopping_at_commit(number: int = 1, after_it: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the n-th commit to any store, and assert that the block raises it."""
    original_create_file = filesystem.create_small_file
    remaining_commits = number

    def commit_or_fail(*args: Any) -> None:
        nonlocal remaining_commits
        remaining_commits -= 1
        if remaining_commits or after_it:
            original_create_file(*args)
        if not remaining_commits:
            raise RuntimeError("stopped on purpose")

    with mock.patch.object(
        filesystem, "create_small_file", commit_or_fail
    ), pytest.raises(Exception, match="on purpose"):
        yield
