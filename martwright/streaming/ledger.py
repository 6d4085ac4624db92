"""Streaming jobs for ledger requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.money import EXACT_SUM, zero_if_null, order_total
from martwright.plans.ledger.pricing import price_lines
from martwright.plans.ledger.requests import filter_distinct_by_kind, filter_by_kind
from martwright.plans.ledger.updates import REQUEST_ORDER, filter_valid_patches
from martwright.sources.store import TableStore, Transaction
from martwright.streaming.micro_batches import start_transactional_stream

# The columns of the request queue that these streams read.
REQUESTS_SCHEMA = """
    request_id bigint, kind string, requested_at timestamp_ntz, customer_id bigint, product_id bigint,
    order_request_id bigint, new_order struct<shipping_cost: decimal(14,2)>, quantity int,
    discount decimal(5,2), omitted array<string>, field_name string, new_value string"""

_LATEST_VALUES_TABLE = "latest_contact_values"
_CONTACT_FIELD_KEY = ("customer_id", "field_name")
_LATEST_VALUES_SCHEMA = "customer_id bigint, field_name string, new_value string, requested_at timestamp_ntz, request_id bigint"

_COUNTED_LINES_TABLE = "counted_lines"
_ORDER_TOTALS_TABLE = "order_sums"
_HEADER_COLUMNS = ("has_header", "customer_id", "shipping_cost")
_ORDER_TOTALS_SCHEMA = (
    "request_id bigint, has_header boolean, customer_id bigint, shipping_cost decimal(14,2), "
    f"line_count bigint, lines_amount {EXACT_SUM}"
)


def maintain_latest_values(
    requests: DataFrame,
    customers: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the latest requested value of each contact field for existing customers.

    The stream is stateless. Each batch is merged with the stored rows for the fields it patches, and only
    those rows are upserted.
    """
    latest_exprs = [
        F.max_by(name, F.struct(*REQUEST_ORDER)).alias(name)
        for name in ("new_value", *REQUEST_ORDER)
    ]

    def merge_batch(transaction: Transaction, batch: DataFrame) -> None:
        matched_df = batch.join(customers, "customer_id", "left_semi")
        transaction.accumulate(
            _LATEST_VALUES_TABLE, matched_df, _CONTACT_FIELD_KEY, *latest_exprs
        )

    patches = filter_valid_patches(requests).select(
        *_CONTACT_FIELD_KEY, "new_value", *REQUEST_ORDER
    )
    return start_transactional_stream(patches, store, merge_batch, every)


def read_latest_values(store: TableStore) -> DataFrame:
    """Read the table maintained by :func:`maintain_latest_values`."""
    return store.read(_LATEST_VALUES_TABLE, or_empty=_LATEST_VALUES_SCHEMA)


def _update_order_totals(
    products: DataFrame, transaction: Transaction, batch: DataFrame
) -> None:
    """Add a batch to the order totals. Lines that arrive before their header accumulate in a headerless row."""
    lines = filter_distinct_by_kind(batch, "line")
    if _COUNTED_LINES_TABLE in transaction:
        # IDs increase in arrival order, so this filter can skip older batches using Parquet statistics.
        min_request_id = F.lit(batch.agg(F.min("request_id")).first()[0])
        processed_df = transaction.read(_COUNTED_LINES_TABLE).filter(
            F.col("request_id") >= min_request_id
        )
        lines = lines.join(processed_df, "request_id", "left_anti")
    line_increments = transaction.append(
        _COUNTED_LINES_TABLE, price_lines(lines, products)
    ).select(
        F.col("order_request_id").alias("request_id"),
        F.lit(1).alias("line_count"),
        F.col("line_amount").alias("lines_amount"),
    )
    headers = (
        filter_by_kind(batch, "order")
        .withColumn("has_header", F.lit(True))
        .select("request_id", *_HEADER_COLUMNS)
    )
    transaction.accumulate(
        _ORDER_TOTALS_TABLE,
        headers.unionByName(
            line_increments.dropna(subset="request_id"), allowMissingColumns=True
        ),
        ["request_id"],
        *(F.max(name).alias(name) for name in _HEADER_COLUMNS),
        F.sum("line_count").alias("line_count"),
        F.sum("lines_amount").cast(EXACT_SUM).alias("lines_amount"),
        rising="request_id",
    )


def maintain_orders(
    requests: DataFrame,
    products: DataFrame,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Match order headers to their lines, regardless of arrival order, and maintain running totals."""
    order_requests = requests.filter(F.col("kind").isin("order", "line"))
    return start_transactional_stream(
        order_requests, store, partial(_update_order_totals, products), every
    )


def read_assembled_orders(store: TableStore) -> DataFrame:
    """Return the current line count and total for each order whose header has arrived."""
    orders = store.read(_ORDER_TOTALS_TABLE, or_empty=_ORDER_TOTALS_SCHEMA).filter(
        "has_header"
    )
    return orders.select(
        "request_id",
        "customer_id",
        zero_if_null("line_count").alias("line_count"),
        order_total("lines_amount", "shipping_cost").alias("total_amount"),
    )
