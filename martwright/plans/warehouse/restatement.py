"""Incremental restatement of the profit fact table for late-arriving repricing requests.

Prices are rounded at every step, so a late request changes all later versions of its product. Loaded requests
are therefore retained, and a product's versions are rebuilt whenever it receives a new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal
from martwright.plans.ledger.updates import filter_valid_reprices
from martwright.plans.warehouse.dimensions import (
    build_initial_product_versions,
    build_product_versions,
)
from martwright.plans.warehouse.facts import build_sales_lines, with_profit
from martwright.session import run_in_parallel
from martwright.sources.store import TableStore
from martwright.sources.workspace import materialize

FACT = "profit_fact"
VERSIONS = "product_versions"
REPRICES = "loaded_reprices"
LAST_REQUEST_ID = "last_request_id"

_LINE_COLUMNS = (
    "order_item_id",
    "product_id",
    "order_date",
    "quantity",
    "sales_amount",
)


def _build_fact_rows(sales_lines: DataFrame, versions: DataFrame) -> DataFrame:
    fact_rows = with_profit(
        sales_lines.select(*_LINE_COLUMNS), versions, "effective_date"
    )
    return fact_rows.withColumnRenamed("effective_date", "product_effective_date")


def load_initial_fact(
    products: DataFrame, orders: DataFrame, lines: DataFrame, store: TableStore
) -> None:
    """Write the product versions and fact table with no requests applied, unless the fact table already exists.

    The fact table is sorted by order time, so that a restatement can skip files that predate its requests.
    """
    with store.transaction() as transaction:
        if FACT not in transaction:
            versions = transaction.replace(
                VERSIONS, build_initial_product_versions(products)
            )
            transaction.replace(
                FACT,
                _build_fact_rows(build_sales_lines(orders, lines), versions).orderBy(
                    "order_date"
                ),
            )


def restate(
    products: DataFrame, requests: DataFrame, store: TableStore, through: int
) -> None:
    """Atomically apply the requests after the last loaded ID, up to and including ``through``.

    Only the repriced products' versions and their order lines since their earliest new request are rewritten.
    """
    with store.transaction() as transaction:
        last_loaded_id = transaction.progress.get(LAST_REQUEST_ID)
        if last_loaded_id is not None:
            if through <= last_loaded_id:
                return
            requests = requests.filter(F.col("request_id") > last_loaded_id)
        transaction.progress[LAST_REQUEST_ID] = through
        new_requests = transaction.append(
            REPRICES,
            filter_valid_reprices(requests.filter(F.col("request_id") <= through)),
        )
        (min_requested_at,) = new_requests.agg(F.min("requested_at")).first()
        if min_requested_at is None:
            return

        affected_products = materialize(
            new_requests.groupBy("product_id").agg(F.min("requested_at").alias("since"))
        )
        request_history = transaction.read(REPRICES).join(
            affected_products, "product_id", "left_semi"
        )
        rebuilt_versions = materialize(
            build_product_versions(
                products.join(affected_products, "product_id", "left_semi"),
                request_history,
            )
        )

        def filter_affected_lines(lines: DataFrame) -> DataFrame:
            recent_lines = lines.filter(
                F.col("order_date") >= timestamp_ntz_literal(min_requested_at)
            )
            return recent_lines.join(affected_products, "product_id").filter(
                F.col("order_date") >= F.col("since")
            )

        stale_lines = transaction.read_part(FACT, filter_affected_lines)
        run_in_parallel(
            store.spark,
            lambda: transaction.upsert(VERSIONS, rebuilt_versions, ["product_id"]),
            lambda: transaction.upsert(
                FACT, _build_fact_rows(stale_lines, rebuilt_versions), ["order_item_id"]
            ),
        )


def restate_in_increments(
    products: DataFrame, requests: DataFrame, store: TableStore, increments: int
) -> None:
    """Process requests in equal ID ranges, so that an interruption loses at most one increment."""
    min_id, max_id = requests.agg(F.min("request_id"), F.max("request_id")).first()
    if min_id is not None:
        for step in range(1, increments + 1):
            restate(
                products,
                requests,
                store,
                through=min_id + (max_id - min_id) * step // increments,
            )


def profit_fact(store: TableStore) -> DataFrame:
    """Read each order line's stored sales, cost and profit, with the effective date of its product version."""
    return store.read(FACT).select(
        "order_item_id",
        "product_effective_date",
        "sales_amount",
        "cost_amount",
        "profit_amount",
    )
