"""Incrementally sync the warehouse with a live ledger, without a full reload.

A live ledger holds only current values, so each change is timestamped by the run that first detects it.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.history import Versioning, current_versions, merge_snapshots
from martwright.operators.id_sets import semi_join_ids, anti_join_ids
from martwright.operators.keys import get_max_key
from martwright.plans.warehouse.dimensions import (
    CUSTOMER_VERSIONING,
    PRODUCT_VERSIONING,
    build_date_dimension,
    select_customer_attributes,
    select_product_attributes,
)
from martwright.plans.warehouse.facts import build_sales_fact, make_sales_key_assigner
from martwright.plans.warehouse.load import (
    FACT,
    FACT_PARTITION,
    WAREHOUSE_TABLES,
    check_fact_keys,
    cluster_by_date,
)
from martwright.session import run_in_parallel
from martwright.sources.store import TableStore, Transaction
from martwright.sources.workspace import materialize


def _extend_date_dimension(transaction: Transaction, orders: DataFrame) -> DataFrame:
    """Extend the date dimension to cover ``orders``. Existing dates keep their IDs, so earlier dates get IDs <= 0."""
    existing = transaction.read("dim_date", or_empty="date_id bigint, date date")
    dates = build_date_dimension(
        existing.select("date")
        .union(orders.select(F.col("order_date").cast("date")))
        .toDF("order_date")
    )
    base_date = existing.filter("date_id = 1").select("date").scalar()
    date_id = F.coalesce(F.datediff("date", base_date) + 1, "date_id")
    return transaction.replace("dim_date", dates.withColumn("date_id", date_id))


def _merge_dimension(
    transaction: Transaction,
    name: str,
    rows: DataFrame,
    versioning: Versioning,
    as_of: datetime,
) -> DataFrame:
    """Merge into an SCD Type 2 dimension. New rows take effect at their creation time, changed rows at ``as_of``."""
    validity_ddl = f"{versioning.end} timestamp_ntz, {versioning.current} boolean"
    existing = transaction.read(
        name,
        or_empty=f"{versioning.surrogate} bigint, {rows.schema.toDDL()}, {validity_ddl}",
    )
    current_starts = current_versions(existing, versioning).select(
        versioning.key, F.col(versioning.start).alias("_since")
    )
    effective_from = F.when(
        F.col("_since").isNull(), F.col(versioning.start)
    ).otherwise(F.greatest("_since", timestamp_ntz_literal(as_of)))
    snapshot = (
        rows.join(current_starts, versioning.key, "left")
        .withColumn(versioning.start, effective_from)
        .drop("_since")
    )
    return transaction.replace(
        name, merge_snapshots(existing, snapshot, versioning, key_first=True)
    )


def _get_new_lines(lines: DataFrame, orders: DataFrame, loaded: DataFrame) -> DataFrame:
    pending_lines = anti_join_ids(lines, loaded, "order_item_id")
    return materialize(semi_join_ids(pending_lines, orders, "order_id"))


def sync_warehouse(
    ledger: Mapping[str, DataFrame], store: TableStore, namespace: str, as_of: datetime
) -> None:
    """Merge new and changed customers and products into the dimensions, and append new lines to the fact table.

    A line is new if its order exists and its ID is not in the fact table. A line that arrives before its order, or
    out of ID order, is therefore loaded by the first sync in which it qualifies. The warehouse may be empty or
    missing. Existing facts and keys never change, and the sync is idempotent for the same ledger.
    """
    orders = ledger["orders"]
    with store.transaction() as transaction:
        loaded = transaction.read(
            FACT, or_empty="sales_key bigint, order_item_id bigint"
        )
        lines, *dimensions = run_in_parallel(
            store.spark,
            partial(_get_new_lines, ledger["order_items"], orders, loaded),
            partial(_extend_date_dimension, transaction, orders),
            partial(
                _merge_dimension,
                transaction,
                "dim_customer",
                select_customer_attributes(ledger["customers"]),
                CUSTOMER_VERSIONING,
                as_of,
            ),
            partial(
                _merge_dimension,
                transaction,
                "dim_product",
                select_product_attributes(ledger["products"]),
                PRODUCT_VERSIONING,
                as_of,
            ),
        )
        if FACT not in transaction or not lines.isEmpty():
            affected_orders = semi_join_ids(orders, lines, "order_id")
            assign_sales_key = make_sales_key_assigner(
                orders, lines, after=get_max_key(loaded, "sales_key")
            )
            fact = cluster_by_date(
                build_sales_fact(affected_orders, lines, assign_sales_key, *dimensions),
                synced_at=as_of,
            )
            check_fact_keys(
                transaction.append(FACT, fact, partition_by=[FACT_PARTITION]),
                transaction,
            )
    transaction.register(namespace, *WAREHOUSE_TABLES)
