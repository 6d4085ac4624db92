"""Create a ledger and run its initial load with constraint validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.operators.constraints import (
    TableSpec,
    check_fields,
    get_rejected_rows,
    with_defaults,
)
from martwright.operators.frames import union_all
from martwright.operators.keys import get_max_key
from martwright.plans.ledger.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Ledger,
    column_defaults,
)
from martwright.session import run_in_parallel
from martwright.sources import catalog
from martwright.sources.datasets import empty_table, literal_table
from martwright.sources.store import Snapshot, Transaction

_LOAD_ORDER = ((CUSTOMERS, PRODUCTS), (ORDERS,), (ORDER_ITEMS,))


def create_seed_rows(
    spark: SparkSession,
    spec: TableSpec,
    rows: Sequence[Mapping[str, Any]],
    load_time: datetime,
) -> DataFrame:
    """Build a DataFrame of seed rows. Omitted ids use the 1-based row number; other omitted columns use defaults."""
    records = [
        {
            spec.key: row_number,
            **row,
            "omitted": [name for name in spec.columns if name not in row],
        }
        for row_number, row in enumerate(rows, start=1)
    ]
    seed_df = literal_table(spark, records, f"{spec.schema}, omitted array<string>")
    return with_defaults(seed_df, column_defaults(spec, load_time), "omitted").drop(
        "omitted"
    )


def rejects_table_name(spec: TableSpec) -> str:
    """Return the name of the table that stores rejected rows for ``spec``."""
    return f"rejected_{spec.name}"


def _load(
    ledger: Ledger, transaction: Transaction, spec: TableSpec, extract: DataFrame | None
) -> None:
    if extract is None:
        extract = empty_table(transaction.spark, spec.schema)
    # The ids of rejected rows stay reserved, so that those rows can be repaired and loaded later.
    last_id = get_max_key(extract, spec.key)
    if spec.name in transaction:
        last_id = max(last_id, ledger.last_id(transaction, spec))
    ledger.reserve_ids(transaction, spec, last_id)

    parents = {
        parent.name: ledger.read(parent, transaction)
        for parent in TABLES
        if parent.name in spec.parents
    }
    new_rows = extract.join(ledger.read(spec, transaction), spec.key, "left_anti")
    rejects = transaction.replace(
        rejects_table_name(spec),
        get_rejected_rows(check_fields(new_rows, spec.fields, parents), spec.key),
    )
    # There are usually few rejects, so an anti join is far cheaper than joining the parent tables again.
    ledger.insert(transaction, spec, new_rows.join(rejects, spec.key, "left_anti"))


def _build_load_report(
    ledger: Ledger, snapshot: Snapshot, spec: TableSpec
) -> DataFrame:
    return (
        snapshot.read(spec.name)
        .agg(F.lit(spec.name).alias("table_name"), F.count("*").alias("loaded_rows"))
        .withColumn(
            "rejected_rows",
            snapshot.read(rejects_table_name(spec)).agg(F.count("*")).scalar(),
        )
        .withColumn("next_id", F.lit(ledger.last_id(snapshot, spec) + 1).cast("bigint"))
    )


def bootstrap_ledger(
    ledger: Ledger, extracts: Mapping[str, DataFrame], warehouse_namespace: str
) -> DataFrame:
    """Load extracts, keyed by table name, and return loaded and rejected row counts. Ids must be unique per extract.

    Rejections cascade from parent to child rows. Rejected rows are written to ``rejected_<table>`` in the store
    with their violations. Rows whose id already exists are skipped, so reruns are idempotent.
    """
    spark = ledger.store.spark
    catalog.create_namespace(spark, warehouse_namespace, ledger.store.folder)
    with ledger.transaction() as transaction:
        for level in _LOAD_ORDER:
            run_in_parallel(
                spark,
                *(
                    partial(_load, ledger, transaction, spec, extracts.get(spec.name))
                    for spec in level
                ),
            )
    snapshot = ledger.store.snapshot()
    return union_all(_build_load_report(ledger, snapshot, spec) for spec in TABLES)
