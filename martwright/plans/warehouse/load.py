"""The full load of the warehouse from the ledger."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal, month_start
from martwright.operators.frames import union_all
from martwright.operators.id_sets import anti_join_ids
from martwright.plans.warehouse import dimensions
from martwright.plans.warehouse.facts import (
    FACT_COLUMNS,
    build_sales_fact,
    make_sales_key_assigner,
)
from martwright.session import run_in_parallel
from martwright.sources.store import Snapshot, TableStore

FACT = "fact_sales"
FACT_PARTITION = "order_month"
# Timestamp of the sync that inserted the fact row; null for rows written by a full load.
SYNCED_AT = "synced_at"
WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_product", FACT)

# Maps each foreign key in the fact table to the dimension table and column it references.
_FACT_FOREIGN_KEYS = {
    "date_key": ("dim_date", "date_id"),
    "customer_key": ("dim_customer", "customer_key"),
    "product_key": ("dim_product", "product_key"),
}


class DanglingKeyError(ValueError):
    """Raised when a fact row references a dimension row that does not exist."""


def check_fact_keys(fact: DataFrame, snapshot: Snapshot) -> None:
    """Check the referential integrity of the fact rows, reading each key column once.

    Raises ``DanglingKeyError`` if a non-null foreign key is missing from its dimension table.
    """

    def find_dangling_keys(key: str, table: str, column: str) -> DataFrame:
        referenced_keys = fact.select(
            F.lit(key).alias("key"), F.col(key).alias("value")
        ).dropna()
        return anti_join_ids(
            referenced_keys,
            snapshot.read(table).select(F.col(column).alias("value")),
            "value",
        )

    violations = run_in_parallel(
        snapshot.spark,
        *(
            partial(find_dangling_keys, key, *target)
            for key, target in _FACT_FOREIGN_KEYS.items()
        ),
    )
    (first_violation,) = (
        union_all(violations).agg(F.min(F.struct("key", "value"))).first()
    )
    if first_violation:
        key, value = first_violation
        raise DanglingKeyError(
            f"{FACT}.{key} holds {value}, which {_FACT_FOREIGN_KEYS[key][0]} lacks"
        )


def cluster_by_date(fact: DataFrame, synced_at: datetime | None = None) -> DataFrame:
    """Add the sync timestamp and month partition column, and sort the fact rows by date within each file.

    Key assignment has already distributed the rows evenly, so no repartition is needed. Each task writes
    one file per month in its data.
    """
    sync_timestamp = (
        timestamp_ntz_literal(synced_at)
        if synced_at
        else F.lit(None).cast("timestamp_ntz")
    )
    fact_with_month = fact.select(
        *FACT_COLUMNS,
        sync_timestamp.alias(SYNCED_AT),
        month_start(F.col("order_day")).alias(FACT_PARTITION),
    )
    return fact_with_month.sortWithinPartitions(FACT_PARTITION, "date_key", "sales_key")


def load_warehouse(
    ledger: Mapping[str, DataFrame],
    requests: DataFrame,
    store: TableStore,
    namespace: str,
) -> DataFrame:
    """Atomically overwrite all three dimensions and the fact table, and return the published fact table.

    ``ledger`` holds the four ledger tables by name, before ``requests`` are applied. The namespace and tables
    are created if they do not exist. Nothing is published if the referential integrity check fails.
    """
    orders = ledger["orders"]
    lines = ledger["order_items"]
    with store.transaction() as transaction:
        fact_inputs = run_in_parallel(
            store.spark,
            lambda: make_sales_key_assigner(orders, lines),
            lambda: transaction.replace(
                "dim_date", dimensions.build_date_dimension(orders)
            ),
            lambda: transaction.replace(
                "dim_customer",
                dimensions.build_customer_dimension(ledger["customers"], requests),
            ),
            lambda: transaction.replace(
                "dim_product",
                dimensions.build_product_dimension(ledger["products"], requests),
            ),
        )
        fact = cluster_by_date(build_sales_fact(orders, lines, *fact_inputs))
        check_fact_keys(
            transaction.replace(FACT, fact, partition_by=[FACT_PARTITION]), transaction
        )
    transaction.register(namespace, *WAREHOUSE_TABLES)
    return store.spark.table(f"{namespace}.{FACT}").select(*FACT_COLUMNS)
