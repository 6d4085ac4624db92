"""Schemas, constraints, defaults and storage for the four ledger tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.money import AMOUNT, DISCOUNT, PRICE
from martwright.operators.constraints import Field, TableSpec
from martwright.operators.keys import get_max_key, number_rows
from martwright.sources.store import Snapshot, TableStore, Transaction

# Ledger table schemas, with column types and constraints.
CUSTOMERS = TableSpec(
    "customers",
    (
        Field("customer_id", "bigint"),
        Field("customer_name", required=True, max_length=100),
        Field("email", max_length=100),
        Field("phone", max_length=20),
        Field("address"),
        Field("city", max_length=50),
        Field("state", max_length=50),
        Field("country", max_length=50),
        Field("postal_code", max_length=20),
        Field("created_at", "timestamp_ntz"),
    ),
)

PRODUCTS = TableSpec(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", required=True, max_length=100),
        Field("category", max_length=50),
        Field("subcategory", max_length=50),
        Field("price", PRICE, required=True),
        Field("cost", PRICE),
        Field("supplier_id", "bigint"),
        Field("created_at", "timestamp_ntz"),
    ),
)

ORDERS = TableSpec(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("customer_id", "bigint", parent="customers"),
        Field("order_date", "timestamp_ntz"),
        Field("status", max_length=20),
        Field("shipping_method", max_length=50),
        Field("shipping_cost", PRICE),
        Field("total_amount", AMOUNT),
    ),
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        Field("order_item_id", "bigint"),
        Field("order_id", "bigint", parent="orders"),
        Field("product_id", "bigint", parent="products"),
        Field("quantity", "int", required=True),
        Field("unit_price", PRICE, required=True),
        Field("discount", DISCOUNT),
    ),
)

TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)


def line_defaults() -> dict[str, Column]:
    """Return the column defaults for an order line, which do not depend on the load time."""
    return {"discount": F.lit(0).cast(DISCOUNT)}


def column_defaults(spec: TableSpec, load_time: datetime) -> dict[str, Column]:
    """Return a table's default values for columns omitted from an insert."""
    if spec is ORDER_ITEMS:
        return line_defaults()
    if spec is ORDERS:
        return {
            "order_date": timestamp_ntz_literal(load_time),
            "status": F.lit("pending"),
        }
    return {"created_at": timestamp_ntz_literal(load_time)}


class Ledger:
    """A ledger backed by a table store and published to a catalog ``namespace``.

    ``initial_tables`` maps names to existing tables that seed the ledger as is. The first transaction copies
    each one into the store along with its own changes, after which the initial table is ignored.
    """

    def __init__(
        self,
        store: TableStore,
        namespace: str,
        initial_tables: Mapping[str, DataFrame] | None = None,
    ):
        self.store = store
        self.namespace = namespace
        self._opening = dict(initial_tables or {})

    def read(self, spec: TableSpec, snapshot: Snapshot | None = None) -> DataFrame:
        """Read a table from the given snapshot or transaction, defaulting to the published version."""
        snapshot = self.store.snapshot() if snapshot is None else snapshot
        if self._is_opening(snapshot, spec):
            return spec.conform(self._opening[spec.name])
        return snapshot.read(spec.name, or_empty=spec.schema)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Yield a transaction, then publish all four tables, creating the namespace and any missing tables."""
        with self.store.transaction() as transaction:
            yield transaction
            for spec in TABLES:
                self._take_over(transaction, spec)
                transaction.create(spec.name, spec.schema)
        transaction.register(self.namespace, *(spec.name for spec in TABLES))

    def last_id(self, snapshot: Snapshot, spec: TableSpec) -> int:
        """Return the last assigned serial id. The store tracks it, so the table is scanned at most once."""
        stored_id = snapshot.progress.get(f"last_{spec.key}")
        return (
            get_max_key(self.read(spec, snapshot), spec.key)
            if stored_id is None
            else stored_id
        )

    def reserve_ids(
        self, transaction: Transaction, spec: TableSpec, last_id: int
    ) -> None:
        transaction.progress[f"last_{spec.key}"] = last_id

    def with_serial_ids(
        self, transaction: Transaction, spec: TableSpec, df: DataFrame, order_by: str
    ) -> DataFrame:
        """Assign the table's next consecutive ids, ordered by the unique column ``order_by``."""
        last_id = self.last_id(transaction, spec)
        numbered = number_rows(df, [order_by], spec.key, after=last_id)
        self.reserve_ids(transaction, spec, last_id + numbered.count())
        return numbered

    def insert(self, transaction: Transaction, spec: TableSpec, df: DataFrame) -> None:
        """Append rows whose ids are already assigned."""
        df = spec.conform(df)
        if self._is_opening(transaction, spec):
            df = self.read(spec, transaction).unionByName(df)
        transaction.append(spec.name, df)

    def update(self, transaction: Transaction, spec: TableSpec, df: DataFrame) -> None:
        """Upsert rows by primary key without rewriting the other rows."""
        self._take_over(transaction, spec)
        transaction.upsert(spec.name, spec.conform(df), [spec.key])

    def _take_over(self, transaction: Transaction, spec: TableSpec) -> None:
        if self._is_opening(transaction, spec):
            transaction.replace(spec.name, self.read(spec, transaction))

    def _is_opening(self, snapshot: Snapshot, spec: TableSpec) -> bool:
        return spec.name in self._opening and spec.name not in snapshot
