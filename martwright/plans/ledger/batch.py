"""Apply a batch of requests to the ledger atomically."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.constraints import (
    VIOLATIONS,
    VIOLATIONS_TYPE,
    Check,
    TableSpec,
    get_valid_rows,
    get_rejected_rows,
    with_checks,
    with_defaults,
)
from martwright.operators.frames import union_all
from martwright.plans.ledger import requests as queue
from martwright.plans.ledger import updates
from martwright.plans.ledger.pricing import price_lines, with_totals
from martwright.plans.ledger.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Ledger,
    column_defaults,
)
from martwright.session import run_in_parallel
from martwright.sources.datasets import empty_table
from martwright.sources.store import Snapshot, Transaction
from martwright.sources.workspace import materialize

REQUEST_LOG = "request_log"
PRICE_LOG = "price_log"
# Otherwise valid line requests whose parent order has not arrived yet.
PENDING_LINES = "waiting_lines"

_REQUEST_LOG_SCHEMA = f"request_id bigint, kind string, row_id bigint, violations {VIOLATIONS_TYPE}, row_json string"
_PRICE_LOG_SCHEMA = (
    "product_id bigint, price decimal(10,2), cost decimal(10,2), applied bigint"
)


def read_request_log(snapshot: Snapshot) -> DataFrame:
    """Read all processed requests, with the row id for inserts or the violations and payload for rejections."""
    return snapshot.read(REQUEST_LOG, or_empty=_REQUEST_LOG_SCHEMA)


def read_price_log(snapshot: Snapshot) -> DataFrame:
    """Read the final price, final cost and number of applied requests per batch and repriced product."""
    return snapshot.read(PRICE_LOG, or_empty=_PRICE_LOG_SCHEMA)


def read_inserted_ids(snapshot: Snapshot, kind: str, spec: TableSpec) -> DataFrame:
    """Read the ``request_id`` and assigned primary key of every accepted insert of the given kind."""
    inserts = read_request_log(snapshot).filter(
        (F.col("kind") == kind) & F.col("row_id").isNotNull()
    )
    return inserts.select("request_id", F.col("row_id").alias(spec.key))


class _Batch:
    """Processes one batch within a transaction. Each ``apply`` method writes a disjoint set of tables."""

    def __init__(
        self,
        ledger: Ledger,
        transaction: Transaction,
        requests: DataFrame,
        load_time: datetime,
    ):
        self._ledger = ledger
        self._transaction = transaction
        self._requests = requests
        self._load_time = load_time
        # Use the pre-batch state: requests can only reference rows, and use prices, that existed when they were sent.
        self._customers = ledger.read(CUSTOMERS, transaction)
        self._products = ledger.read(PRODUCTS, transaction)

        known_kind = F.when(F.col("kind").isin(*queue.COLUMNS_BY_KIND), F.col("kind"))
        self._kinds, min_request_id = requests.agg(
            F.collect_set(known_kind), F.min("request_id")
        ).first()
        # Ids increase in arrival order, so this filter lets Parquet statistics skip log entries from older batches.
        self._done = (
            read_request_log(transaction)
            .filter(F.col("request_id") >= F.lit(min_request_id))
            .select("request_id")
        )
        self._log_entries = [empty_table(ledger.store.spark, _REQUEST_LOG_SCHEMA)]
        self._waiting: DataFrame | None = None

    def apply_customers(self) -> None:
        if "customer" in self._kinds:
            self._insert(
                "customer", CUSTOMERS, self._accept("customer", queue.check_customers)
            )
        if "patch" in self._kinds:
            patches = self._accept(
                "patch",
                lambda df: with_checks(
                    queue.check_patches(df, self._customers), updates.patch_checks()
                ),
            )
            self._log("patch", patches.select("request_id"))
            if not patches.isEmpty():
                patched_customers = updates.apply_patches(
                    self._customers, patches, only_changed=True
                )
                self._ledger.update(self._transaction, CUSTOMERS, patched_customers)

    def apply_products(self) -> None:
        if "product" in self._kinds:
            self._insert(
                "product", PRODUCTS, self._accept("product", queue.check_products)
            )
        if "reprice" in self._kinds:
            reprices = self._accept(
                "reprice",
                lambda df: with_checks(
                    queue.check_reprices(df, self._products), updates.reprice_checks()
                ),
            )
            self._log("reprice", reprices.select("request_id"))
            if not reprices.isEmpty():
                prices = self._transaction.append(
                    PRICE_LOG, updates.compute_final_prices(self._products, reprices)
                )
                repriced_products = updates.apply_prices(
                    self._products, prices, only_changed=True
                )
                self._ledger.update(self._transaction, PRODUCTS, repriced_products)

    def apply_orders(self) -> None:
        if "order" not in self._kinds and "line" not in self._kinds:
            return

        def check_orders(df: DataFrame) -> DataFrame:
            filled_df = with_defaults(
                df, column_defaults(ORDERS, self._load_time), "omitted"
            )
            return queue.check_orders(filled_df, self._customers)

        orders = self._number("order", ORDERS, self._accept("order", check_orders))
        lines = self._number(
            "line",
            ORDER_ITEMS,
            price_lines(self._accept_lines(orders), self._products, "order_id"),
        )
        run_in_parallel(
            lines.sparkSession,
            partial(
                self._ledger.insert,
                self._transaction,
                ORDERS,
                with_totals(orders, lines),
            ),
            partial(self._ledger.insert, self._transaction, ORDER_ITEMS, lines),
        )
        if REQUEST_LOG in self._transaction:
            self._renew_totals(
                lines.select("order_id")
                .distinct()
                .join(orders, "order_id", "left_anti")
            )

    def _accept_lines(self, orders: DataFrame) -> DataFrame:
        """Return valid new and pending lines, with ``order_id``, for orders accepted in this or an earlier batch."""
        lines = self._fresh("line")
        if PENDING_LINES in self._transaction:
            lines = lines.unionByName(
                self._transaction.read(PENDING_LINES).drop(VIOLATIONS)
            ).distinct()

        # Map each received order request to its assigned order id, which is null if it was rejected.
        order_requests = queue.filter_by_kind(self._requests, "order")
        lookup_dfs = [
            orders.select("request_id", "order_id"),
            order_requests.select("request_id"),
        ]
        if REQUEST_LOG in self._transaction:
            in_referenced_range = F.col("request_id") >= F.lit(
                lines.agg(F.min("order_request_id")).first()[0]
            )
            logged_orders = read_request_log(self._transaction).filter(
                in_referenced_range & (F.col("kind") == "order")
            )
            lookup_dfs.append(
                logged_orders.select("request_id", F.col("row_id").alias("order_id"))
            )
        order_lookup = (
            union_all(lookup_dfs)
            .groupBy("request_id")
            .agg(F.max("order_id"))
            .toDF("arrived", "order")
        )

        joined_lines = lines.join(
            order_lookup, F.col("order_request_id") == F.col("arrived"), "left"
        )
        has_order_ref = F.col("order_request_id").isNotNull()
        order_checks = [
            Check("order_request_id", "not_null", ~has_order_ref),
            Check(
                "order_request_id",
                "foreign_key",
                has_order_ref & F.col("order").isNull(),
            ),
        ]
        checked_lines = materialize(
            queue.check_line_contents(
                with_checks(joined_lines, order_checks), self._products
            )
        )
        is_pending = (
            has_order_ref & F.col("arrived").isNull() & (F.size(VIOLATIONS) == 1)
        )
        self._waiting = checked_lines.filter(is_pending).drop("arrived", "order")
        self._log(
            "line",
            get_rejected_rows(
                checked_lines.filter(~is_pending).drop("arrived", "order"), "request_id"
            ),
        )
        return get_valid_rows(checked_lines).withColumnRenamed("order", "order_id")

    def _renew_totals(self, order_ids: DataFrame) -> None:
        """Recompute the totals of existing orders from all their lines, so that each sum is rounded only once."""
        (min_order_id,) = order_ids.agg(F.min("order_id")).first()
        if min_order_id is not None:
            tables = (
                self._ledger.read(spec, self._transaction)
                for spec in (ORDERS, ORDER_ITEMS)
            )
            orders, lines = (
                df.filter(F.col("order_id") >= min_order_id).join(order_ids, "order_id")
                for df in tables
            )
            self._ledger.update(self._transaction, ORDERS, with_totals(orders, lines))

    def write_waiting_lines(self) -> None:
        if self._waiting is not None:
            self._transaction.replace(PENDING_LINES, self._waiting)

    def write_log(self) -> None:
        unknown_kind_df = (
            self._requests.filter(~F.col("kind").isin(*queue.COLUMNS_BY_KIND))
            .select("request_id", "kind")
            .distinct()
        )
        unknown_kind_df = unknown_kind_df.join(self._done, "request_id", "left_anti")
        entries = [
            *self._log_entries,
            with_checks(unknown_kind_df, [Check("kind", "unknown_kind", F.lit(True))]),
        ]
        self._transaction.append(REQUEST_LOG, union_all(entries))

    def _fresh(self, kind: str) -> DataFrame:
        return queue.filter_distinct_by_kind(self._requests, kind).join(
            self._done, "request_id", "left_anti"
        )

    def _accept(
        self, kind: str, validate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the unprocessed requests of the given kind that pass validation, and log the rest as rejected."""
        checked_df = materialize(validate(self._fresh(kind)))
        self._log(kind, get_rejected_rows(checked_df, "request_id"))
        return get_valid_rows(checked_df)

    def _number(self, kind: str, spec: TableSpec, df: DataFrame) -> DataFrame:
        df_with_ids = self._ledger.with_serial_ids(
            self._transaction, spec, df, "request_id"
        )
        self._log(
            kind, df_with_ids.select("request_id", F.col(spec.key).alias("row_id"))
        )
        return df_with_ids

    def _insert(self, kind: str, spec: TableSpec, df: DataFrame) -> None:
        filled_df = with_defaults(
            self._number(kind, spec, df), column_defaults(spec, self._load_time)
        )
        self._ledger.insert(self._transaction, spec, filled_df)

    def _log(self, kind: str, entries: DataFrame) -> None:
        self._log_entries.append(entries.withColumn("kind", F.lit(kind)))


def apply_batch(ledger: Ledger, requests: DataFrame, load_time: datetime) -> None:
    """Insert customers, products and orders with priced lines, then apply patches and repricing.

    New rows get serial ids in arrival order, and omitted timestamps default to ``load_time``. Lines may arrive in
    any batch: a late-arriving line updates its order's total, while an early one is buffered in ``waiting_lines``
    and priced when the order arrives. The tables and the request log are committed atomically, and requests
    already in the log are skipped, so restarts and batch replays are idempotent.
    """
    with ledger.transaction() as transaction:
        batch = _Batch(ledger, transaction, requests, load_time)
        run_in_parallel(
            ledger.store.spark,
            batch.apply_customers,
            batch.apply_products,
            batch.apply_orders,
        )
        run_in_parallel(ledger.store.spark, batch.write_log, batch.write_waiting_lines)
