"""Tests for the ledger pipeline. All customers, products and requests are synthetic."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.plans.ledger import audits, batch, bootstrap, pricing, queries
from martwright.plans.ledger.load_window import get_next_window
from martwright.plans.ledger.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
    Ledger,
)
from martwright.session import session_settings
from martwright.sources.workspace import materialize
from tests.support.compare import assert_rows, collect_sorted_rows, fetch_sql_rows
from tests.support.frames import make_df, make_requests_df, stopping_at_commit
from tests.support.plans import shuffled_columns

NOW = datetime(2025, 4, 18)
PRICE = Decimal("10.10")

INITIAL_TABLES = {
    CUSTOMERS: [
        {"customer_id": 7, "customer_name": "Ann", "city": "Ash", "phone": "1"}
    ],
    PRODUCTS: [
        {
            "product_id": 3,
            "product_name": "Spade",
            "price": PRICE,
            "cost": Decimal("5.00"),
        }
    ],
    ORDERS: [
        {
            "order_id": 20,
            "customer_id": 7,
            "shipping_cost": Decimal("15.00"),
            "total_amount": Decimal("0.00"),
        }
    ],
    ORDER_ITEMS: [
        {
            "order_item_id": 50,
            "order_id": 20,
            "product_id": 3,
            "quantity": 2,
            "unit_price": PRICE,
        }
    ],
}

REQUESTS = [
    {"kind": "reprice", "product_id": 3, "factor": Decimal("1.05")},
    {
        "kind": "line",
        "order_request_id": 3,
        "product_id": 3,
        "quantity": 1,
        "discount": Decimal("0.15"),
    },
    {"kind": "order", "customer_id": 7, "omitted": ["order_date", "status"]},
    {"kind": "order", "customer_id": 99},
    {"kind": "line", "order_request_id": 4, "product_id": 3, "quantity": 1},
    {"kind": "customer", "new_customer": {"customer_name": None}},
    {"kind": "customer", "new_customer": {"customer_name": "Bo"}},
    {
        "kind": "product",
        "new_product": {"product_name": "Rake", "price": Decimal("4.00")},
    },
    {"kind": "patch", "customer_id": 7, "field_name": "city", "new_value": "Elm"},
    {"kind": "patch", "customer_id": 7, "field_name": "city", "new_value": ""},
    {
        "kind": "patch",
        "customer_id": 8,
        "field_name": "city",
        "new_value": "an id that Bo is about to get",
    },
    {"kind": "refund"},
]


@pytest.fixture
def ledger(spark, store, namespace):
    return Ledger(
        store,
        namespace,
        {
            spec.name: make_df(spark, spec.schema, rows)
            for spec, rows in INITIAL_TABLES.items()
        },
    )


def test_apply_batch_is_idempotent_across_failures_and_duplicate_requests(
    spark, ledger, namespace
):
    requests_df = make_requests_df(spark, *REQUESTS)
    with stopping_at_commit():
        batch.apply_batch(ledger, requests_df, NOW)
    for _ in range(2):
        batch.apply_batch(ledger, requests_df.union(requests_df), NOW)

    customers_df, products_df, orders_df, lines_df = (
        spark.table(f"{namespace}.{spec.name}") for spec in TABLES
    )
    assert_rows(
        customers_df.select(
            "customer_id", "customer_name", "city", "phone", "created_at"
        ),
        [(7, "Ann", "Elm", "1", None), (8, "Bo", None, None, NOW)],
    )
    assert_rows(
        products_df.select("product_id", "price", "cost"),
        [(3, Decimal("10.61"), Decimal("5.25")), (4, Decimal("4.00"), None)],
    )
    assert_rows(
        orders_df,
        [
            (20, 7, None, None, None, 15, 0),
            (21, 7, NOW, "pending", None, None, Decimal("8.58")),
        ],
    )
    assert_rows(
        lines_df, [(50, 20, 3, 2, PRICE, None), (51, 21, 3, 1, PRICE, Decimal("0.15"))]
    )

    log_df = batch.read_request_log(ledger.store.snapshot())
    assert_rows(
        log_df.select("request_id"),
        [(request_id,) for request_id in range(1, len(REQUESTS) + 1)],
    )
    assert_rows(
        log_df.select("request_id", F.inline("violations")),
        [
            (4, "customer_id", "foreign_key"),
            (5, "order_request_id", "foreign_key"),
            (6, "customer_name", "not_null"),
            (10, "new_value", "empty"),
            (11, "customer_id", "foreign_key"),
            (12, "kind", "unknown_kind"),
        ],
    )


def test_new_ledger_assigns_sequential_ids_across_batches(spark, store, namespace):
    ledger = Ledger(store, namespace)
    requests = [
        {"kind": "customer", "new_customer": {"customer_name": name}} for name in "abc"
    ]
    batch.apply_batch(ledger, make_requests_df(spark, *requests[:2]), NOW)
    batch.apply_batch(ledger, make_requests_df(spark, *requests), NOW)
    customers_df = spark.table(f"{namespace}.customers")
    assert_rows(
        customers_df.select("customer_id", "customer_name"),
        [(1, "a"), (2, "b"), (3, "c")],
    )
    assert spark.table(f"{namespace}.order_items").columns == ORDER_ITEMS.columns


@pytest.mark.parametrize("resent", [False, True])
def test_lines_match_orders_in_earlier_and_later_batches(
    spark, ledger, namespace, resent
):
    line = {"kind": "line", "product_id": 3, "quantity": 1, "discount": Decimal("0.15")}
    order = {
        "kind": "order",
        "customer_id": 7,
        "new_order": {"shipping_cost": Decimal("1.00")},
    }
    line_by_order = {
        request_id: {**line, "order_request_id": request_id}
        for request_id in (2, 3, 99)
    }
    requests_df = make_requests_df(
        spark,
        line_by_order[2],
        order,
        {**order, "customer_id": 99},
        *line_by_order.values(),
    )
    for first_id, last_id in ((1, 1), (2, 3), (4, 6)):
        batch.apply_batch(
            ledger,
            requests_df.filter(
                F.col("request_id").between(1 if resent else first_id, last_id)
            ),
            NOW,
        )

    # Each line amount is 8.585, so rounding per batch would give a different total.
    totals_df = spark.table(f"{namespace}.orders").select("order_id", "total_amount")
    assert_rows(totals_df, [(20, 0), (21, Decimal("18.17"))])
    assert_rows(
        ledger.read(ORDER_ITEMS).select("order_item_id", "order_id"),
        [(50, 20), (51, 21), (52, 21)],
    )
    log_df = batch.read_request_log(ledger.store.snapshot())
    assert_rows(
        log_df.select("request_id", "row_id"),
        [(1, 51), (2, 21), (3, None), (4, 52), (5, None)],
    )
    assert_rows(ledger.store.read(batch.PENDING_LINES).select("request_id"), [(6,)])


def test_patches_write_only_updated_customers(spark, store, namespace):
    customers_df = make_df(
        spark,
        CUSTOMERS.schema,
        [{"customer_id": n, "customer_name": "x"} for n in range(50)],
    )
    patches = [
        {"kind": "patch", "customer_id": n, "field_name": "city", "new_value": "Elm"}
        for n in range(3)
    ]
    batch.apply_batch(
        Ledger(store, namespace, {CUSTOMERS.name: customers_df}),
        make_requests_df(spark, *patches),
        NOW,
    )
    assert spark.read.parquet(store.snapshot().folders(CUSTOMERS.name)[-1]).count() == 3
    assert_rows(
        spark.table(f"{namespace}.customers").groupBy("city").count(),
        [("Elm", 3), (None, 47)],
    )


def test_write_back_totals_is_atomic_and_idempotent(ledger):
    with ledger.transaction():
        pass
    with stopping_at_commit():
        pricing.write_back_totals(ledger)
    assert_rows(ledger.read(ORDERS).select("total_amount"), [(0,)])
    for _ in range(2):
        assert_rows(
            pricing.write_back_totals(ledger).select("total_amount"),
            [(Decimal("35.20"),)],
        )


def test_bootstrap_loads_seed_rows_cascades_rejections_and_is_idempotent(
    spark, store, namespace
):
    seed_rows = {
        CUSTOMERS: [
            {"customer_name": "Ann"},
            {"customer_name": "Bo", "phone": "0" * 21},
        ],
        ORDERS: [
            {"customer_id": 1},
            {"customer_id": None, "status": None},
            {"customer_id": 2},
        ],
        ORDER_ITEMS: [
            {"order_id": order_id, "quantity": 1, "unit_price": PRICE}
            for order_id in (1, 3)
        ],
    }
    extracts = {
        spec.name: bootstrap.create_seed_rows(spark, spec, rows, NOW)
        for spec, rows in seed_rows.items()
    }
    ledger = Ledger(store, namespace)
    expected = [
        ("customers", 1, 1, 3),
        ("products", 0, 0, 1),
        ("orders", 2, 1, 4),
        ("order_items", 1, 1, 3),
    ]
    for _ in range(2):
        assert_rows(
            bootstrap.bootstrap_ledger(ledger, extracts, f"{namespace}_dwh"), expected
        )
    assert_rows(
        ledger.read(ORDERS).select("order_id", "order_date", "status"),
        [(1, NOW, "pending"), (2, NOW, None)],
    )
    assert_rows(
        store.read("rejected_order_items").select(F.inline("violations")),
        [("order_id", "foreign_key")],
    )
    assert spark.catalog.databaseExists(f"{namespace}_dwh")


def test_load_window_is_invalid_when_start_is_after_end(spark):
    latest_order_date = datetime(2025, 4, 17, 0, 0, 1)
    window_df = get_next_window(
        make_df(spark, "order_date timestamp_ntz", [(latest_order_date,), (None,)]), NOW
    )
    assert_rows(
        window_df, [(latest_order_date, datetime(2025, 4, 18, 0, 0, 1), NOW, False)]
    )


def test_update_targets_are_sampled_uniformly_from_existing_rows(spark, medium_dir):
    sample = collect_sorted_rows(
        queries.update_target_sample(spark, medium_dir, size=400)
    )
    for spec in (CUSTOMERS, PRODUCTS):
        ids = sorted(
            row_id
            for (row_id,) in fetch_sql_rows(
                medium_dir, f"SELECT {spec.key} FROM shop_{spec.name}"
            )
        )
        sampled_ids = {
            sampled_id for name, _, sampled_id in sample if name == spec.name
        }
        assert len(sampled_ids) == 400 and sampled_ids <= set(ids)
        assert abs(len(sampled_ids.intersection(ids[: len(ids) // 2])) - 200) <= 50


def test_constraint_audit_shuffles_single_keys_instead_of_full_rows(strained):
    (line,), (order,) = INITIAL_TABLES[ORDER_ITEMS], INITIAL_TABLES[ORDERS]
    lines = [
        line,
        {**line, "product_id": 4},
        {**line, "order_item_id": 51, "order_id": 21, "product_id": None},
    ]
    rows_by_table = {**INITIAL_TABLES, ORDERS: [order, order], ORDER_ITEMS: lines}
    tables = {
        spec.name: materialize(make_df(strained, spec.schema, rows_by_table[spec]))
        for spec in TABLES
    }
    # Grow products past the broadcast threshold so that only the unmatched product IDs can be broadcast.
    extra_products_df = strained.range(100, 20_000).selectExpr(
        "id AS product_id", "'Hoe' AS product_name", "1.00 AS price"
    )
    tables["products"] = materialize(
        tables["products"].unionByName(extra_products_df, allowMissingColumns=True)
    )
    with session_settings(
        strained, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), shuffled_columns() as shuffles:
        violations_df = materialize(audits.find_constraint_violations(tables))
    assert_rows(
        violations_df,
        [
            ("orders", 20, "order_id", "primary_key"),
            ("order_items", 50, "order_item_id", "primary_key"),
        ]
        * 2
        + [
            ("order_items", 50, "product_id", "foreign_key"),
            ("order_items", 51, "order_id", "foreign_key"),
        ],
    )
    assert shuffles and all(
        sum(name.endswith("_id") for name in columns) == 1 for columns in shuffles
    )
