from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import islice
from unittest import mock

import pytest
from pyspark.sql import functions as F

from martwright.plans.ledger.extracts import load_shop_tables
from martwright.plans.ledger.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TABLES,
)
from martwright.plans.warehouse import load, queries, restatement, sketches, sync
from martwright.plans.warehouse.recommendations import recommend
from martwright.sources.store import Transaction
from tests.support.compare import (
    assert_rows,
    physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.frames import make_df, make_requests_df, stopping_at_commit
from tests.support.plans import shuffled_columns

JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 1) for month in (1, 2, 3))
PRICE = Decimal("10.00")

PURCHASES_SQL = """
    FROM shop_order_items JOIN shop_orders USING (order_id) JOIN shop_products USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""


@pytest.fixture
def ledger(spark):
    """Build ledger tables where one customer orders two units of one product on the first of each month."""
    item = {
        "product_id": 1,
        "quantity": 2,
        "unit_price": PRICE,
        "discount": Decimal("0.10"),
    }
    rows = {
        CUSTOMERS: [{"customer_id": 1, "customer_name": "Ann", "created_at": FEBRUARY}],
        PRODUCTS: [
            {
                "product_id": 1,
                "product_name": "Spade",
                "price": PRICE,
                "cost": Decimal("6.00"),
            }
        ],
        ORDERS: [
            {"order_id": day.month, "customer_id": 1, "order_date": day}
            for day in (JANUARY, FEBRUARY, MARCH)
        ],
        ORDER_ITEMS: [
            {"order_item_id": 10 * month, "order_id": month, **item}
            for month in (1, 2, 3)
        ],
    }
    return {spec.name: make_df(spark, spec.schema, rows[spec]) for spec in rows}


def make_reprice_request(factor, requested_at):
    return {
        "kind": "reprice",
        "product_id": 1,
        "factor": Decimal(factor),
        "requested_at": requested_at,
    }


def test_load_uses_point_in_time_values_and_is_idempotent(
    spark, ledger, store, namespace
):
    requests_df = make_requests_df(spark, make_reprice_request("1.2", FEBRUARY))
    for _ in range(2):
        fact_df = load.load_warehouse(ledger, requests_df, store, namespace)
    assert_rows(
        fact_df.select(
            "sales_key",
            "customer_key",
            "product_key",
            "date_key",
            "sales_amount",
            "profit_amount",
        ),
        [
            (1, None, 1, 1, 18, 6),
            (2, 1, 2, 32, 18, Decimal("3.60")),
            (3, 1, 2, 60, 18, Decimal("3.60")),
        ],
    )
    table_names = {table.name for table in spark.catalog.listTables(namespace)}
    assert table_names == {"dim_date", "dim_customer", "dim_product", "fact_sales"}
    february_df = spark.table(f"{namespace}.fact_sales").filter(
        "order_month = '2025-02-01'"
    )
    assert (
        february_df.count() == 1
        and "PartitionFilters: [isnotnull(order_month" in physical_plan(february_df)
    )

    with pytest.raises(
        load.DanglingKeyError, match="product_key holds 2"
    ), store.transaction() as transaction:
        transaction.replace(
            "dim_product", transaction.read("dim_product").filter("product_key = 1")
        )
        load.check_fact_keys(fact_df, transaction)


def test_load_shuffles_order_items_three_times_without_amount_columns(
    strained, ledger, store, namespace
):
    with shuffled_columns() as shuffles:
        fact_df = load.load_warehouse(
            ledger, make_requests_df(strained), store, namespace
        )
    assert_rows(
        fact_df.select("sales_key", "order_item_id", "profit_amount"),
        [(1, 10, 6), (2, 20, 6), (3, 30, 6)],
    )
    item_shuffles = [columns for columns in shuffles if "order_item_id" in columns]
    assert len(item_shuffles) == 3
    assert not any(
        name.endswith("_amount") for columns in item_shuffles for name in columns
    )


def test_sync_appends_versions_dates_and_facts_and_preserves_existing_rows(
    spark, ledger, store, namespace
):
    initial_tables = {**ledger, "orders": ledger["orders"].filter("order_id > 1")}
    load.load_warehouse(initial_tables, make_requests_df(spark), store, namespace)

    april = datetime(2025, 4, 1)
    item = {"product_id": 1, "quantity": 1, "unit_price": PRICE}
    new_rows = {
        CUSTOMERS: [{"customer_id": 2, "customer_name": "Bo", "created_at": MARCH}],
        ORDERS: [{"order_id": 4, "customer_id": 2, "order_date": april}],
        ORDER_ITEMS: [
            {"order_item_id": 31, "order_id": 1, **item},
            {"order_item_id": 32, "order_id": 4, **item},
        ],
    }
    sources = {
        spec.name: ledger[spec.name].union(make_df(spark, spec.schema, rows))
        for spec, rows in new_rows.items()
    }
    sources["products"] = PRODUCTS.conform(
        ledger["products"].withColumn("cost", F.lit(7))
    )
    with stopping_at_commit():
        sync.sync_warehouse(sources, store, namespace, april)
    for as_of in (april, datetime(2025, 4, 2)):
        sync.sync_warehouse(sources, store, namespace, as_of)

    dim_date, dim_customer, dim_product, fact = (
        spark.table(f"{namespace}.{name}") for name in load.WAREHOUSE_TABLES
    )
    assert_rows(
        fact.select(
            "sales_key",
            "order_item_id",
            "customer_key",
            "product_key",
            "date_key",
            "cost_amount",
        ),
        [(1, 20, 1, 1, 1, 12), (2, 30, 1, 1, 29, 12), (3, 10, None, 1, -30, 12)]
        + [(4, 31, None, 1, -30, 6), (5, 32, 2, 2, 60, 7)],
    )
    assert_rows(dim_date.select("date_id"), [(date_id,) for date_id in range(-30, 61)])
    assert_rows(
        dim_customer.select("customer_key", "effective_date"),
        [(1, FEBRUARY), (2, MARCH)],
    )
    assert_rows(
        dim_product.select("product_key", "expiry_date"), [(1, april), (2, None)]
    )


def test_sync_detects_new_order_items_without_shuffling_existing_facts(
    strained, ledger, store, namespace
):
    sync.sync_warehouse(ledger, store, namespace, MARCH)
    with shuffled_columns() as shuffles:
        sync.sync_warehouse(ledger, store, namespace, datetime(2025, 4, 1))
    assert_rows(
        store.read(load.FACT).select("order_item_id", load.SYNCED_AT),
        [(10, MARCH), (20, MARCH), (30, MARCH)],
    )
    assert shuffles and not any("order_item_id" in columns for columns in shuffles)


def test_sync_into_empty_warehouse_matches_full_load(
    spark, awkward_dir, store, namespace
):
    def collect_facts_with_natural_keys():
        """Replace surrogate keys with natural key and effective date, as sync and load assign them in different orders."""
        fact_df = store.read(load.FACT).drop(load.SYNCED_AT)
        for name in ("customer", "product"):
            dim_df = store.read(f"dim_{name}").selectExpr(
                f"{name}_key", f"{name}_id", f"effective_date AS {name}"
            )
            fact_df = fact_df.join(dim_df, f"{name}_key", "left").drop(f"{name}_key")
        return collect_sorted_rows(fact_df)

    sources = load_shop_tables(spark, awkward_dir, *TABLES)
    sync.sync_warehouse(sources, store, namespace, MARCH)
    synced_rows = collect_facts_with_natural_keys()
    load.load_warehouse(sources, make_requests_df(spark), store, namespace)
    assert synced_rows and collect_facts_with_natural_keys() == synced_rows


def test_late_arriving_reprice_is_inserted_between_versions_and_applied_once(
    spark, ledger, store
):
    products_df = ledger["products"]
    requests_df = make_requests_df(
        spark, make_reprice_request("1.2", MARCH), make_reprice_request("0.9", FEBRUARY)
    )
    restatement.load_initial_fact(
        products_df, ledger["orders"], ledger["order_items"], store
    )
    with stopping_at_commit(after_it=True):
        restatement.restate_in_increments(products_df, requests_df, store, increments=2)
    assert store.snapshot().progress == {restatement.LAST_REQUEST_ID: 1}

    restatement.load_initial_fact(
        products_df, ledger["orders"], ledger["order_items"], store
    )
    with mock.patch.object(
        Transaction, "upsert", autospec=True, side_effect=Transaction.upsert
    ) as upsert_spy:
        restatement.restate_in_increments(products_df, requests_df, store, increments=5)
    (restated_df,) = (
        call.args[2]
        for call in upsert_spy.call_args_list
        if call.args[1] == restatement.FACT
    )
    assert "GreaterThanOrEqual(order_date,2025-02-01" in physical_plan(restated_df)
    assert_rows(
        restatement.profit_fact(store).select(
            "order_item_id", "product_effective_date", "cost_amount"
        ),
        [
            (10, datetime(1970, 1, 1), 12),
            (20, FEBRUARY, Decimal("10.80")),
            (30, MARCH, Decimal("12.96")),
        ],
    )
    assert_rows(
        store.read(restatement.VERSIONS).select("expiry_date"),
        [(FEBRUARY,), (MARCH,), (None,)],
    )
    rewritten_df = spark.read.parquet(store.snapshot().folders(restatement.FACT)[-1])
    assert_rows(rewritten_df.select("order_item_id"), [(20,), (30,)])


@pytest.mark.parametrize("dataset", ["medium_dir", "awkward_dir"])
def test_buyer_estimates_are_within_five_percent(request, spark, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', date_trunc('{grain}', order_date)::DATE, category, count(*), count(DISTINCT customer_id)
            {PURCHASES_SQL} GROUP BY ALL"""
        for grain in ("month", "quarter", "year")
    )
    exact_counts = {row[:4]: row[4] for row in fetch_sql_rows(data_dir, exact_sql)}
    approx_counts = {
        row[:4]: row[4]
        for row in collect_sorted_rows(queries.approx_distinct_buyers(spark, data_dir))
    }
    assert approx_counts.keys() == exact_counts.keys()
    assert all(
        abs(approx_counts[group] - buyers) <= max(2, 0.05 * buyers)
        for group, buyers in exact_counts.items()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_finds_best_sellers_when_cardinality_far_exceeds_sketch_capacity(
    strained, partitions
):
    total, row_id = 1_200_000, F.col("id")
    product_col = (
        F.when(row_id < 1200, -1)
        .when(row_id < 1799, -2)
        .when(row_id >= 800_000, -3)
        .otherwise(row_id)
    )
    items_df = strained.range(total + 5, numPartitions=partitions).select(
        F.when(row_id < total, product_col)
    )
    actual = {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            sketches.estimate_best_sellers(items_df.toDF("product_id"))
        )
    }
    assert actual.keys() == {-1, -3}
    for product_id, count in {-1: 1200, -3: 400_000}.items():
        assert actual[product_id] == (pytest.approx(count, abs=total / 2000), total)


def get_purchases(data_dir, date_operator):
    purchases = defaultdict(set)
    sql = f"SELECT customer_id, product_id {PURCHASES_SQL} AND quantity > 0 AND order_date {date_operator} '2025-01-01'"
    for customer, product in fetch_sql_rows(data_dir, sql):
        purchases[customer].add(product)
    return purchases


def get_validated_recommendations(spark, data_dir):
    """Return recommendations by customer, asserting that each list is complete and excludes past purchases."""
    history = get_purchases(data_dir, "<")
    catalogue = set().union(*history.values())
    recs = defaultdict(list)
    for customer, rank, product in collect_sorted_rows(
        queries.product_recommendations(spark, data_dir)
    ):
        recs[customer].append(product)
        assert rank == len(recs[customer])
    assert recs.keys() <= history.keys()
    for customer, purchased in history.items():
        candidates = catalogue - purchased
        assert (
            len(candidates.intersection(recs[customer]))
            == len(recs[customer])
            == min(10, len(candidates))
        )
    return recs


def test_recommendations_are_complete_for_customers_with_few_candidates(
    spark, awkward_dir
):
    assert any(
        len(products) < 10
        for products in get_validated_recommendations(spark, awkward_dir).values()
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(5)
    history = {
        customer: set(rng.sample(range(80), rng.randint(1, 30)))
        for customer in range(40)
    }
    history |= {40: set(range(2500)), 41: set(range(2494)), 42: set(range(1200))}
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_totals = Counter(product % 4 for product in buyer_counts.elements())

    def get_top_ten(products):
        category_counts = Counter(product % 4 for product in products)
        weights = [
            category_counts[c] / category_totals[c] + 3 / buyer_counts.total()
            for c in range(4)
        ]
        return sorted(
            buyer_counts.keys() - products,
            key=lambda p: (-buyer_counts[p] * weights[p % 4], p),
        )[:10]

    rows = [
        (customer, product, product % 4)
        for customer, products in history.items()
        for product in products
    ]
    assert_rows(
        recommend(
            make_df(spark, "customer_id bigint, product_id bigint, shelf bigint", rows)
        ),
        [
            (customer, *ranked)
            for customer in history
            for ranked in enumerate(get_top_ten(history[customer]), start=1)
        ],
    )


def test_recommendations_beat_popularity_baseline_on_holdout_purchases(
    spark, medium_dir
):
    history = get_purchases(medium_dir, "<")
    holdout = get_purchases(medium_dir, ">=")
    recs = get_validated_recommendations(spark, medium_dir)
    buyer_counts = Counter(product for seen in history.values() for product in seen)
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    targets = {
        customer: holdout[customer] - seen
        for customer, seen in history.items()
        if holdout[customer] - seen
    }

    def count_hits(recommender):
        return sum(
            not purchased.isdisjoint(recommender(customer))
            for customer, purchased in targets.items()
        )

    assert len(targets) >= 500
    assert count_hits(recs.get) > 1.1 * count_hits(
        lambda customer: islice((p for p in popular if p not in history[customer]), 10)
    )
