from __future__ import annotations

import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal
from itertools import product

import pytest

from martwright.operators import synthesis
from martwright.operators.constraints import get_valid_rows, check_table
from martwright.plans.ledger import batch
from martwright.plans.ledger.extracts import RUN_TIME, load_shop_tables
from martwright.plans.ledger.tables import CUSTOMERS, ORDERS, PRODUCTS, Ledger
from martwright.plans.profiles.feeds import ATTRIBUTES
from martwright.plans.synthetic import queries, shop
from martwright.plans.synthetic.subscribers import make_feed
from tests.support.compare import (
    assert_rows,
    assert_distribution,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.frames import make_df


def collect_columns(df):
    return df.toArrow().to_pydict()


def expected_next_ids(data_dir, spec):
    ((row_count, max_id),) = fetch_sql_rows(
        data_dir, f"SELECT count(*), max({spec.key}) FROM shop_{spec.name}"
    )
    return list(range(max_id + 1, max_id + row_count + 1))


def test_demographics_are_uniform(spark, medium_dir):
    columns = collect_columns(queries.synth_demographics(spark, medium_dir))
    ((row_count,),) = fetch_sql_rows(
        medium_dir, "SELECT count(*) FROM subscriber_demographics"
    )
    assert sorted(columns.pop("customer_id")) == list(range(1, row_count + 1))
    assert tuple(columns) == ATTRIBUTES["demographics"]
    assert [len(set(values)) for values in columns.values()] == [
        5,
        2,
        5,
        5,
        5,
        3,
        6,
        5,
        9,
        4,
        6,
    ]
    for values in columns.values():
        assert_distribution(values, set(values) - {None})


def test_usage_follows_weighted_distributions(spark, medium_dir):
    columns = collect_columns(queries.synth_usage(spark, medium_dir))
    assert_distribution(columns["data_consumption"], {"Low": 30, "Mid": 50, "High": 20})
    assert_distribution(columns["call_consumption"], {"Low": 25, "Mid": 50, "High": 25})
    assert_distribution(
        columns["device_type"], {"iPhone": 35, "Samsung": 40, "Other": 25}
    )
    assert_distribution(
        columns["voice_call_quality"],
        {"Excellent": 40, "Good": 30, "Fair": 20, "Poor": 10},
    )
    assert_distribution(columns["roaming_usage"], ["Frequent", "Occasional", "Never"])


def test_lifestyle_attributes_are_independent(spark):
    rows = collect_sorted_rows(make_feed(spark, "lifestyle", 50_000))
    assert_distribution(
        [row[1:] for row in rows],
        list(product(*[("Yes", "No")] * 4, ("Frequent", "Occasional"))),
    )


def test_generated_rows_depend_on_seed_but_not_table_size(spark):
    baseline_rows = collect_sorted_rows(make_feed(spark, "usage", 50))
    assert collect_sorted_rows(make_feed(spark, "usage", 500))[:50] == baseline_rows
    assert collect_sorted_rows(make_feed(spark, "usage", 50, seed=1)) != baseline_rows


def test_flat_order_values_are_uniformly_distributed(spark):
    columns = collect_columns(shop.make_flat_orders(spark, 60_000))
    assert_distribution(
        columns["customer_name"], [f"Customer_{number}" for number in range(1, 501)]
    )
    assert_distribution(
        columns["product"], [f"Product_{number}" for number in range(1, 101)]
    )
    assert_distribution(
        columns["order_date"],
        [str(date(2024, 1, 1) + timedelta(days=days)) for days in range(365)],
    )
    assert_distribution(
        [min((amount - 50) // 990, 4) for amount in columns["amount"]], range(5)
    )
    assert all(amount == round(amount, 2) <= 5000 for amount in columns["amount"])


def test_customers_satisfy_ledger_constraints_and_continue_id_sequence(
    spark, small_dir
):
    customers_df = queries.synth_customers(spark, small_dir)
    columns = collect_columns(get_valid_rows(check_table(customers_df, CUSTOMERS, {})))
    assert sorted(columns.pop("customer_id")) == expected_next_ids(small_dir, CUSTOMERS)
    assert set(columns.pop("created_at")) == {RUN_TIME}
    assert all(all(values) and len(set(values)) >= 5 for values in columns.values())
    for column_name, pattern in {
        "email": r"[^@]+@example\.com",
        "state": "[A-Z]{2}",
        "postal_code": r"\d{5}",
    }.items():
        assert all(re.fullmatch(pattern, value) for value in columns[column_name])


def test_products_have_valid_subcategories_and_margins(spark):
    columns = collect_columns(shop.make_products(spark, 20_000, RUN_TIME, after=7))
    assert min(columns["product_id"]) == 8
    category_pairs = [
        (category, subcategory)
        for category, subcategories in shop.CATEGORIES.items()
        for subcategory in subcategories
    ]
    assert_distribution(
        zip(columns["category"], columns["subcategory"]), category_pairs
    )
    assert_distribution(columns["supplier_id"], range(1, 6))
    assert_distribution(
        [min((price - 10) // 398, 4) for price in columns["price"]], range(5)
    )
    for price, cost in zip(columns["price"], columns["cost"]):
        assert (
            round(price * Decimal("0.4"), 2)
            <= cost
            <= price * Decimal("0.7") + Decimal("0.005")
        )


def test_orders_have_valid_foreign_keys_and_totals(spark, medium_dir):
    prices = dict(
        fetch_sql_rows(medium_dir, "SELECT product_id, price FROM shop_products")
    )
    customer_ids = {
        customer_id
        for (customer_id,) in fetch_sql_rows(
            medium_dir, "SELECT customer_id FROM shop_customers"
        )
    }
    ((window_start,),) = fetch_sql_rows(
        medium_dir, "SELECT max(order_date) + INTERVAL 1 DAY FROM shop_orders"
    )
    lines = queries.synth_orders_with_lines(spark, medium_dir).collect()
    lines_by_order = defaultdict(list)
    for line in lines:
        lines_by_order[line.order_id].append(line)

    assert sorted(lines_by_order) == expected_next_ids(medium_dir, ORDERS)
    for order_lines in lines_by_order.values():
        order = order_lines[0]
        assert sorted(line.line_no for line in order_lines) == list(
            range(1, len({line.product_id for line in order_lines}) + 1)
        )
        assert order.customer_id in customer_ids
        assert (
            window_start
            <= order.order_date
            <= RUN_TIME - timedelta(days=2 * (order.status == "completed"))
        )
        assert (order.shipping_cost == 0) == (order.shipping_method == "Standard")
        unrounded_total = order.shipping_cost + sum(
            prices[line.product_id] * line.quantity * (1 - line.discount)
            for line in order_lines
        )
        assert order.total_amount == unrounded_total.quantize(
            Decimal("0.01"), ROUND_HALF_EVEN
        )
    assert_distribution(map(len, lines_by_order.values()), range(1, 6))
    assert_distribution(
        [order_lines[0].status for order_lines in lines_by_order.values()],
        ["pending", "processing", "shipped", "completed"],
    )
    assert_distribution(
        [order_lines[0].shipping_cost for order_lines in lines_by_order.values()],
        {0: 3, 10: 2, 15: 2, 20: 2},
    )
    assert_distribution([line.quantity for line in lines], range(1, 6))
    assert_distribution(
        [line.discount * 100 for line in lines], [0, 0, 0, 5, 10, 15, 20]
    )


@pytest.mark.parametrize(
    ("latest", "count"),
    [(datetime(2025, 4, 15), 10), (datetime(2025, 4, 15, 0, 0, 0, 1), 0)],
)
def test_order_generation_requires_two_day_window(
    spark, small_dir, store, latest, count
):
    customers_df, products_df = load_shop_tables(
        spark, small_dir, CUSTOMERS, PRODUCTS
    ).values()
    orders_df = make_df(spark, ORDERS.schema, [{"order_id": 1, "order_date": latest}])
    shop.write_orders(
        *shop.make_orders(customers_df, products_df, orders_df, 10, RUN_TIME), store
    )
    assert store.read(shop.NEW_ORDERS).count() == count


def test_each_order_samples_from_all_products_without_replacement(spark, medium_dir):
    samples = collect_sorted_rows(queries.order_product_sample(spark, medium_dir))
    assert {row[:1] for row in samples} == set(
        fetch_sql_rows(medium_dir, "SELECT order_id FROM shop_orders")
    )
    assert len({(order_id, product_id) for order_id, _, product_id in samples}) == len(
        samples
    )
    assert_distribution(
        [row[2:] for row in samples],
        fetch_sql_rows(medium_dir, "SELECT product_id FROM shop_products"),
    )


def test_ledger_accepts_all_synthetic_updates(spark, small_dir, store, namespace):
    ledger = Ledger(
        store, namespace, load_shop_tables(spark, small_dir, CUSTOMERS, PRODUCTS)
    )
    batch.apply_batch(ledger, queries.synth_update_requests(spark, small_dir), RUN_TIME)
    product_count = ledger.read(PRODUCTS).count()
    applied_df = (
        batch.read_request_log(store.snapshot())
        .filter("violations IS NULL")
        .dropDuplicates(["request_id"])
    )
    assert_rows(
        applied_df.groupBy("kind").count(),
        [("patch", product_count), ("reprice", product_count)],
    )


def test_synthesize_respects_bounds_and_foreign_keys(spark):
    column_specs = {
        "owner": synthesis.ForeignKey(
            make_df(spark, "key string", [("a",), ("b",), ("z",)]), "key"
        ),
        "number": synthesis.integers(-1, 1),
        "day": synthesis.uniform_dates(date(2024, 2, 28), date(2024, 3, 1)),
        "time": synthesis.uniform_timestamps(
            datetime(2024, 3, 31, 2, 0, 0), datetime(2024, 3, 31, 2, 0, 1)
        ),
    }
    generated = collect_columns(synthesis.synthesize(spark, 5000, "id", column_specs))
    assert_distribution(generated["owner"], "abz")
    assert_distribution(generated["number"], [-1, 0, 1])
    assert_distribution([day.day for day in generated["day"]], [28, 29, 1])
    assert_distribution(
        generated["time"], [datetime(2024, 3, 31, 2, 0, second) for second in (0, 1)]
    )


def test_invalid_column_specs_are_rejected(spark):
    with pytest.raises(ValueError, match="inverted"):
        synthesis.integers(2, 1)
    with pytest.raises(ValueError, match="no rows"):
        synthesis.synthesize(
            spark, 1, "id", {"owner": synthesis.ForeignKey(spark.range(0), "id")}
        )
