"""Check reports on a small synthetic dataset against hand-computed results: ties, nulls, interval bounds, rounding."""

from __future__ import annotations

import json
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from martwright.registry import QUERIES
from tests.support.awkward import write_dataset
from tests.support.compare import assert_rows


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def make_json_table(fields, deliveries):
    lines = [
        (day, json.dumps(record))
        for day, rows in deliveries.items()
        for record in table(fields, *rows)
    ]
    return table(
        "line_id delivered_on json_text",
        *((line_id, *line) for line_id, line in enumerate(lines, start=1)),
    )


def make_log_record(time_str, usage):
    return f"======== Thu Apr  3 {time_str} UTC 2025 ========\nCPU Usage:\n{usage}%\nDisk Usage:\n{usage}% of 9G\n"


EPOCH = datetime(1970, 1, 1)
OLD_YEAR = datetime(2024, 12, 31, 23, 59, 59)
NEW_YEAR = datetime(2025, 1, 1)
NEXT_WEEK = datetime(2025, 1, 7, 12)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))

# Customer 1's city change and product 1's price increase take effect at 2025-01-01 00:00:00, the timestamp of order 2.
TABLES = {
    "subscriber_demographics": table(
        "customer_id home_emirate",
        (1, "Dubai"),
        (1, "Dubai"),
        (1, "dubai"),
        (2, None),
        (3, ""),
        (None, "NA"),
    ),
    "subscriber_usage": table(
        "customer_id international_calling",
        (1, "Yes"),
        (1, "No"),
        (2, "yes"),
        (None, "Yes"),
    ),
    "subscriber_lifestyle": table("customer_id", (1,), (2,), (3,), (None,)),
    "flat_orders": table(
        "order_id loaded_on customer_name product amount order_date",
        (1, APRIL, "b", "Spade", 1.005, "2025-01-31"),
        (2, APRIL, "B", None, 1.01, "2025-01-01"),
        (3, APRIL, None, "Spade", -0.125, "2025-01-02"),
        (4, APRIL, "b", "Spade", float("nan"), "2025-01-02"),
        (5, APRIL, "b", "Spade", 1e15, "2025-02-30"),
    ),
    "shop_customers": table(
        "customer_id customer_name email phone city created_at",
        (1, "Ann", " A@x.test", "000", "Ash", None),
        (2, "Bo", "a@X.test", "1-2", None, NEXT_WEEK + timedelta(seconds=1)),
        (3, "Cy", "", "(12)", "Oak", NEW_YEAR),
        (4, "Di", "12", "0 00", None, None),
    ),
    "shop_products": table(
        "product_id product_name category price cost",
        (1, "Spade", "Tools", D("10.10"), D("5.00")),
        (2, "Seed", None, D("1.00"), None),
    ),
    "shop_orders": table(
        "order_id customer_id order_date shipping_cost total_amount",
        (1, 1, OLD_YEAR, None, D("8.58")),
        (2, 1, NEW_YEAR, D("5.00"), D("19.00")),
        (3, 2, NEXT_WEEK, None, D("0.00")),
        (4, 3, None, None, None),
        (5, None, NEXT_WEEK, D("1.00"), D("9.00")),
    ),
    "shop_order_items": table(
        "order_item_id order_id product_id quantity unit_price discount",
        (1, 1, 1, 1, D("10.10"), D("0.15")),
        (2, 2, 1, 2, D("10.00"), None),
        (3, 2, 2, -1, D("1.00"), None),
        (4, 3, 9, 1, D("3.00"), None),
        (5, 4, None, 1, D("3.00"), None),
        (6, 99, 1, 1, D("50.00"), None),
    ),
    "shop_requests": [
        *table(
            "request_id kind requested_at customer_id field_name new_value",
            (1, "patch", NEW_YEAR, 1, "city", "overruled at the same instant"),
            (2, "patch", NEW_YEAR, 1, "city", "Elm"),
            (3, "patch", NEXT_WEEK, 1, "city", "Elm"),
            (4, "patch", OLD_YEAR, 3, "city", "x" * 50),
            (5, "patch", NEXT_WEEK, 9, "city", "x" * 51),
        ),
        *table(
            "request_id kind requested_at product_id factor",
            *[(6, "reprice", NEW_YEAR, 1, D("1.05"))] * 2,
        ),
        *table(
            "request_id kind requested_at order_request_id", (7, "line", NEW_YEAR, 6)
        ),
        *table(
            "request_id kind requested_at new_product",
            (8, "product", NEW_YEAR, {"price": D("100000000.00")}),
        ),
    ],
    "business_json": make_json_table(
        "business_id name city stars review_count",
        {
            JANUARY: [
                ("7", "A", "Reno"),
                ("007", "B", None),
                ("007", "B", "Reno"),
                ("x", "C", "Reno"),
            ],
            FEBRUARY: [
                ("7", "A2", "tampa"),
                ("7", "A2", "Tampa", 3.5, 6),
                ("007", "B2", None),
                ("2147483647", None),
            ],
            MARCH: [
                ("x", "C", "Tampa", 3.4, "5"),
                ("2147483648", "D", "Tampa"),
                ("2147483648", "D", "Tampa"),
            ],
        },
    ),
    "review_json": make_json_table(
        "business_id stars date review_id user_id",
        {
            FEBRUARY: [
                ("7", 5, "2024-12-31 23:59:59", "r", "mild"),
                ("7", 5, "2025-01-31 23:59:59", "r"),
                ("7", 2, "2025-01-01 00:00:00", "r", "harsh"),
                ("7", "1", "2025-02-01 00:00:00", None, "harsh"),
                ("7", 4, "2025-03-01 00:00:00", "r"),
                ("7", 4, "2025-02-30 00:00:00", "r"),
                ("X", 1, None, "r", "harsh"),
            ],
            APRIL: [*[("x", 4, None, "r")] * 5, ("X", 6, None, "r", "harsh")],
        },
    ),
    "host_texts": table(
        "text_id host origin captured_at received_at body",
        (1, "web", "top", datetime(2025, 4, 3, 10), EPOCH, "Cpu(s): 90.0 id\n"),
        (
            2,
            "web",
            "log",
            EPOCH,
            EPOCH,
            make_log_record("10:00:00", 99) + make_log_record("11:00:00", 98),
        ),
        (
            3,
            "web",
            "log",
            EPOCH,
            EPOCH,
            make_log_record("11:00:00", 30) + make_log_record("25:00:00", 97),
        ),
        (4, "web", "free", datetime(2025, 4, 3, 23, 59, 59), EPOCH, "Mem: 200 50\n"),
        (5, "web", "df", datetime(2025, 4, 4), EPOCH, None),
    ),
}


def expected_debiased_ratings():
    ratings = [("7", "mild", 5), ("7", "harsh", 2), ("X", "harsh", 1)]
    biases = defaultdict(float)
    for key_idx in [0, 1] * 10:
        for key in {rating[key_idx] for rating in ratings}:
            residuals = [
                rating[2] - 8 / 3 - biases[rating[1 - key_idx]]
                for rating in ratings
                if rating[key_idx] == key
            ]
            biases[key] = sum(residuals) / (len(residuals) + 5)
    return [("7", 2, 3.5, 8 / 3 + biases["7"]), ("X", 1, 1.0, 8 / 3 + biases["X"])]


# For queries with larger results, compare only the rows that match these filters.
RESULT_FILTERS = {
    "profile_value_shares": "attribute = 'home_emirate'",
    "profile_audience_cube": "rolled_up IN (7, 15)",
    "calendar_dimension": "date_id IN (1, 6, 7, 8, 9)",
}

EXPECTED = {
    "profile_join_gaps": [
        (1, 3, 2, 1, "multiplied", 6),
        (3, 1, 0, 1, "dropped", 0),
        (None, 1, 1, 1, "null_id", 0),
    ],
    "profile_value_shares": [
        ("demographics", "home_emirate", value, count, count / 6)
        for value, count in {"Dubai": 2, "dubai": 1, None: 1, "": 1, "NA": 1}.items()
    ],
    "profile_audience_cube": [
        (7, "Dubai", None, None, None, 1, 1),
        (7, "dubai", None, None, None, 1, 1),
        (7, None, None, None, None, 1, 0),
        (15, None, None, None, None, 2, 1),
    ],
    "star_revenue_rollup": [
        ("product", 2025, 1, "Spade", 3, 2, D("0.88")),
        ("product", 2025, 1, None, 1, 1, D("1.01")),
        ("product", None, None, "Spade", 1, 1, 0),
        ("month", 2025, 1, None, 4, 3, D("1.89")),
        ("month", None, None, None, 1, 1, 0),
        ("year", 2025, None, None, 4, 3, D("1.89")),
        ("year", None, None, None, 1, 1, 0),
        ("all", None, None, None, 5, 3, D("1.89")),
    ],
    "star_top_customers": [
        (JANUARY, 1, "B", D("1.01"), 1),
        (JANUARY, 2, "b", D("1.01"), 1),
    ],
    "ledger_request_violations": [
        (5, "city", "length"),
        (5, "customer_id", "foreign_key"),
        (6, "request_id", "primary_key"),
        (7, "order_request_id", "foreign_key"),
        (7, "quantity", "not_null"),
        (7, "unit_price", "not_null"),
        (8, "price", "precision"),
        (8, "product_name", "not_null"),
    ],
    "order_total_mismatches": [
        (2, 19, 24, "shipping_left_out"),
        (3, 0, 3, "placeholder"),
        (4, None, 3, "missing"),
        (5, 9, 1, "different"),
    ],
    "calendar_dimension": [
        (1, date(2024, 12, 31), 31, 12, 2024, 4, 2, "Tuesday", "December", False),
        (6, date(2025, 1, 5), 5, 1, 2025, 1, 7, "Sunday", "January", True),
        (7, date(2025, 1, 6), 6, 1, 2025, 1, 1, "Monday", "January", False),
        (8, date(2025, 1, 7), 7, 1, 2025, 1, 2, "Tuesday", "January", False),
    ],
    "customer_history": [
        (1, 1, "Ann", " A@x.test", "Ash", None, None, None, EPOCH, NEW_YEAR, False),
        (2, 4, "Di", "12", None, None, None, None, EPOCH, None, True),
        (3, 1, "Ann", " A@x.test", "Elm", None, None, None, NEW_YEAR, None, True),
        (4, 3, "Cy", "", "x" * 50, None, None, None, NEW_YEAR, None, True),
        (
            5,
            2,
            "Bo",
            "a@X.test",
            None,
            None,
            None,
            None,
            NEXT_WEEK + timedelta(seconds=1),
            None,
            True,
        ),
    ],
    "facts_without_version": [
        (4, "customer", "before_first_version", 2),
        (4, "product", "unknown_id", 9),
        (5, "customer", "undated_order", 3),
        (5, "product", "null_id", None),
    ],
    "category_profit_by_quarter": [
        (2024, 4, "Tools", None, 1, 0, D("8.59"), 5, D("3.59")),
        (2025, 1, "Tools", None, 1, 0, 20, D("10.50"), D("9.50")),
        (2025, 1, None, None, 2, 2, 2, None, None),
    ],
    "city_sales_at_order_time": [
        (None, "Ash", 1, 1, D("8.59"), D("8.59")),
        (None, "Elm", 1, 1, 19, 0),
    ],
    "price_version_sales": [
        (1, EPOCH, NEW_YEAR, D("10.10"), None, 1, 1, D("8.59")),
        (1, NEW_YEAR, None, D("10.61"), D("0.51"), 1, 2, 20),
        (2, EPOCH, None, 1, None, 1, -1, -1),
    ],
    "daily_sales_series": [
        (date(2024, 12, 31), False, 1, D("8.59"), D("8.59"), D("8.59")),
        (JANUARY, False, 1, 19, D("27.59"), 19),
        *(
            (date(2025, 1, day), day in (4, 5), 0, 0, D("27.59"), 19)
            for day in range(2, 7)
        ),
        (date(2025, 1, 7), False, 2, 3, 22, 22),
    ],
    "customer_value_summary": [
        (1, 2, 107, D("27.59"), 4),
        (2, 1, 101, 3, 1),
        (3, 1, None, 3, 1),
        (4, 0, None, 0, None),
    ],
    "customer_cohort_retention": [
        (date(2024, 12, 1), 0, 1, 1, 1.0),
        (date(2024, 12, 1), 1, 1, 1, 1.0),
        (JANUARY, 0, 1, 1, 1.0),
    ],
    "customer_identity_clusters": [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
    "business_snapshot_conflicts": [
        (JANUARY, "007", 2, 2, 3, False),
        (FEBRUARY, "7", 2, 2, 6, True),
    ],
    "business_snapshot_changes": [
        (JANUARY, "7", "added", None, "A", None, "Reno"),
        (JANUARY, "007", "added", None, "B", None, "Reno"),
        (JANUARY, "x", "added", None, "C", None, "Reno"),
        (FEBRUARY, "7", "moved", "A", "A2", "Reno", "Tampa"),
        (FEBRUARY, "007", "renamed", "B", "B2", "Reno", None),
        (FEBRUARY, "x", "absent", "C", None, "Reno", None),
        (MARCH, "7", "absent", "A2", None, "Tampa", None),
        (MARCH, "007", "absent", "B2", None, None, None),
        (MARCH, "x", "added", None, "C", None, "Tampa"),
        (MARCH, "2147483648", "added", None, "D", None, "Tampa"),
    ],
    "business_offset_key_audit": [
        ("7", 8, 2, "collision"),
        ("007", 8, 2, "collision"),
        ("2147483647", 83648, 1, "ok"),
        ("2147483648", None, None, "no_key"),
        ("x", None, None, "no_key"),
    ],
    "city_rating_at_review_time": [("Reno", 2, 1, 3.5), ("Tampa", 2, 1, 4.0)],
    "mart_coverage_gaps": [
        ("007", "unreviewed", 3, JANUARY, FEBRUARY),
        ("2147483648", "unreviewed", 2, MARCH, MARCH),
        ("X", "unlisted", 2, FEBRUARY, APRIL),
    ],
    "listing_rating_drift": [
        ("7", 3.5, 6, 4.0, 5, -1, False),
        ("x", 3.4, None, 4.0, 5, None, True),
        ("007", None, None, None, 0, None, None),
        ("2147483648", None, None, None, 0, None, None),
    ],
    "city_top_businesses": [
        (None, "Tampa", 1, "7", "A2", 4.0, 5),
        (None, "Tampa", 2, "x", "C", 4.0, 5),
    ],
    "business_rating_trend": [
        ("7", date(2024, 12, 1), 1, 5.0, 1, 5.0, None),
        ("7", JANUARY, 2, 3.5, 3, 4.0, 5.0),
        ("7", MARCH, 1, 4.0, 4, 4.0, None),
    ],
    "business_rating_debias": expected_debiased_ratings(),
    "host_daily_utilisation": [
        ("web", date(2025, 4, 3), 3, 20.0, 30.0, 25.0, 30),
        ("web", date(2025, 4, 4), 1, None, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory, small_dir):
    """Run the selected test cases concurrently and yield their futures, keyed by query name."""
    data_dir = write_dataset(TABLES, tmp_path_factory.mktemp("worked"), small_dir)

    def assert_query_result(name):
        assert_rows(
            QUERIES[name](spark, data_dir).filter(RESULT_FILTERS.get(name, "true")),
            EXPECTED[name],
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(assert_query_result, name) for name in query_names}


@pytest.mark.parametrize("name", EXPECTED)
def test_worked_example(outcomes, name):
    outcomes[name].result()
