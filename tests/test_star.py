from __future__ import annotations

import random
from collections import Counter
from datetime import date

import pytest
from martwright.plans.star.name_matches import match_names
from tests.support.compare import assert_rows
from tests.support.frames import make_df
from tests.support.plans import shuffled_columns

APRIL, JULY = date(2024, 4, 1), date(2024, 7, 1)


@pytest.fixture
def orders(spark):
    return make_df(
        spark,
        "order_id bigint, customer_name string, product string, amount double, order_date string, loaded_on date",
        [
            (1, "Zed", "Spade", 100.0, "2024-03-05", APRIL),
            (2, "Ann", "Spade", 250.5, "2024-02-29", APRIL),
            (3, "Zed", "Rake", 75.25, "2024-03-05", APRIL),
            (4, None, "Rake", 60.0, "2024-02-30", APRIL),
            (2, "Bo", "Spade", 20.0, "2024-02-29", JULY),
        ],
    )


def test_match_names_agrees_with_brute_force_comparison(spark):
    def is_within_one_edit(a, b):
        a, b = (name.strip(" ").replace("A", "a") for name in (a, b))
        pos = next(
            (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        return bool(a and b) and (
            a[pos + 1 :] in (b[pos + 1 :], b[pos:]) or a[pos:] == b[pos + 1 :]
        )

    rng = random.Random(2)
    names = [
        prefix + "".join(rng.choices("aAbÉé🌿 ", k=rng.randrange(5)))
        for prefix in ("", "x" * 29)
        for _ in range(300)
    ]
    name_counts, expected = Counter(names), []
    for name, count in name_counts.items():
        matches = [
            other
            for other in name_counts
            if other != name and is_within_one_edit(name, other)
        ]
        expected.append(
            (
                name,
                count,
                len(matches),
                min(
                    [name, *matches],
                    key=lambda candidate: (-name_counts[candidate], candidate),
                ),
            )
        )
    assert_rows(
        match_names(
            make_df(spark, "customer_name string", [(name,) for name in (*names, None)])
        ),
        expected,
    )


def test_long_name_variants_are_shuffled_once_without_string_columns(spark):
    name = "ab" * 500
    orders_df = make_df(
        spark,
        "customer_name string",
        [(name,), (name,), (name + "b",), ("c" + name[1:],)],
    )
    with shuffled_columns() as shuffles:
        matches_df = match_names(orders_df)
    assert_rows(
        matches_df,
        [(name, 2, 2, name), (name + "b", 1, 1, name), ("c" + name[1:], 1, 1, name)],
    )
    (variant_schema,) = (columns for columns in shuffles if "form" in columns)
    assert not any("string" in data_type for data_type in variant_schema.values())
