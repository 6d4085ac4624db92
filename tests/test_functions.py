from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martwright.functions import dates, money, text
from martwright.functions.draws import RandomDraw
from tests.support.compare import assert_rows, collect_sorted_rows
from tests.support.frames import make_df


def assert_column_function(spark, data_type, function, cases):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert_rows(input_df.select("value", function(F.col("value"))), cases.items())


def test_strict_date_returns_null_for_invalid_input(spark):
    invalid_values = [
        None,
        "",
        "2024-02-30",
        "0000-01-01",
        "2024-2-3",
        " 2024-02-03",
        "2024-02-03\n",
        "2024-02-03T00",
    ]
    cases = {
        "2024-02-29": date(2024, 2, 29),
        "1500-01-01": date(1500, 1, 1),
        **dict.fromkeys(invalid_values),
    }
    assert_column_function(spark, "string", dates.strict_date, cases)


@pytest.mark.parametrize("parse", [dates.strict_local_time, dates.strict_utc_time])
def test_strict_timestamp_parsers_return_null_for_invalid_input(spark, parse):
    invalid_values = [
        "2024-03-31 24:00:00",
        "2024-03-31 23:59:60",
        "2024-03-31 02:30",
        "2024-03-31 02:30:00Z",
    ]
    cases = {
        "2024-03-31 02:30:00": datetime(2024, 3, 31, 2, 30),
        **dict.fromkeys(invalid_values),
    }
    assert_column_function(spark, "string", parse, cases)


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    cases = {datetime(2024, 3, 31, 2, 59, 59, 999999): datetime(2024, 3, 31, 2)}
    assert_column_function(spark, "timestamp_ntz", dates.hour_start, cases)


def test_dates_round_trip_through_utc_midnight(spark):
    days = [date(1969, 12, 31), date(2024, 3, 31), date(2100, 1, 1)]
    assert_column_function(
        spark,
        "date",
        lambda day: dates.utc_date(dates.utc_midnight(day)),
        {day: day for day in days},
    )


def test_totals_round_half_to_even_and_sales_half_away_from_zero(spark):
    lines_df = make_df(
        spark,
        "unit_price decimal(10,2), quantity int, discount decimal(5,2)",
        [(Decimal("10.10"), quantity, Decimal("0.15")) for quantity in (1, -1, 2)]
        + [(Decimal("10.10"), 3, None)],
    )
    amounts_df = lines_df.select(
        "quantity",
        money.order_total(money.line_amount(), F.lit(None)),
        money.sales_amount(),
    )
    expected = {
        1: ("8.58", "8.59"),
        -1: ("-8.58", "-8.59"),
        2: ("17.17", "17.17"),
        3: ("30.30", "30.30"),
    }
    assert_rows(
        amounts_df,
        [(quantity, *map(Decimal, pair)) for quantity, pair in expected.items()],
    )


def test_float_to_cents_returns_null_for_non_finite_or_out_of_range_values(spark):
    cases = {
        0.125: Decimal("0.13"),
        -0.125: Decimal("-0.13"),
        1e15: None,
        float("nan"): None,
        float("-inf"): None,
    }
    assert_column_function(spark, "double", money.float_to_cents, cases)


def test_field_splits_on_whitespace(spark):
    assert_column_function(
        spark,
        "string",
        lambda line: text.field(line, 2),
        {" a\t b c": "b", "ab": "", "": "", None: None},
    )


def test_lines_split_on_line_feed_only(spark):
    assert_column_function(
        spark,
        "string",
        lambda body: text.first_line_with(body, "(x)"),
        {"x\na\r(x) b\n(x)": "a\r(x) b"},
    )
    assert_column_function(
        spark,
        "string",
        lambda body: text.first_line_without(body, "x"),
        {"ax\nb\nc": "b", "x\n": ""},
    )


def test_random_draws_depend_on_seed_label_and_key_but_not_partitioning(spark):
    def collect_fractions(draw, num_partitions=1):
        return collect_sorted_rows(
            spark.range(200, numPartitions=num_partitions).select("id", draw.fraction())
        )

    draw = RandomDraw(42, ("id",))
    assert collect_fractions(draw) == collect_fractions(draw, num_partitions=7)
    assert collect_fractions(draw) != collect_fractions(RandomDraw(43, ("id",)))
    assert collect_fractions(draw) != collect_fractions(draw.fork("other"))
    assert all(0 <= fraction < 1 for _, fraction in collect_fractions(draw))


def test_choice_never_selects_zero_weight_values(spark):
    choices_df = spark.range(2000).select(
        RandomDraw(1, ("id",)).choice(["a", "b", "c", "d"], [0, 1, 3, 0])
    )
    assert_rows(choices_df.distinct(), [("b",), ("c",)])


@pytest.mark.parametrize(
    ("values", "weights"),
    [([], None), (["a"], [1, 2]), (["a", "b"], [0, 0]), (["a"], [-1])],
)
def test_choice_rejects_empty_values_or_invalid_weights(spark, values, weights):
    with pytest.raises(ValueError):
        RandomDraw(1, ("id",)).choice(values, weights)
