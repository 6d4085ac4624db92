"""Synthetic data generators for flat orders and for ledger-compatible customers, products and orders."""

from __future__ import annotations

import string
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import timestamp_ntz_literal
from martwright.functions.draws import DEFAULT_SEED, RandomDraw
from martwright.functions.money import DISCOUNT, PRICE
from martwright.operators.keys import get_max_key
from martwright.operators.sampling import SamplingPool
from martwright.operators.synthesis import (
    choice,
    uniform_dates,
    dependent_choice,
    integers,
    uniform_doubles,
    synthesize,
    template,
    random_timestamp_between,
)
from martwright.plans.ledger.load_window import get_next_window
from martwright.plans.ledger.pricing import with_totals
from martwright.plans.ledger.tables import CUSTOMERS, ORDERS, PRODUCTS
from martwright.session import run_in_parallel
from martwright.sources.store import TableStore

NEW_ORDERS, NEW_LINES = "orders", "order_lines"

# Maps each product category to its subcategories.
CATEGORIES = {
    "Electronics": ("Phones", "Computers", "Audio", "Accessories", "Gaming"),
    "Furniture": ("Office", "Living Room", "Bedroom", "Dining", "Outdoor"),
    "Appliances": ("Kitchen", "Laundry", "Cleaning", "Heating", "Cooling"),
    "Clothing": ("Men", "Women", "Kids", "Sportswear", "Formal"),
    "Books": ("Fiction", "Non-fiction", "Educational", "Comics", "Magazines"),
    "Sports": ("Fitness", "Outdoor", "Team Sports", "Water Sports", "Winter Sports"),
}

# Order attribute values. Standard shipping is free, and a zero discount has three times the weight of any other.
STATUSES = ("pending", "processing", "shipped", "completed")
SHIPPING_METHODS = ("Standard", "Express", "Next Day")
SHIPPING_COSTS = (10, 15, 20)
DISCOUNTS = (0, 0, 0, 0.05, 0.10, 0.15, 0.20)
MAX_LINES_PER_ORDER = 5
MAX_QUANTITY = 5
TIME_TO_COMPLETE = timedelta(days=2)

# Use made-up words so that synthetic rows do not refer to real people or places.
_WORD = template(
    "%s%s%s",
    choice(
        "Bar",
        "Cor",
        "Dal",
        "Fen",
        "Gil",
        "Hal",
        "Jor",
        "Kel",
        "Lum",
        "Mar",
        "Nor",
        "Pel",
        "Ros",
        "Tam",
        "Vel",
    ),
    choice("a", "e", "i", "o", "u"),
    choice("bek", "dan", "lin", "mor", "nix", "ric", "sel", "ton", "vey", "wyn"),
)
_LETTER = choice(*string.ascii_uppercase)

CONTACT_FIELDS = {
    "email": lambda draw: F.lower(
        template("%s.%d@example.com", _WORD, "customer_id")(draw)
    ),
    "phone": template("%03d-555-01%02d", integers(200, 999), integers(0, 99)),
    "address": template(
        "%d %s %s",
        integers(1, 9999),
        _WORD,
        choice("Street", "Road", "Lane", "Avenue", "Way"),
    ),
    "city": template("%s%s", _WORD, choice("ford", "haven", "field", "port", "bury")),
}


def make_flat_orders(
    spark: SparkSession, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate flat orders for 500 customers and 100 products over 365 days, as input for the star schema."""
    generators = {
        "customer_name": template("Customer_%d", integers(1, 500)),
        "product": template("Product_%d", integers(1, 100)),
        "amount": uniform_doubles(50, 5000, places=2),
        "order_date": lambda draw: uniform_dates(date(2024, 1, 1), date(2024, 12, 30))(
            draw
        ).cast("string"),
    }
    return synthesize(spark, size, "order_id", generators, seed)


def make_customers(
    spark: SparkSession,
    size: int,
    load_time: datetime,
    after: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate customers with sequential IDs starting at ``after + 1``."""
    generators = {
        "customer_name": template("%s %s", _WORD, _WORD),
        **CONTACT_FIELDS,
        "state": template("%s%s", _LETTER, _LETTER),
        "country": template("%sia", _WORD),
        "postal_code": template("%05d", integers(0, 99_999)),
        "created_at": lambda _: timestamp_ntz_literal(load_time),
    }
    return CUSTOMERS.conform(
        synthesize(spark, size, "customer_id", generators, seed, after)
    )


def make_products(
    spark: SparkSession,
    size: int,
    load_time: datetime,
    after: int = 0,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate products with sequential IDs starting at ``after + 1`` and a cost of 40-70% of their price."""
    generators = {
        "category": choice(*CATEGORIES),
        "subcategory": dependent_choice("category", CATEGORIES),
        "product_name": template("%s %s %d", _WORD, "subcategory", integers(100, 999)),
        "price": uniform_doubles(10, 2000, places=2),
        "cost": lambda draw: F.col("price") * uniform_doubles(0.4, 0.7)(draw),
        "supplier_id": integers(1, 5),
        "created_at": lambda _: timestamp_ntz_literal(load_time),
    }
    return PRODUCTS.conform(
        synthesize(spark, size, "product_id", generators, seed, after)
    )


def _make_order_headers(
    spark: SparkSession,
    size: int,
    start: datetime,
    end: datetime,
    after: int,
    seed: int,
) -> DataFrame:
    def generate_order_date(draw: RandomDraw) -> Column:
        is_completed = F.col("status") == "completed"
        max_order_date = F.when(
            is_completed, timestamp_ntz_literal(end - TIME_TO_COMPLETE)
        ).otherwise(timestamp_ntz_literal(end))
        return random_timestamp_between(
            draw, timestamp_ntz_literal(start), max_order_date
        )

    def generate_shipping_cost(draw: RandomDraw) -> Column:
        return (
            F.when(F.col("shipping_method") == "Standard", 0)
            .otherwise(draw.choice(SHIPPING_COSTS))
            .cast(PRICE)
        )

    generators = {
        "status": choice(*STATUSES),
        "order_date": generate_order_date,
        "shipping_method": choice(*SHIPPING_METHODS),
        "shipping_cost": generate_shipping_cost,
    }
    return synthesize(spark, size, "order_id", generators, seed, after)


def sample_products(
    orders: DataFrame, product_pool: SamplingPool, name: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample one to five distinct products per ``order_id``, numbering them in the column given by ``name``."""
    draw = RandomDraw(seed, ("order_id",))
    line_count = draw.fork("lines").below(MAX_LINES_PER_ORDER) + 1
    return product_pool.draw_distinct(
        orders.select("order_id"), line_count, draw.fork("products"), name
    )


def make_orders(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    size: int,
    run_time: datetime,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Generate order headers (without totals) and priced order lines for the next load window.

    Order IDs continue from the existing orders. Both DataFrames are empty if there are no customers
    or no products, or if the window is shorter than ``TIME_TO_COMPLETE``.
    """
    customer_pool, product_pool, window_start, max_order_id = run_in_parallel(
        orders.sparkSession,
        lambda: SamplingPool.of(customers.select("customer_id"), "customer_id"),
        lambda: SamplingPool.of(
            products.select("product_id", F.col("price").alias("unit_price")),
            "product_id",
        ),
        lambda: get_next_window(orders, run_time).first()["window_start"],
        lambda: get_max_key(orders, "order_id"),
    )
    can_generate = (
        customer_pool.size
        and product_pool.size
        and run_time - window_start >= TIME_TO_COMPLETE
    )
    headers = _make_order_headers(
        orders.sparkSession,
        size if can_generate else 0,
        window_start,
        run_time,
        max_order_id,
        seed,
    )

    draw = RandomDraw(seed, ("order_id", "line_no"))
    lines = sample_products(headers, product_pool, "line_no", seed).select(
        "order_id",
        "line_no",
        "product_id",
        (draw.fork("quantity").below(MAX_QUANTITY) + 1).cast("int").alias("quantity"),
        "unit_price",
        draw.fork("discount").choice(DISCOUNTS).cast(DISCOUNT).alias("discount"),
    )
    return (
        customer_pool.draw_one(headers, RandomDraw(seed, ("order_id",), "customer_id")),
        lines,
    )


def write_orders(orders: DataFrame, lines: DataFrame, store: TableStore) -> None:
    """Overwrite the synthetic order and order line tables in one transaction, adding totals to the orders."""
    with store.transaction() as transaction:
        written_lines = transaction.replace(NEW_LINES, lines)
        transaction.replace(
            NEW_ORDERS, ORDERS.conform(with_totals(orders, written_lines))
        )
