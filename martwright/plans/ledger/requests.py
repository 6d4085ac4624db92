"""Split the request queue by request kind and validate each kind against its constraints.

Each request has a ``request_id`` (assigned in arrival order), a ``kind`` and a ``requested_at``. Rows with the
same id are duplicates of one request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.constraints import (
    VIOLATIONS,
    Check,
    Field,
    check_fields,
    find_duplicate_keys,
    with_checks,
)
from martwright.operators.frames import union_all
from martwright.plans.ledger.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from martwright.sources.workspace import materialize

# Queue columns used by each request kind.
COLUMNS_BY_KIND = {
    "customer": ("new_customer.*",),
    "product": ("new_product.*",),
    "order": ("customer_id", "new_order.*", "omitted"),
    "line": ("order_request_id", "product_id", "quantity", "discount", "omitted"),
    "patch": ("requested_at", "customer_id", "field_name", "new_value"),
    "reprice": ("requested_at", "product_id", "factor"),
}

PATCHABLE_FIELDS = ("email", "phone", "address", "city")


def filter_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the requests of one kind with that kind's columns, including duplicates."""
    return requests.filter(F.col("kind") == kind).select(
        "request_id", *COLUMNS_BY_KIND[kind]
    )


def filter_distinct_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated requests of one kind with that kind's columns."""
    return filter_by_kind(requests, kind).distinct()


def patched_value(field_name: str) -> Column:
    """Return a patch's new value if it targets ``field_name``, otherwise null."""
    return F.when(F.col("field_name") == field_name, F.col("new_value"))


def patch_length_checks() -> list[Check]:
    """Build checks that validate a patch against the maximum length of its target column."""
    limits = {name: CUSTOMERS.field(name).max_length for name in PATCHABLE_FIELDS}
    return [
        Check(name, "length", F.length(patched_value(name)) > limit)
        for name, limit in limits.items()
        if limit
    ]


def check_customers(new_customers: DataFrame) -> DataFrame:
    """Validate customer requests and add a ``violations`` column."""
    return check_fields(new_customers, CUSTOMERS.fields, {})


def check_products(new_products: DataFrame) -> DataFrame:
    """Validate product requests and add a ``violations`` column."""
    return check_fields(new_products, PRODUCTS.fields, {})


def check_orders(new_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``violations`` to order requests. A non-null ``customer_id`` must exist in ``customers``."""
    return check_fields(new_orders, ORDERS.fields, {CUSTOMERS.name: customers})


def check_line_contents(new_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``violations`` to line requests for the constraints that do not involve the parent order."""
    validated = check_fields(new_lines, ORDER_ITEMS.fields, {PRODUCTS.name: products})
    # The unit price is copied from the product, so it would be null for a line without one.
    return with_checks(
        validated, [Check("unit_price", "not_null", F.col("product_id").isNull())]
    )


def check_lines(
    new_lines: DataFrame, order_requests: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``violations`` to line requests. The first column of ``order_requests`` must hold unique request ids."""
    order_fk = Field("order_request_id", "bigint", parent=ORDERS.name)
    return check_line_contents(
        check_fields(new_lines, [order_fk], {ORDERS.name: order_requests}), products
    )


def check_patches(patches: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``violations`` to patches, flagging unknown customers and values that are too long."""
    validated = check_fields(
        patches, [ORDERS.field("customer_id")], {CUSTOMERS.name: customers}
    )
    return with_checks(validated, patch_length_checks())


def check_reprices(reprices: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``violations`` to repricing requests, flagging unknown products."""
    return check_fields(
        reprices, [ORDER_ITEMS.field("product_id")], {PRODUCTS.name: products}
    )


def find_request_violations(
    requests: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per request, column and violated constraint, given the stored customers and products."""
    requests_by_kind = {
        kind: filter_by_kind(requests, kind) for kind in COLUMNS_BY_KIND
    }
    validated_dfs = [
        check_customers(requests_by_kind["customer"]),
        check_products(requests_by_kind["product"]),
        check_orders(requests_by_kind["order"], customers),
        check_lines(
            requests_by_kind["line"],
            materialize(requests_by_kind["order"].select("request_id").distinct()),
            products,
        ),
        check_patches(requests_by_kind["patch"], customers),
        check_reprices(requests_by_kind["reprice"], products),
    ]
    violations = union_all(df.select("request_id", VIOLATIONS) for df in validated_dfs)
    # Defer deduplication until after the filter, when few rows remain.
    violations = (
        violations.select("request_id", F.inline_outer(VIOLATIONS))
        .filter(F.col("rule").isNotNull())
        .distinct()
    )
    duplicate_keys = find_duplicate_keys(requests, "request_id").withColumns(
        {"column_name": F.lit("request_id"), "rule": F.lit("primary_key")}
    )
    return violations.unionByName(duplicate_keys)
