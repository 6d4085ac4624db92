"""DuckDB reference queries that the tests use to verify the Spark ledger jobs."""

_RUN_TIME = "TIMESTAMP '2025-04-18 00:00:00'"

LINE_AMOUNT = "(unit_price::DECIMAL(24, 2) * quantity * (1 - coalesce(discount, 0)))::DECIMAL(28, 4)"

_CUSTOMER_LIMITS = {
    "customer_name": 100,
    "email": 100,
    "phone": 20,
    "city": 50,
    "state": 50,
    "country": 50,
    "postal_code": 20,
}
_PRODUCT_LIMITS = {"product_name": 100, "category": 50, "subcategory": 50}
_ORDER_LIMITS = {"status": 20, "shipping_method": 50}
_KEYS = {
    "customers": "customer_id",
    "products": "product_id",
    "orders": "order_id",
    "order_items": "order_item_id",
}

# Each check is a (column, rule, violation predicate) tuple.
_Checks = list[tuple[str, str, str]]


def _within(max_lengths: dict[str, int]) -> str:
    return " AND ".join(
        f"coalesce(length({name}), 0) <= {limit}" for name, limit in max_lengths.items()
    )


def _order_total_sql(lines_amount: str, shipping_cost: str) -> str:
    """Build SQL for the order total with exact half-even rounding: ties above an even cent are truncated."""
    unrounded = (
        f"(coalesce({lines_amount}, 0)::DECIMAL(32, 4) + coalesce({shipping_cost}, 0))"
    )
    return f"if(abs({unrounded}) % 0.02 = 0.005, trunc({unrounded}, 2), round({unrounded}, 2))::DECIMAL(28, 2)"


def _violations_sql(label: str, source: str, checks: _Checks) -> str:
    return "\nUNION ALL ".join(
        f"SELECT {label}, '{column}' AS column_name, '{rule}' AS rule FROM {source} WHERE {predicate}"
        for column, rule, predicate in checks
    )


def _length_checks(max_lengths: dict[str, int]) -> _Checks:
    return [
        (name, "length", f"length({name}) > {limit}")
        for name, limit in max_lengths.items()
    ]


def _not_null_checks(*columns: str) -> _Checks:
    return [(name, "not_null", f"{name} IS NULL") for name in columns]


def _precision_checks(*columns: str) -> _Checks:
    return [(name, "precision", f"abs({name}) >= 100000000") for name in columns]


def _foreign_key_checks(name: str, parent: str, key: str | None = None) -> _Checks:
    parent_keys_sql = f"SELECT {key or name} FROM {parent}"
    return [
        (
            name,
            "foreign_key",
            f"{name} IS NOT NULL AND ({name} IN ({parent_keys_sql})) IS NOT TRUE",
        )
    ]


def _primary_key_checks(key: str, table: str) -> _Checks:
    duplicate_keys_sql = f"SELECT {key} FROM {table} GROUP BY {key} HAVING count(*) > 1"
    return [(key, "primary_key", f"{key} IS NULL OR {key} IN ({duplicate_keys_sql})")]


REQUESTS = f"""
requests AS (SELECT DISTINCT * FROM shop_requests),
customer_requests AS (SELECT request_id, new_customer.* FROM requests WHERE kind = 'customer'),
product_requests AS (SELECT request_id, new_product.* FROM requests WHERE kind = 'product'),
order_requests AS (SELECT request_id, customer_id, new_order.*, omitted FROM requests WHERE kind = 'order'),
priced_lines AS (
    SELECT *, {LINE_AMOUNT} AS line_amount FROM (
        SELECT request_id, order_request_id, product_id, quantity, price AS unit_price,
               (CASE WHEN list_contains(omitted, 'discount') THEN 0 ELSE discount END)::DECIMAL(5, 2) AS discount
        FROM requests JOIN shop_products USING (product_id)
        WHERE kind = 'line' AND quantity IS NOT NULL)),
line_sums AS (
    SELECT order_request_id AS request_id, count(*) AS lines, sum(line_amount) AS amount
    FROM priced_lines GROUP BY order_request_id),
patches AS (
    SELECT * FROM requests
    WHERE kind = 'patch' AND length(new_value) BETWEEN 1 AND CASE field_name
        WHEN 'email' THEN 100 WHEN 'phone' THEN 20 WHEN 'city' THEN 50 WHEN 'address' THEN length(new_value) END),
latest_patches AS (
    SELECT customer_id, field_name, new_value, requested_at, request_id
    FROM patches SEMI JOIN shop_customers USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, field_name ORDER BY requested_at DESC, request_id DESC) = 1),
factors AS (
    SELECT product_id, requested_at, factor,
           row_number() OVER (PARTITION BY product_id ORDER BY requested_at, request_id) AS step
    FROM requests WHERE kind = 'reprice' AND factor BETWEEN 0.9 AND 1.2),
price_steps AS (
    SELECT product_id, 0::BIGINT AS step, NULL::TIMESTAMP AS requested_at, price, cost, 0::BIGINT AS applied
    FROM shop_products
    UNION ALL
    SELECT product_id, step, requested_at, if(fits, new_price, price), if(fits, new_cost, cost),
           applied + fits::INTEGER
    FROM (
        SELECT f.*, s.price, s.cost, s.applied, round(s.price * factor, 2) AS new_price,
               round(s.cost * factor, 2) AS new_cost, greatest(abs(new_price), abs(new_cost)) < 100000000 AS fits
        FROM price_steps s JOIN factors f ON f.product_id = s.product_id AND f.step = s.step + 1))"""

_LOAD_COUNTS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM loaded_{table}) AS loaded_rows,
       count(*) - (SELECT count(*) FROM loaded_{table}) AS rejected_rows, coalesce(max({key}), 0) + 1 AS next_id
FROM shop_{table}"""
    for table, key in _KEYS.items()
)

LEDGER_BOOTSTRAP = f"""
WITH loaded_customers AS (SELECT customer_id FROM shop_customers WHERE {_within(_CUSTOMER_LIMITS)}),
loaded_products AS (SELECT product_id FROM shop_products WHERE {_within(_PRODUCT_LIMITS)}),
loaded_orders AS (
    SELECT order_id FROM shop_orders
    WHERE {_within(_ORDER_LIMITS)} AND (customer_id IS NULL OR customer_id IN (FROM loaded_customers))),
loaded_order_items AS (
    SELECT order_item_id FROM shop_order_items
    WHERE (order_id IS NULL OR order_id IN (FROM loaded_orders))
      AND (product_id IS NULL OR product_id IN (FROM loaded_products)))
{_LOAD_COUNTS}"""

LEDGER_BATCH_APPLY = f"""
WITH RECURSIVE {REQUESTS},
complete AS (
    SELECT * REPLACE (
        if(list_contains(omitted, 'order_date'), {_RUN_TIME}, order_date) AS order_date,
        if(list_contains(omitted, 'status'), 'pending', status) AS status)
    FROM order_requests)
SELECT * REPLACE (total_amount::DECIMAL(28, 2) AS total_amount), 0::BIGINT AS new_lines FROM shop_orders
UNION ALL
SELECT (SELECT coalesce(max(order_id), 0) FROM shop_orders) + row_number() OVER (ORDER BY request_id),
       customer_id, order_date, status, shipping_method, shipping_cost::DECIMAL(10, 2),
       {_order_total_sql("amount", "shipping_cost")}, coalesce(lines, 0)
FROM complete LEFT JOIN line_sums USING (request_id)
WHERE {_within(_ORDER_LIMITS)} AND abs(coalesce(shipping_cost, 0)) < 100000000
  AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM shop_customers))"""

_REQUEST_FINDINGS = "\nUNION ALL ".join(
    _violations_sql("request_id", source, checks)
    for source, checks in {
        "requests": _primary_key_checks("request_id", "shop_requests"),
        "customer_requests": _not_null_checks("customer_name")
        + _length_checks(_CUSTOMER_LIMITS),
        "product_requests": (
            _not_null_checks("product_name", "price")
            + _length_checks(_PRODUCT_LIMITS)
            + _precision_checks("price", "cost")
        ),
        "order_requests": _length_checks(_ORDER_LIMITS)
        + _precision_checks("shipping_cost"),
        "(FROM requests WHERE kind = 'line')": [
            *_not_null_checks("quantity"),
            ("unit_price", "not_null", "product_id IS NULL"),
            *_foreign_key_checks("order_request_id", "order_requests", "request_id"),
        ],
        "(FROM requests WHERE kind = 'patch')": [
            (
                name,
                "length",
                f"field_name = '{name}' AND length(new_value) > {_CUSTOMER_LIMITS[name]}",
            )
            for name in ("email", "phone", "city")
        ],
        "(FROM requests WHERE kind IN ('order', 'patch'))": _foreign_key_checks(
            "customer_id", "shop_customers"
        ),
        "(FROM requests WHERE kind IN ('line', 'reprice'))": _foreign_key_checks(
            "product_id", "shop_products"
        ),
    }.items()
)

LEDGER_REQUEST_VIOLATIONS = f"WITH RECURSIVE {REQUESTS}\n{_REQUEST_FINDINGS}"

LEDGER_CUSTOMER_APPEND = f"""
WITH RECURSIVE {REQUESTS}
SELECT request_id,
       (SELECT coalesce(max(customer_id), 0) FROM shop_customers)
           + row_number() OVER (ORDER BY request_id) AS customer_id,
       * EXCLUDE (request_id), {_RUN_TIME} AS created_at
FROM customer_requests
WHERE customer_name IS NOT NULL AND {_within(_CUSTOMER_LIMITS)}"""

LEDGER_PRODUCT_POOL = f"""
WITH RECURSIVE {REQUESTS}
SELECT *, false AS is_new FROM shop_products
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM shop_products) + row_number() OVER (ORDER BY request_id),
       product_name, category, subcategory, price::DECIMAL(10, 2), cost::DECIMAL(10, 2), supplier_id,
       {_RUN_TIME}, true
FROM product_requests
WHERE product_name IS NOT NULL AND {_within(_PRODUCT_LIMITS)}
  AND abs(price) < 100000000 AND abs(coalesce(cost, 0)) < 100000000"""

LEDGER_LINE_PRICING = f"WITH RECURSIVE {REQUESTS} SELECT * FROM priced_lines"

_ORDERS_WITH_SUMS = f"""shop_orders
LEFT JOIN (SELECT order_id, sum({LINE_AMOUNT}) AS amount FROM shop_order_items GROUP BY ALL) USING (order_id)"""

ORDER_TOTALS_WRITEBACK = f"""
SELECT order_id, customer_id, order_date, status, shipping_method, shipping_cost,
       {_order_total_sql("amount", "shipping_cost")} AS total_amount
FROM {_ORDERS_WITH_SUMS}"""

ORDER_TOTAL_MISMATCHES = f"""
SELECT order_id, total_amount::DECIMAL(28, 2) AS stored_total, {_order_total_sql("amount", "shipping_cost")} AS correct_total,
       CASE WHEN total_amount IS NULL THEN 'missing' WHEN total_amount = 0 THEN 'placeholder'
            WHEN total_amount = {_order_total_sql("amount", "0")} THEN 'shipping_left_out' ELSE 'different' END AS cause
FROM {_ORDERS_WITH_SUMS}
WHERE stored_total IS DISTINCT FROM correct_total"""

_PATCHED_FIELDS = ", ".join(
    f"""coalesce((SELECT new_value FROM latest_patches p
              WHERE p.customer_id = c.customer_id AND field_name = '{name}'), {name}) AS {name}"""
    for name in ("email", "phone", "address", "city")
)

CUSTOMER_FIELD_PATCH = f"WITH RECURSIVE {REQUESTS} SELECT * REPLACE ({_PATCHED_FIELDS}) FROM shop_customers c"

LATEST_PATCHES = f"WITH RECURSIVE {REQUESTS} SELECT * FROM latest_patches"

ASSEMBLED_ORDERS = f"""
WITH RECURSIVE {REQUESTS}
SELECT request_id, customer_id, coalesce(lines, 0) AS line_count, {_order_total_sql("amount", "shipping_cost")} AS total_amount
FROM order_requests LEFT JOIN line_sums USING (request_id)"""

PRODUCT_REPRICING = f"""
WITH RECURSIVE {REQUESTS}
SELECT product_id, p.price AS old_price, p.cost AS old_cost, s.price, s.cost, applied
FROM shop_products p JOIN price_steps s USING (product_id)
QUALIFY step = max(step) OVER (PARTITION BY product_id)"""

NEXT_LOAD_WINDOW = f"""
SELECT max(order_date) AS last_order_at,
       coalesce(last_order_at + INTERVAL 24 HOUR, {_RUN_TIME} - INTERVAL 29 DAY) AS window_start,
       {_RUN_TIME} AS window_end, window_start <= window_end AS is_usable
FROM shop_orders"""

LEDGER_CONSTRAINT_AUDIT = "\nUNION ALL ".join(
    _violations_sql(
        f"'{table}' AS table_name, {_KEYS[table]} AS row_id",
        f"shop_{table}",
        _primary_key_checks(_KEYS[table], f"shop_{table}") + checks,
    )
    for table, checks in {
        "customers": _not_null_checks("customer_name")
        + _length_checks(_CUSTOMER_LIMITS),
        "products": _not_null_checks("product_name", "price")
        + _length_checks(_PRODUCT_LIMITS),
        "orders": _length_checks(_ORDER_LIMITS)
        + _foreign_key_checks("customer_id", "shop_customers"),
        "order_items": [
            *_not_null_checks("quantity", "unit_price"),
            *_foreign_key_checks("order_id", "shop_orders"),
            *_foreign_key_checks("product_id", "shop_products"),
        ],
    }.items()
)
