"""DuckDB reference queries that the tests use to verify the Spark warehouse jobs."""

from martwright.plans.ledger.duckdb_sql import LINE_AMOUNT, REQUESTS

_FIRST_START = "coalesce(created_at, TIMESTAMP '1970-01-01')"


def _versions_sql(
    states_table: str, key: str, surrogate_key: str, tracked: str, columns: str
) -> str:
    """Build a query that derives SCD Type 2 versions from a table of each key's state after every ``step``."""
    return f"""
    SELECT row_number() OVER (ORDER BY effective_date, {key}) AS {surrogate_key}, {key}, {columns}, effective_date,
           lead(effective_date) OVER (PARTITION BY {key} ORDER BY effective_date) AS expiry_date,
           expiry_date IS NULL AS is_current
    FROM (
        SELECT * FROM (FROM {states_table} QUALIFY step = max(step) OVER (PARTITION BY {key}, effective_date))
        QUALIFY ({tracked}) IS DISTINCT FROM lag(({tracked})) OVER (PARTITION BY {key} ORDER BY step))"""


def _point_in_time_condition(dim_alias: str, key: str) -> str:
    return f"""{dim_alias}.{key} = s.{key} AND s.order_date >= {dim_alias}.effective_date
     AND s.order_date < coalesce({dim_alias}.expiry_date, 'infinity')"""


_CUSTOMER_VERSIONS = _versions_sql(
    "customer_states",
    "customer_id",
    "customer_key",
    "email, city",
    "customer_name, email, city, state, country, postal_code",
)
_PRODUCT_VERSIONS = _versions_sql(
    "product_states",
    "product_id",
    "product_key",
    "price, cost",
    "product_name, category, subcategory, price, cost",
)

_WAREHOUSE = f"""RECURSIVE {REQUESTS},
customer_events AS (
    SELECT customer_id, 0 AS step, NULL::TIMESTAMP AS requested_at, email, city FROM shop_customers
    UNION ALL
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at, request_id),
           requested_at, if(field_name = 'email', new_value, NULL), if(field_name = 'city', new_value, NULL)
    FROM patches),
customer_states AS (
    SELECT customer_id, step, greatest(requested_at, {_FIRST_START}) AS effective_date, customer_name, state,
           country, postal_code, last_value(e.email IGNORE NULLS) OVER so_far AS email,
           last_value(e.city IGNORE NULLS) OVER so_far AS city
    FROM customer_events e JOIN shop_customers USING (customer_id)
    WINDOW so_far AS (PARTITION BY customer_id ORDER BY step)),
dim_customer AS ({_CUSTOMER_VERSIONS}),
product_states AS (
    SELECT s.*, greatest(requested_at, {_FIRST_START}) AS effective_date, product_name, category, subcategory
    FROM price_steps s JOIN shop_products USING (product_id)),
dim_product AS ({_PRODUCT_VERSIONS}),
sold AS (
    SELECT *, round({LINE_AMOUNT}, 2)::DECIMAL(28, 2) AS sales_amount
    FROM shop_order_items JOIN shop_orders USING (order_id)),
valued AS (
    SELECT s.*, p.product_key, p.effective_date, (quantity * p.cost::DECIMAL(24, 2))::DECIMAL(28, 2) AS cost_amount,
           (sales_amount - cost_amount)::DECIMAL(28, 2) AS profit_amount
    FROM sold s LEFT JOIN dim_product p ON {_point_in_time_condition("p", "product_id")}),
order_sales AS (
    SELECT o.*, coalesce((SELECT sum(sales_amount) FROM sold WHERE sold.order_id = o.order_id), 0) AS sales_amount
    FROM shop_orders o),
days AS (
    SELECT unnest(generate_series(min(order_date)::DATE, max(order_date)::DATE, INTERVAL 1 DAY))::DATE AS date
    FROM shop_orders)"""

CALENDAR_DIMENSION = f"""
WITH {_WAREHOUSE}
SELECT row_number() OVER (ORDER BY date) AS date_id, date, day(date)::INTEGER AS day, month(date)::INTEGER AS month,
       year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter, isodow(date)::INTEGER AS day_of_week,
       dayname(date) AS day_name, monthname(date) AS month_name, isodow(date) > 5 AS is_weekend
FROM days"""

CUSTOMER_HISTORY = f"WITH {_WAREHOUSE} SELECT * FROM dim_customer"

PRODUCT_HISTORY = f"WITH {_WAREHOUSE} SELECT * FROM dim_product"

WAREHOUSE_HISTORY_LOAD = f"""
WITH {_WAREHOUSE}
SELECT row_number() OVER (ORDER BY order_item_id) AS sales_key, order_id, order_item_id, customer_key, product_key,
       order_date::DATE - (SELECT min(order_date)::DATE FROM shop_orders) + 1 AS date_key,
       quantity, unit_price, discount, sales_amount, cost_amount, profit_amount
FROM valued s LEFT JOIN dim_customer c ON {_point_in_time_condition("c", "customer_id")}"""

WAREHOUSE_LATE_CHANGE_RESTATEMENT = f"""
WITH {_WAREHOUSE}
SELECT order_item_id, effective_date AS product_effective_date, sales_amount, cost_amount, profit_amount
FROM valued"""

FACTS_WITHOUT_VERSION = f"""
WITH {_WAREHOUSE},
unmatched AS (
    SELECT order_item_id, order_date, 'customer' AS dimension, customer_id AS natural_id,
           customer_id IN (SELECT customer_id FROM shop_customers) AS is_stored
    FROM sold s ANTI JOIN dim_customer c ON {_point_in_time_condition("c", "customer_id")}
    UNION ALL
    SELECT order_item_id, order_date, 'product', product_id, product_id IN (SELECT product_id FROM shop_products)
    FROM valued WHERE product_key IS NULL)
SELECT order_item_id, dimension,
       CASE WHEN natural_id IS NULL THEN 'null_id' WHEN NOT is_stored THEN 'unknown_id'
            WHEN order_date IS NULL THEN 'undated_order' ELSE 'before_first_version' END AS cause,
       natural_id
FROM unmatched"""

CATEGORY_PROFIT_BY_QUARTER = f"""
WITH {_WAREHOUSE}
SELECT year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter, category, subcategory,
       count(*) AS line_count, count(*) - count(v.cost_amount) AS uncosted_lines,
       sum(v.sales_amount) AS sales_amount, sum(v.cost_amount) AS cost_amount, sum(v.profit_amount) AS profit_amount
FROM valued v LEFT JOIN shop_products USING (product_id)
WHERE order_date IS NOT NULL
GROUP BY ALL"""

CITY_SALES_AT_ORDER_TIME = f"""
WITH {_WAREHOUSE}
SELECT c.country, c.city, count(*) AS order_count, count(DISTINCT s.customer_id) AS customers,
       sum(s.sales_amount) AS sales_amount,
       sum(if(c.city IS DISTINCT FROM latest.city, s.sales_amount, 0)) AS moved_sales_amount
FROM order_sales s
JOIN dim_customer c ON {_point_in_time_condition("c", "customer_id")}
JOIN dim_customer latest ON latest.customer_id = s.customer_id AND latest.is_current
GROUP BY c.country, c.city"""

PRICE_VERSION_SALES = f"""
WITH {_WAREHOUSE},
sales AS (
    SELECT product_key, count(*) AS lines, sum(quantity) AS quantity, sum(sales_amount) AS amount
    FROM valued GROUP BY ALL)
SELECT product_id, effective_date, expiry_date, price,
       price - lag(price) OVER (PARTITION BY product_id ORDER BY effective_date) AS price_change,
       coalesce(lines, 0) AS line_count, coalesce(quantity, 0)::BIGINT AS units, coalesce(amount, 0) AS sales_amount
FROM dim_product LEFT JOIN sales USING (product_key)"""

DAILY_SALES_SERIES = f"""
WITH {_WAREHOUSE},
daily AS (
    SELECT date AS sales_day, isodow(date) > 5 AS is_weekend, count(order_id) AS order_count,
           coalesce(sum(sales_amount), 0) AS sales_amount
    FROM days LEFT JOIN order_sales ON order_date::DATE = date
    GROUP BY date)
SELECT *, sum(sales_amount) OVER (ORDER BY sales_day ROWS 6 PRECEDING) AS sales_7d,
       sum(sales_amount) OVER (PARTITION BY year(sales_day) ORDER BY sales_day) AS sales_ytd
FROM daily"""

CUSTOMER_VALUE_SUMMARY = f"""
WITH {_WAREHOUSE},
totals AS (
    SELECT customer_id, count(order_id) AS order_count,
           (DATE '2025-04-18' - max(order_date)::DATE)::INTEGER AS recency_days,
           coalesce(sum(sales_amount), 0) AS spend
    FROM shop_customers LEFT JOIN order_sales USING (customer_id)
    GROUP BY customer_id)
SELECT *, CASE WHEN order_count > 0 THEN
              1 + 5 * (rank() OVER (PARTITION BY order_count > 0 ORDER BY spend) - 1)
                  // count(*) OVER (PARTITION BY order_count > 0) END::INTEGER AS spend_quintile
FROM totals"""

CUSTOMER_COHORT_RETENTION = """
WITH dated AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM shop_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM dated JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""

CUSTOMER_IDENTITY_CLUSTERS = """
WITH RECURSIVE contacts AS (
    SELECT customer_id,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS phone
    FROM shop_customers),
links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY email) AS b FROM contacts WHERE email <> ''
    UNION
    SELECT customer_id, min(customer_id) OVER (PARTITION BY phone) FROM contacts WHERE trim(phone, '0') <> ''),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached AS (
    SELECT customer_id, customer_id AS origin FROM shop_customers
    UNION
    SELECT b, origin FROM reached JOIN edges ON a = customer_id WHERE origin < b)
SELECT customer_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY customer_id"""

_BASKETS = """
baskets AS (
    SELECT DISTINCT order_id, product_id FROM shop_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0)"""

PRODUCTS_BOUGHT_TOGETHER = f"""
WITH {_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS orders FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS shared_orders, a.orders AS orders_a,
       b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.orders * b.orders) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders
HAVING count(*) >= 3"""

_RANK_ITERATIONS = ",".join(
    f"""
scores_{step} AS MATERIALIZED (
    SELECT product_id, neighbours, strength, n,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + coalesce(sum(s.score) FILTER (neighbours = 0) OVER (), 0) / n) AS score
    FROM scores_{step - 1} s LEFT JOIN (
        SELECT other AS product_id, sum(score * weight / strength) AS received
        FROM edges JOIN scores_{step - 1} USING (product_id) GROUP BY other) USING (product_id))"""
    for step in range(1, 11)
)

PRODUCT_COPURCHASE_RANK = f"""
WITH {_BASKETS},
known AS (FROM baskets SEMI JOIN shop_products USING (product_id)),
edges AS MATERIALIZED (
    SELECT a.product_id, b.product_id AS other, count(*) AS weight
    FROM known a JOIN known b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
scores_0 AS MATERIALIZED (
    SELECT product_id, count(other) AS neighbours, sum(weight) AS strength, count(*) OVER () AS n, 1 / n AS score
    FROM shop_products LEFT JOIN edges USING (product_id) GROUP BY product_id), {_RANK_ITERATIONS}
SELECT product_id, neighbours, score FROM scores_10"""
