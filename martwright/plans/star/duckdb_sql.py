"""DuckDB reference queries that the tests use to validate the Spark star schema jobs."""


def _dimension_sql(
    value: str, surrogate_key: str, first_seen: str = "min(order_id)"
) -> str:
    return f"""
    SELECT {value}, row_number() OVER (ORDER BY {first_seen}, {value} NULLS FIRST) AS {surrogate_key}
    FROM flat_orders GROUP BY {value}"""


def _join_dimensions_sql(orders: str, first_seen: str) -> str:
    return f"""{orders} o
JOIN ({_dimension_sql("customer_name", "customer_id", first_seen)}) c
  ON c.customer_name IS NOT DISTINCT FROM o.customer_name
JOIN ({_dimension_sql("product", "product_id", first_seen)}) p ON p.product IS NOT DISTINCT FROM o.product
JOIN ({_dimension_sql("order_date", "date_id", first_seen)}) d ON d.order_date IS NOT DISTINCT FROM o.order_date"""


_DAY = r"CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(order_date AS DATE) END"

# Cast via VARCHAR to round the amount's decimal representation rather than its binary approximation.
_SALES = f"""
    SELECT customer_name, product, {_DAY} AS order_day,
           CASE WHEN abs(amount) < 1e15 THEN round(amount::VARCHAR::DECIMAL(38, 20), 2) END AS cents
    FROM flat_orders"""

STAR_CUSTOMER_DIMENSION = _dimension_sql("customer_name", "customer_id")

STAR_PRODUCT_DIMENSION = _dimension_sql("product", "product_id")

STAR_DATE_DIMENSION = f"""
SELECT order_date, date_id, year({_DAY})::INTEGER AS year, month({_DAY})::INTEGER AS month,
       day({_DAY})::INTEGER AS day
FROM ({_dimension_sql("order_date", "date_id")})"""

STAR_SCHEMA_REFRESH = f"""
SELECT order_id, customer_id, product_id, date_id, amount FROM {_join_dimensions_sql("flat_orders", "min(order_id)")}"""

STAR_INCREMENTAL_LOAD = f"""
WITH corrected AS (
    SELECT * FROM flat_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY loaded_on DESC, amount DESC NULLS LAST, customer_name DESC NULLS LAST,
                 product DESC NULLS LAST, order_date DESC NULLS LAST) = 1)
SELECT order_id, customer_id, product_id, date_id, amount, loaded_on
FROM {_join_dimensions_sql("corrected", "min((loaded_on, order_id))")}"""

STAR_REVENUE_ROLLUP = f"""
SELECT CASE grouping(year, month, product)
           WHEN 0 THEN 'product' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, month, product, count(*) AS order_rows, count(DISTINCT [customer_name]) AS customers,
       coalesce(sum(cents), 0)::DECIMAL(38, 2) AS revenue
FROM (SELECT *, year(order_day)::INTEGER AS year, month(order_day)::INTEGER AS month FROM ({_SALES}))
GROUP BY ROLLUP (year, month, product)
HAVING count(*) > 0"""

STAR_TOP_CUSTOMERS = f"""
WITH monthly AS (
    SELECT date_trunc('month', order_day)::DATE AS month_start, customer_name,
           sum(cents)::DECIMAL(38, 2) AS revenue, count(*) AS order_rows
    FROM ({_SALES})
    WHERE customer_name IS NOT NULL AND order_day IS NOT NULL AND cents IS NOT NULL
    GROUP BY ALL)
SELECT month_start,
       row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, customer_name)::INTEGER AS place,
       customer_name, revenue, order_rows
FROM monthly
QUALIFY place <= 10"""

ORDERS_CSV_HANDOFF = """
SELECT order_id, nullif(customer_name, '') AS customer_name, nullif(product, '') AS product, amount,
       nullif(order_date, '') AS order_date
FROM flat_orders"""

STAR_CSV_REFRESH = f"""
WITH extract AS ({ORDERS_CSV_HANDOFF})
FROM (
    WITH flat_orders AS (FROM extract)
    SELECT order_id, customer_id, customer_name, product_id, product, date_id, order_date,
           year({_DAY})::INTEGER AS year, month({_DAY})::INTEGER AS month, day({_DAY})::INTEGER AS day, amount
    FROM (SELECT o.*, customer_id, product_id, date_id FROM {_join_dimensions_sql("flat_orders", "min(order_id)")}))"""

# Two character lists are one edit apart if their suffixes match after the first mismatch.
STAR_CUSTOMER_NAME_MATCHES = """
WITH names AS (
    SELECT customer_name, count(*) AS order_rows,
           translate(trim(customer_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain,
           regexp_extract_all(plain, '(?s).') AS signs
    FROM flat_orders WHERE customer_name IS NOT NULL GROUP BY customer_name),
pairs AS (
    SELECT a.customer_name, a.order_rows, b.customer_name AS other, b.order_rows AS other_rows, a.signs AS x,
           b.signs AS y,
           list_position([x[i] IS DISTINCT FROM y[i] FOR i IN range(1, len(x) + 2)], true) AS place
    FROM names a JOIN names b
      ON a.customer_name = b.customer_name
      OR (a.plain <> '' AND b.plain <> '' AND abs(len(a.signs) - len(b.signs)) <= 1
          AND levenshtein(a.plain, b.plain) <= 4))
SELECT customer_name, order_rows, count(*) - 1 AS match_count,
       first(other ORDER BY other_rows DESC, other) AS suggested_name
FROM pairs
WHERE x = y OR x[place + 1:] = y[place + 1:] OR x[place:] = y[place + 1:] OR x[place + 1:] = y[place:]
GROUP BY ALL"""

ORDERS_DATABASE_TRANSFER = """
SELECT order_id, customer_name, product, CASE WHEN isfinite(amount) THEN amount END AS amount, order_date
FROM flat_orders"""
