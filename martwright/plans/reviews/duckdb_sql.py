"""Reference DuckDB SQL for the business and review outputs, used by the tests to validate the Spark jobs."""


def _json_objects_sql(table: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT *, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS doc FROM {table})
        WHERE json_type(doc) = 'OBJECT')"""


_STARS = "CASE WHEN json_type(doc, 'stars') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (doc->>'stars')::DOUBLE END"

_FEEDS = rf"""
businesses AS (
    SELECT line_id, delivered_on, doc->>'business_id' AS business_id, doc->>'name' AS name,
           doc->>'city' AS city, doc->>'state' AS state, {_STARS} AS stars,
           CASE WHEN json_type(doc, 'review_count') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(doc->>'review_count' AS INTEGER) END AS review_count
    FROM {_json_objects_sql("business_json")}),
listings AS (SELECT * FROM businesses WHERE business_id IS NOT NULL AND name IS NOT NULL),
snapshots AS (
    SELECT * FROM listings
    QUALIFY row_number() OVER (PARTITION BY delivered_on, business_id ORDER BY line_id DESC) = 1),
latest_listings AS (
    SELECT * FROM snapshots QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY delivered_on DESC) = 1),
review_objects AS (
    SELECT line_id, delivered_on, doc->>'review_id' AS review_id, doc->>'business_id' AS business_id,
           doc->>'user_id' AS user_id, {_STARS} AS stars,
           CASE WHEN regexp_full_match(doc->>'date', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(doc->>'date', '%Y-%m-%d %H:%M:%S') END AS date
    FROM {_json_objects_sql("review_json")}),
reviews AS (SELECT * FROM review_objects WHERE business_id IS NOT NULL),
all_lines AS (
    SELECT *, CASE WHEN json_valid(json_text) THEN json_text::JSON END AS doc
    FROM (SELECT 'business' AS feed, * FROM business_json UNION ALL SELECT 'review', * FROM review_json)),
all_objects AS (SELECT * FROM all_lines WHERE json_type(doc) = 'OBJECT')"""

# Recurses over each business's snapshots in date order, carrying forward the city of its active version.
_DIMENSION = f"""RECURSIVE {_FEEDS},
steps AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY delivered_on) AS step FROM snapshots),
walk AS (
    SELECT business_id, step, delivered_on, name, city, true AS opens FROM steps WHERE step = 1
    UNION ALL
    SELECT s.business_id, s.step, s.delivered_on, s.name,
           CASE WHEN s.city <> w.city THEN s.city ELSE w.city END, coalesce(s.city <> w.city, false)
    FROM walk w JOIN steps s ON s.business_id = w.business_id AND s.step = w.step + 1),
dimension AS (
    SELECT row_number() OVER (ORDER BY delivered_on, business_id) AS business_key, business_id, name, city,
           delivered_on::TIMESTAMP AS valid_from,
           lead(delivered_on::TIMESTAMP) OVER (PARTITION BY business_id ORDER BY delivered_on) AS valid_to,
           valid_to IS NULL AS is_active
    FROM walk WHERE opens)"""

REVIEW_RAW_INGEST = rf"""
WITH {_FEEDS}
SELECT f.feed,
       count(l.line_id) AS row_count,
       count(l.line_id) FILTER (json_type(l.doc) IS DISTINCT FROM 'OBJECT') AS malformed_count,
       count(DISTINCT l.doc->>'$.business_id') AS business_ids,
       (SELECT coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '')
        FROM (SELECT unnest(json_keys(doc)) AS name FROM all_objects o WHERE o.feed = f.feed)) AS field_names
FROM (VALUES ('business'), ('review')) f(feed)
LEFT JOIN all_lines l ON l.feed = f.feed AND NOT regexp_full_match(l.json_text, '[ \t]*')
GROUP BY f.feed"""

BUSINESS_TYPED_LOAD = f"WITH {_FEEDS} SELECT business_id, name, city, state, stars, review_count FROM businesses"

REVIEW_TYPED_LOAD = (
    f"WITH {_FEEDS} SELECT review_id, business_id, stars, date FROM review_objects"
)

REVIEW_MART_BUILD = f"""
WITH {_DIMENSION}
SELECT business_id, business_key, avg(stars) AS avg_rating, count(review_id) AS review_count
FROM reviews JOIN dimension USING (business_id)
WHERE is_active
GROUP BY ALL"""

REVIEW_DELIVERY_RUN = f"""
WITH {_DIMENSION},
matched AS (
    SELECT r.business_id, r.review_id, greatest(r.delivered_on, f.listed_on) AS counts_from
    FROM reviews r
    JOIN (SELECT business_id, min(delivered_on) AS listed_on FROM listings GROUP BY ALL) f USING (business_id))
SELECT d.delivered_on,
       (SELECT count(*) FROM business_json b WHERE b.delivered_on = d.delivered_on) AS business_lines,
       (SELECT count(*) FROM review_json r WHERE r.delivered_on = d.delivered_on) AS review_lines,
       (SELECT count(DISTINCT business_id) FROM dimension WHERE valid_from <= d.delivered_on) AS active_businesses,
       (SELECT count(*) FROM dimension WHERE valid_from <= d.delivered_on) AS versions,
       (SELECT count(DISTINCT business_id) FROM matched WHERE counts_from <= d.delivered_on) AS mart_rows,
       (SELECT count(review_id) FROM matched WHERE counts_from <= d.delivered_on) AS mart_reviews
FROM (SELECT DISTINCT delivered_on FROM all_lines) d"""

REVIEW_MART_DAILY_FILES = f"""
WITH {_DIMENSION}
SELECT d.delivered_on, business_id, business_key, avg(stars) AS avg_rating, count(review_id) AS review_count
FROM reviews r JOIN dimension USING (business_id)
JOIN (SELECT DISTINCT delivered_on FROM all_lines) d
  ON d.delivered_on >= greatest(r.delivered_on, valid_from) AND d.delivered_on < coalesce(valid_to, 'infinity')
GROUP BY ALL"""

# Maps each published table to the CTE with its expected rows, and to its expected schema.
_PUBLISHED = {
    "business_raw": (
        "businesses",
        "business_id string, name string, city string, state string, stars double, review_count int",
    ),
    "review_raw": (
        "review_objects",
        "review_id string, business_id string, stars double, date timestamp",
    ),
    "dim_business": (
        "dimension",
        "business_key bigint, business_id string, name string, city string, valid_from timestamp, "
        "valid_to timestamp, is_active boolean",
    ),
    "rating_mart": (
        "mart",
        "business_id string, business_key bigint, avg_rating double, review_count bigint",
    ),
}

STORED_TABLES_REGISTER = f"WITH {_DIMENSION}, mart AS ({REVIEW_MART_BUILD})" + "\nUNION ALL".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
           count(*) - count({column}) AS null_count FROM {source_cte}"""
    for table, (source_cte, schema_ddl) in _PUBLISHED.items()
    for column, data_type in map(str.split, schema_ddl.split(","))
)

REVIEW_UPSERT = f"""
WITH {_FEEDS}
SELECT review_id, business_id, stars, date AS reviewed_at,
       min(delivered_on) OVER review AS first_delivered_on, delivered_on AS last_delivered_on,
       count(*) OVER review AS times_seen
FROM review_objects
WHERE review_id IS NOT NULL
WINDOW review AS (PARTITION BY review_id)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivered_on DESC, line_id DESC) = 1"""

FEED_SCHEMA_REPORT = f"""
WITH RECURSIVE {_FEEDS},
nodes AS (
    SELECT feed, []::VARCHAR[] AS path, doc AS value FROM all_objects
    UNION ALL
    SELECT feed, list_append(path, unnest(json_keys(value))), unnest(json_extract(value, '$.*'))
    FROM nodes WHERE json_type(value) = 'OBJECT'),
kinds AS (
    SELECT feed, path, coalesce(list(DISTINCT json_type(value)) FILTER (json_type(value) <> 'NULL'), []) AS seen
    FROM nodes WHERE len(path) > 0 GROUP BY ALL),
types AS (
    SELECT feed, path,
           CASE WHEN len(seen) = 0 THEN 'string'
                WHEN list_has_all(['BIGINT', 'UBIGINT'], seen) THEN 'bigint'
                WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], seen) THEN 'double'
                WHEN seen = ['BOOLEAN'] THEN 'boolean'
                WHEN seen = ['OBJECT'] THEN 'struct'
                WHEN seen = ['ARRAY'] THEN 'array'
                ELSE 'string' END AS data_type
    FROM kinds)
SELECT feed, array_to_string(path, '.') AS field_path, data_type
FROM types t
WHERE NOT EXISTS (
    SELECT 1 FROM types above
    WHERE above.feed = t.feed AND above.data_type <> 'struct'
      AND len(above.path) < len(t.path) AND above.path = t.path[1:len(above.path)])"""

FEED_SCHEMA_DRIFT = f"""
WITH {_FEEDS},
fields AS (
    SELECT feed, delivered_on, lines, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS kind
    FROM (SELECT *, count(*) OVER (PARTITION BY feed, delivered_on) AS lines FROM all_objects)),
counts AS (
    SELECT feed, delivered_on, field_name,
           CASE WHEN kind = 'VARCHAR' THEN 'string'
                WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(kind) END AS json_kind,
           count(*) AS line_count, count(*) / any_value(lines) AS line_share
    FROM fields GROUP BY ALL)
SELECT *, delivered_on = min(delivered_on) OVER (PARTITION BY feed, field_name, json_kind) AS is_new FROM counts"""

FEED_LINE_VIOLATIONS = rf"""
WITH {_FEEDS}
SELECT feed, line_id, delivered_on,
       CASE WHEN regexp_full_match(json_text, '[ \t]*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN (doc->>'business_id') IS NULL THEN 'missing_business_id'
            WHEN feed = 'business' AND (doc->>'name') IS NULL THEN 'missing_name'
            WHEN feed = 'review' AND (doc->>'review_id') IS NULL THEN 'missing_review_id' END AS reason,
       json_text
FROM all_lines
WHERE reason IS NOT NULL"""

BUSINESS_SNAPSHOT_CONFLICTS = f"""
WITH {_FEEDS}
SELECT delivered_on, business_id, count(DISTINCT (name, city)) AS variants, count(*) AS listings,
       max(line_id) AS last_line_id, count(DISTINCT city) > 1 AS city_conflict
FROM listings
GROUP BY ALL
HAVING variants > 1"""

BUSINESS_SNAPSHOT_CHANGES = f"""
WITH {_FEEDS},
days AS (
    SELECT delivered_on, lead(delivered_on) OVER (ORDER BY delivered_on) AS next_day
    FROM (SELECT DISTINCT delivered_on FROM business_json)),
earlier AS (
    SELECT next_day AS delivered_on, business_id, name, city
    FROM snapshots JOIN days USING (delivered_on) WHERE next_day IS NOT NULL)
SELECT delivered_on, business_id,
       CASE WHEN o.name IS NULL THEN 'added' WHEN n.name IS NULL THEN 'absent'
            WHEN o.city <> n.city THEN 'moved' WHEN o.name <> n.name THEN 'renamed' END AS change_kind,
       o.name AS old_name, n.name AS new_name, o.city AS old_city, n.city AS new_city
FROM earlier o FULL JOIN snapshots n USING (delivered_on, business_id)
WHERE change_kind IS NOT NULL"""

BUSINESS_OFFSET_KEY_AUDIT = f"""
WITH {_FEEDS},
keyed AS (
    SELECT DISTINCT business_id,
           CASE WHEN regexp_full_match(business_id, '[0-9]+')
                THEN TRY_CAST(business_id AS INTEGER)::BIGINT % 100000 + 1 END AS offset_key
    FROM businesses WHERE business_id IS NOT NULL)
SELECT business_id, offset_key, nullif(count(offset_key) OVER (PARTITION BY offset_key), 0) AS sharing,
       CASE WHEN offset_key IS NULL THEN 'no_key' WHEN sharing > 1 THEN 'collision' ELSE 'ok' END AS verdict
FROM keyed"""

BUSINESS_HISTORY_MERGE = f"WITH {_DIMENSION} SELECT * FROM dimension"

BUSINESS_HISTORY_NULL_SAFE = f"""
WITH {_FEEDS},
opened AS (
    SELECT * FROM snapshots
    QUALIFY (name, city, state)
        IS DISTINCT FROM lag((name, city, state)) OVER (PARTITION BY business_id ORDER BY delivered_on))
SELECT row_number() OVER (ORDER BY delivered_on, business_id) AS business_key, business_id, name, city, state,
       delivered_on::TIMESTAMP AS valid_from,
       lead(delivered_on::TIMESTAMP) OVER (PARTITION BY business_id ORDER BY delivered_on) AS valid_to,
       valid_to IS NULL AS is_active
FROM opened"""

CITY_RATING_AT_REVIEW_TIME = f"""
WITH {_DIMENSION}
SELECT city, count(*) AS reviews, count(DISTINCT r.business_id) AS businesses, avg(stars) AS avg_rating
FROM reviews r JOIN dimension d
  ON r.business_id = d.business_id AND r.date >= d.valid_from AND r.date < coalesce(d.valid_to, 'infinity')
GROUP BY city"""

MART_COVERAGE_GAPS = f"""
WITH {_FEEDS}
SELECT business_id, gap, count(*) AS line_count,
       min(delivered_on) AS first_delivered_on, max(delivered_on) AS last_delivered_on
FROM (
    SELECT business_id, delivered_on, 'unreviewed' AS gap FROM listings ANTI JOIN reviews USING (business_id)
    UNION ALL
    SELECT business_id, delivered_on, 'unlisted' FROM reviews ANTI JOIN listings USING (business_id))
GROUP BY ALL"""

LISTING_RATING_DRIFT = f"""
WITH {_FEEDS}
SELECT l.business_id, l.stars AS listed_stars, l.review_count AS listed_count, avg(r.stars) AS avg_rating,
       count(r.review_id) AS review_count, count(r.review_id) - l.review_count AS count_gap,
       abs(avg(r.stars) - l.stars) > 0.5 AS stars_stale
FROM latest_listings l LEFT JOIN reviews r ON r.business_id = l.business_id
GROUP BY l.business_id, l.stars, l.review_count"""

CITY_TOP_BUSINESSES = f"""
WITH {_FEEDS},
rated AS (
    SELECT business_id, avg(stars) AS avg_rating, count(stars) AS rated_reviews
    FROM reviews GROUP BY ALL HAVING rated_reviews >= 5)
SELECT state, city,
       row_number() OVER (PARTITION BY state, city
                          ORDER BY avg_rating DESC, rated_reviews DESC, business_id)::INTEGER AS place,
       business_id, name, avg_rating, rated_reviews
FROM latest_listings JOIN rated USING (business_id)
WHERE city IS NOT NULL
QUALIFY place <= 10"""

BUSINESS_RATING_TREND = f"""
WITH {_FEEDS},
monthly AS (
    SELECT business_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n, sum(stars) AS total
    FROM reviews WHERE stars IS NOT NULL AND date IS NOT NULL GROUP BY ALL)
SELECT m.business_id, m.month_start, m.n AS rated_reviews, m.total / m.n AS avg_rating,
       (sum(m.n) OVER so_far)::BIGINT AS running_reviews,
       sum(m.total) OVER so_far / sum(m.n) OVER so_far AS running_rating, p.total / p.n AS previous_rating
FROM monthly m
LEFT JOIN monthly p ON p.business_id = m.business_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
WINDOW so_far AS (PARTITION BY m.business_id ORDER BY m.month_start)"""

BUSINESS_RATINGS = f"""
WITH {_FEEDS}
SELECT business_id, avg(stars) AS avg_rating, count(review_id) AS review_count,
       max(delivered_on) AS last_delivered_on
FROM reviews
GROUP BY ALL"""

_OFFSET_ITERATIONS = ",".join(
    f"""
business_{step} AS MATERIALIZED (
    SELECT business_id, sum(stars - m - shift) / (count(*) + 5) AS shift
    FROM ratings JOIN user_{step - 1} USING (user_id) GROUP BY business_id),
user_{step} AS MATERIALIZED (
    SELECT user_id, sum(stars - m - shift) / (count(*) + 5) AS shift
    FROM ratings JOIN business_{step} USING (business_id) GROUP BY user_id)"""
    for step in range(1, 11)
)

BUSINESS_RATING_DEBIAS = f"""
WITH {_FEEDS},
ratings AS MATERIALIZED (
    SELECT business_id, user_id, stars, avg(stars) OVER () AS m
    FROM reviews WHERE user_id IS NOT NULL AND stars BETWEEN 1 AND 5),
user_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS shift FROM ratings), {_OFFSET_ITERATIONS}
SELECT business_id, count(*) AS ratings, avg(stars) AS avg_rating, any_value(m + shift) AS adjusted_rating
FROM ratings JOIN business_10 USING (business_id)
GROUP BY business_id"""
