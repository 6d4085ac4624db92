"""Reference queries in DuckDB SQL, used by the tests to verify the Spark subscriber jobs."""

from martwright.plans.profiles.feeds import ATTRIBUTES

_PROFILES = """subscriber_demographics
JOIN subscriber_usage USING (customer_id)
JOIN subscriber_lifestyle USING (customer_id)"""

UNLABELLED_PROFILES = (
    f"SELECT customer_id, nullif(COLUMNS(* EXCLUDE (customer_id)), '') FROM {_PROFILES}"
)

PROFILE_JOIN_GAPS = """
WITH counted AS (
    SELECT customer_id, count(d) AS demographics_rows, count(u) AS usage_rows, count(l) AS lifestyle_rows
    FROM (SELECT customer_id, 1 AS d FROM subscriber_demographics
          UNION ALL BY NAME SELECT customer_id, 1 AS u FROM subscriber_usage
          UNION ALL BY NAME SELECT customer_id, 1 AS l FROM subscriber_lifestyle)
    GROUP BY customer_id)
SELECT *,
       CASE WHEN customer_id IS NULL THEN 'null_id'
            WHEN 0 IN (demographics_rows, usage_rows, lifestyle_rows) THEN 'dropped'
            ELSE 'multiplied' END AS problem,
       if(customer_id IS NULL, 0, demographics_rows * usage_rows * lifestyle_rows) AS profile_rows
FROM counted
WHERE profile_rows <> 1"""

PROFILE_VALUE_SHARES = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, '{name}' AS attribute, {name} AS attribute_value, count(*) AS row_count,
       count(*) / (SELECT count(*) FROM subscriber_{feed}) AS row_share
FROM subscriber_{feed} GROUP BY {name}"""
    for feed, names in ATTRIBUTES.items()
    for name in names
)

PROFILE_AUDIENCE_CUBE = f"""
SELECT grouping(home_emirate, age_band, data_consumption, travel_frequency)::INTEGER AS rolled_up,
       home_emirate, age_band, data_consumption, travel_frequency, count(DISTINCT customer_id) AS subscribers,
       count(DISTINCT customer_id) FILTER (international_calling = 'Yes') AS international_callers
FROM {_PROFILES}
GROUP BY CUBE (home_emirate, age_band, data_consumption, travel_frequency)
HAVING count(*) > 0"""
