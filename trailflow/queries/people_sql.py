"""Reference SQL for the jobs in :mod:`trailflow.queries.people`."""

_CSV_FIELD = '("(?:[^"]|"")*"|[^,]*)'


def _unquote_sql(field: str) -> str:
    return f"""nullif(if({field} LIKE '"%"', replace({field}[2:-2], '""', '"'), {field}), '')"""


CITY_SUMMARY_SQL = rf"""WITH
lines AS (SELECT unnest(regexp_split_to_array(body, '\r?\n')[2:]) AS line FROM user_csv_files),
fields AS (
    SELECT regexp_extract(line, '^{_CSV_FIELD},{_CSV_FIELD}(?:,{_CSV_FIELD})?', ['name', 'age', 'city']) AS f
    FROM lines),
users AS (
    SELECT TRY_CAST(regexp_extract({_unquote_sql("f.age")}, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS age,
           lower(trim({_unquote_sql("f.city")}, ' ')) AS city
    FROM fields)
SELECT city, count(*) AS user_count, ((20 * sum(age) + count(*)) // (2 * count(*))) / 10 AS avg_age
FROM users WHERE age > 0 AND age < 120 GROUP BY 1"""

MONTHLY_LOGINS_SQL = """SELECT user_id, count(DISTINCT log_id) AS login_count FROM access_log
WHERE event_name = 'login' AND user_id IS NOT NULL
      AND logged_at >= TIMESTAMP '2025-11-01' AND logged_at < TIMESTAMP '2025-12-01'
GROUP BY 1"""

AGE_BANDS_SQL = """SELECT runner_id, full_name, city, age, age >= 18 AS is_adult,
       CASE WHEN age < 30 THEN 'young' WHEN age < 50 THEN 'middle' ELSE 'senior' END AS age_group
FROM runners"""

CITY_AGE_STATS_SQL = """SELECT city, count(*) AS total, avg(age) AS avg_age, max(age) AS max_age,
       count(*) FILTER (age > 18) AS over_18
FROM runners GROUP BY 1"""

CUSTOMER_ORDERS_SQL = """SELECT c_custkey, o_orderkey, c_name, o_totalprice, o_orderkey IS NOT NULL AS has_order
FROM customer LEFT JOIN orders ON o_custkey = c_custkey"""
