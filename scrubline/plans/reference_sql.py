"""Independent SQL statements of what the purchase, customer and weather jobs return.

Each constant is plain SQL (DuckDB dialect) over the raw input tables,
registered as views under their table names. Tests run them and compare
their rows with the Spark jobs; they are a second, declarative statement of
each job's rules, not used by the jobs themselves.
"""

from __future__ import annotations

# Age groups by closed ranges, fallback '61-70'.
_AGE_GROUP_RANGES = """CASE WHEN {a} BETWEEN 18 AND 30 THEN '18-30' WHEN {a} BETWEEN 31 AND 40 THEN '31-40'
     WHEN {a} BETWEEN 41 AND 50 THEN '41-50' WHEN {a} BETWEEN 51 AND 60 THEN '51-60' ELSE '61-70' END"""
# Age groups by the first upper bound met.
_AGE_GROUP_UPPER = """CASE WHEN {a} IS NULL THEN NULL WHEN {a} <= 30 THEN '18-30' WHEN {a} <= 40 THEN '31-40'
     WHEN {a} <= 50 THEN '41-50' WHEN {a} <= 60 THEN '51-60' ELSE '61-70' END"""
# Closed age intervals, null outside.
_AGE_INTERVAL = """CASE WHEN {a} BETWEEN 18 AND 30 THEN '[18, 30]' WHEN {a} BETWEEN 31 AND 40 THEN '[31, 40]'
     WHEN {a} BETWEEN 41 AND 50 THEN '[41, 50]' WHEN {a} BETWEEN 51 AND 60 THEN '[51, 60]'
     WHEN {a} BETWEEN 61 AND 70 THEN '[61, 70]' END"""
# The five age groups in declared order.
_GROUPS = "(VALUES (1, '18-30'), (2, '31-40'), (3, '41-50'), (4, '51-60'), (5, '61-70')) g(group_order, label)"
_INTERVALS = "(VALUES (1, '[18, 30]'), (2, '[31, 40]'), (3, '[41, 50]'), (4, '[51, 60]'), (5, '[61, 70]')) g(o, label)"
# Unicode white space characters.
_WS = r"[\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}]"
_ROW8 = "customer_id, customer_name, age, gender, purchase_amount, purchase_date, load_id, line_no"
_ROW6 = "customer_id, customer_name, age, gender, purchase_amount, purchase_date"

STAGED_CLEAN_ROWS = f"""
SELECT customer_id, split_part(customer_name, ' ', 1) AS first_name, split_part(customer_name, ' ', 2) AS last_name,
       CAST(coalesce(age, 0) AS INTEGER) AS age, CASE WHEN gender = 'Female' THEN 0 ELSE 1 END AS gender_binary,
       CAST(coalesce(purchase_amount, 0) AS DECIMAL(12,2)) AS purchase_amount, purchase_date
FROM (SELECT DISTINCT {_ROW6} FROM purchase_rows) d
WHERE coalesce(age, 0) <= 100 AND coalesce(purchase_amount, 0) <= 1000.00
"""

STAGED_REPORT = f"""
WITH k AS ({STAGED_CLEAN_ROWS})
SELECT 'total_by_gender' AS report, CAST(gender_binary AS VARCHAR) AS bucket,
       CAST(SUM(purchase_amount) AS DOUBLE) AS value
FROM k GROUP BY gender_binary
UNION ALL
SELECT 'avg_by_age_group', {_AGE_GROUP_RANGES.format(a='age')} AS b,
       CAST(SUM(purchase_amount) AS DOUBLE) / COUNT(purchase_amount)
FROM k GROUP BY b
"""

FIRST_PER_CUSTOMER = """
SELECT * FROM purchase_rows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_id, line_no) = 1
"""

FIRST_SEEN_ROWS = f"""
SELECT customer_id, customer_name, CAST(coalesce(age, 0) AS INTEGER) AS age,
       CASE WHEN gender = 'Female' THEN '0' WHEN gender = 'Male' THEN '1' ELSE gender END AS gender,
       CAST(coalesce(purchase_amount, 0) AS DECIMAL(12,2)) AS purchase_amount, purchase_date
FROM ({FIRST_PER_CUSTOMER}) f
WHERE coalesce(age, 0) <= 100 AND coalesce(purchase_amount, 0) <= 1000.00
"""

FIRST_SEEN_CLEAN = f"""
SELECT customer_id, split_part(customer_name, ' ', 1) AS first_name,
       CASE WHEN strpos(customer_name, ' ') > 0 THEN substr(customer_name, strpos(customer_name, ' ') + 1) END
         AS last_name,
       age, gender, purchase_amount, purchase_date
FROM ({FIRST_SEEN_ROWS}) r
"""

FIRST_SEEN_REPORT = f"""
WITH r AS ({FIRST_SEEN_ROWS})
SELECT 'total_by_gender' AS report, gender AS bucket, CAST(SUM(purchase_amount) AS DOUBLE) AS value
FROM r GROUP BY gender
UNION ALL
SELECT 'avg_by_age_group', g.label, CAST(SUM(r.purchase_amount) AS DOUBLE) / NULLIF(COUNT(r.purchase_amount), 0)
FROM {_GROUPS} LEFT JOIN r ON {_AGE_GROUP_UPPER.format(a='r.age')} = g.label
GROUP BY g.label
"""

RAW_REPORT = f"""
SELECT 'total_by_gender' AS report, gender AS bucket, CAST(SUM(purchase_amount) AS DECIMAL(18,2)) AS value
FROM purchase_rows GROUP BY gender
UNION ALL
SELECT 'avg_by_age_group', b,
       CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) / 100 AS DECIMAL(18,2))
FROM (SELECT CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 40 THEN '31-40'
                  WHEN age BETWEEN 41 AND 50 THEN '41-50' WHEN age BETWEEN 51 AND 60 THEN '51-60'
                  WHEN age BETWEEN 61 AND 70 THEN '61-70' ELSE 'UnknownAge' END AS b,
             CAST(SUM(purchase_amount * 100) AS HUGEINT) AS s, NULLIF(COUNT(purchase_amount), 0) AS n
      FROM purchase_rows GROUP BY b) m
"""

INTERVALS_REPORT = f"""
SELECT 'total_by_gender' AS report, gender AS bucket, CAST(coalesce(SUM(purchase_amount), 0) AS DOUBLE) AS value
FROM purchase_rows WHERE gender IS NOT NULL GROUP BY gender
UNION ALL
SELECT 'avg_by_age_group', g.label, CAST(SUM(p.purchase_amount) AS DOUBLE) / NULLIF(COUNT(p.purchase_amount), 0)
FROM {_INTERVALS} LEFT JOIN purchase_rows p ON {_AGE_INTERVAL.format(a='p.age')} = g.label
GROUP BY g.label
"""

TABLE_MAINTENANCE = f"""
SELECT customer_id, customer_name, age, gender, purchase_amount, purchase_date FROM (
  SELECT customer_id, customer_name, CAST(coalesce(age, 0) AS INTEGER) AS age, gender,
         CAST(coalesce(purchase_amount, 0) AS DECIMAL(12,2)) AS purchase_amount, purchase_date
  FROM purchase_rows
  QUALIFY row_number() OVER (PARTITION BY customer_id
                             ORDER BY purchase_date DESC NULLS LAST, load_id DESC, line_no DESC) = 1) t
WHERE NOT coalesce(age > 50 AND purchase_amount > 700.00, false)
"""

BIG_SPENDER_ROWS = f"SELECT {_ROW8} FROM purchase_rows WHERE age > 50 AND purchase_amount > 700.00"
ROWS_WITHIN_BOUNDS = f"SELECT {_ROW8} FROM purchase_rows WHERE age <= 100 AND purchase_amount <= 1000.00"
ROWS_WITHOUT_OUTLIERS = (
    f"SELECT {_ROW8} FROM purchase_rows WHERE NOT coalesce(age > 100 OR purchase_amount > 1000.00, false)"
)
ROWS_WITHOUT_BIG_SPENDERS = (
    f"SELECT {_ROW8} FROM purchase_rows WHERE NOT coalesce(age > 50 AND purchase_amount > 700.00, false)"
)
ROWS_FILLED = f"""
SELECT customer_id, customer_name, CAST(coalesce(age, 0) AS INTEGER) AS age, gender,
       CAST(coalesce(purchase_amount, 0) AS DECIMAL(12,2)) AS purchase_amount, purchase_date, load_id, line_no
FROM purchase_rows
"""
ROWS_ALL_FILLED = """
SELECT coalesce(customer_id, 0) AS customer_id, coalesce(customer_name, '0') AS customer_name,
       CAST(coalesce(age, 0) AS INTEGER) AS age, coalesce(gender, '0') AS gender,
       CAST(coalesce(purchase_amount, 0) AS DECIMAL(12,2)) AS purchase_amount, purchase_date
FROM purchase_rows
"""
ROWS_MISSING_AGE = "SELECT load_id, line_no, customer_id, customer_name FROM purchase_rows WHERE age IS NULL"
GENDER_CODE_OR_KEEP = """
SELECT load_id, line_no, CASE WHEN gender = 'Female' THEN '0' WHEN gender = 'Male' THEN '1' ELSE gender END
  AS gender_code FROM purchase_rows
"""
GENDER_CODE_OR_NULL = """
SELECT load_id, line_no, CAST(CASE WHEN gender = 'Female' THEN 0 WHEN gender = 'Male' THEN 1 END AS INTEGER)
  AS gender_code FROM purchase_rows
"""
GENDER_BINARY = """
SELECT load_id, line_no, CAST(CASE WHEN gender = 'Female' THEN 0 ELSE 1 END AS INTEGER) AS gender_binary
FROM purchase_rows
"""
AGE_GROUP_UPPER_BOUNDS = (
    f"SELECT load_id, line_no, age, {_AGE_GROUP_UPPER.format(a='age')} AS age_group FROM purchase_rows"
)
AGE_GROUP_RANGES = f"SELECT load_id, line_no, age, {_AGE_GROUP_RANGES.format(a='age')} AS age_group FROM purchase_rows"
AGE_INTERVALS = f"SELECT load_id, line_no, age, {_AGE_INTERVAL.format(a='age')} AS age_interval FROM purchase_rows"
DISTINCT_ROWS = f"SELECT DISTINCT {_ROW6} FROM purchase_rows"
TOTAL_PER_GENDER = (
    "SELECT gender, CAST(SUM(purchase_amount) AS DECIMAL(22,2)) AS total_amount FROM purchase_rows GROUP BY gender"
)
TOTAL_PER_KNOWN_GENDER = """
SELECT gender, CAST(coalesce(SUM(purchase_amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM purchase_rows WHERE gender IS NOT NULL GROUP BY gender ORDER BY gender
"""
MEAN_PER_AGE_GROUP = f"""
SELECT {_AGE_GROUP_RANGES.format(a='age')} AS age_group,
       CAST(SUM(purchase_amount) AS DOUBLE) / NULLIF(COUNT(purchase_amount), 0) AS avg_amount
FROM purchase_rows GROUP BY age_group
"""
MEAN_PER_DECLARED_AGE_GROUP = f"""
SELECT CAST(g.group_order AS INTEGER) AS group_order, g.label AS age_group,
       CAST(SUM(p.purchase_amount) AS DOUBLE) / NULLIF(COUNT(p.purchase_amount), 0) AS avg_amount
FROM {_GROUPS} LEFT JOIN purchase_rows p ON {_AGE_GROUP_UPPER.format(a='p.age')} = g.label
GROUP BY g.group_order, g.label ORDER BY g.group_order
"""
MISSING_CELLS = """
WITH c AS (
  SELECT 'customer_id' AS column_name, count(*) - count(customer_id) AS n FROM purchase_rows
  UNION ALL SELECT 'customer_name', count(*) - count(customer_name) FROM purchase_rows
  UNION ALL SELECT 'age', count(*) - count(age) FROM purchase_rows
  UNION ALL SELECT 'gender', count(*) - count(gender) FROM purchase_rows
  UNION ALL SELECT 'purchase_amount', count(*) - count(purchase_amount) FROM purchase_rows
  UNION ALL SELECT 'purchase_date', count(*) - count(purchase_date) FROM purchase_rows
  UNION ALL SELECT 'load_id', count(*) - count(load_id) FROM purchase_rows
  UNION ALL SELECT 'line_no', count(*) - count(line_no) FROM purchase_rows
  UNION ALL SELECT 'loaded_at', count(*) - count(loaded_at) FROM purchase_rows)
SELECT column_name, CAST(n AS BIGINT) AS n_missing FROM c
UNION ALL SELECT '*total*', CAST(SUM(n) AS BIGINT) FROM c
"""
KEEP_FIRST_PER_CUSTOMER = FIRST_PER_CUSTOMER
DISCARDED_BY_KEEP_FIRST = """
SELECT * FROM purchase_rows
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_id, line_no) > 1
"""
SOURCE_TWICE = f"SELECT {_ROW6} FROM purchase_rows UNION ALL SELECT {_ROW6} FROM purchase_rows"
SOURCE_ONCE = f"SELECT {_ROW6} FROM purchase_rows"
SOURCE_ROWS = f"SELECT {_ROW8} FROM purchase_rows"
NAME_FIRST_REST = """
SELECT load_id, line_no, split_part(customer_name, ' ', 1) AS first_name,
       CASE WHEN strpos(customer_name, ' ') > 0 THEN substr(customer_name, strpos(customer_name, ' ') + 1) END
         AS last_name
FROM purchase_rows
"""
NAME_WORDS = f"""
SELECT load_id, line_no, w[1] AS first_name, w[2] AS last_name
FROM (SELECT load_id, line_no, regexp_extract_all(customer_name, '[^{_WS[1:-1]}]+') AS w FROM purchase_rows) t
"""
NAME_FIELDS_ADDED = f"""
SELECT {_ROW8}, split_part(customer_name, ' ', 1) AS first_name, split_part(customer_name, ' ', 2) AS last_name
FROM purchase_rows
"""
GENDER_CODE_UPDATED = """
SELECT customer_id, customer_name, age,
       CASE WHEN gender = 'Male' THEN '1' WHEN gender = 'Female' THEN '0' ELSE gender END AS gender,
       purchase_amount, purchase_date, load_id, line_no
FROM purchase_rows
"""
CITY_STRIPPED = f"""
SELECT customer_id, regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS city FROM customer_accounts
"""
DATE_TEXT = "SELECT load_id, line_no, strftime(purchase_date, '%Y %m %d') AS date_text FROM purchase_rows"
LAST_YEAR_ROWS = """
SELECT load_id, line_no, customer_id, purchase_date FROM purchase_rows
WHERE purchase_date BETWEEN DATE '2025-12-31' - INTERVAL 365 DAY AND DATE '2025-12-31'
"""
PURCHASE_KEY_CHECK = """
SELECT 'Completeness' AS check_name, 'ERROR' AS level, 'customer_id' AS column_name, rule,
       CAST(n_rows AS BIGINT) AS n_rows, CAST(v AS BIGINT) AS violations,
       CASE WHEN v = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT count(*) AS n_rows, count(*) - count(customer_id) AS c,
             count(customer_id) - count(DISTINCT customer_id) AS u FROM {table}) s,
     LATERAL (SELECT 'is_complete' AS rule, c AS v UNION ALL SELECT 'is_unique', u) r
"""
PURCHASE_GATE_VERDICT = f"""
SELECT CAST(count(*) FILTER (WHERE status = 'FAIL') AS INTEGER) AS failed_rules,
       count(*) FILTER (WHERE status = 'FAIL') = 0 AS passed
FROM ({PURCHASE_KEY_CHECK.format(table='purchase_rows')}) q
"""
CUSTOMER_DATETIMES = """
SELECT customer_id, zipcode, city, state_code,
       CAST(CASE WHEN regexp_full_match(datetime_created, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(replace(datetime_created, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP)
         AS datetime_created,
       CAST(CASE WHEN regexp_full_match(datetime_updated, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}')
            THEN try_strptime(replace(datetime_updated, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP)
         AS datetime_updated
FROM customer_accounts
"""
WEATHER_DAILY_WIDE = """
SELECT station_id, CAST(strptime(obs_date, '%Y%m%d') AS DATE) AS obs_date,
       CAST(NULLIF(arg_max(value, line_no) FILTER (WHERE element = 'TMAX'), -9999) AS INTEGER) AS tmax,
       CAST(NULLIF(arg_max(value, line_no) FILTER (WHERE element = 'TMIN'), -9999) AS INTEGER) AS tmin,
       CAST(NULLIF(arg_max(value, line_no) FILTER (WHERE element = 'TAVG'), -9999) AS INTEGER) AS tavg,
       CAST(NULLIF(arg_max(value, line_no) FILTER (WHERE element = 'PRCP'), -9999) AS INTEGER) AS prcp,
       CAST(NULLIF(arg_max(value, line_no) FILTER (WHERE element = 'SNOW'), -9999) AS INTEGER) AS snow,
       CAST(NULLIF(arg_max(value, line_no) FILTER (WHERE element = 'SNWD'), -9999) AS INTEGER) AS snwd
FROM weather_obs WHERE element IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD')
GROUP BY station_id, obs_date
"""
WEATHER_QUALITY = """
SELECT station_id, element, CAST(count(*) AS BIGINT) AS n_obs,
       CAST(count(*) FILTER (WHERE value = -9999) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE q_flag IS NOT NULL AND q_flag <> '') AS BIGINT) AS n_flagged,
       CAST(min(strptime(obs_date, '%Y%m%d')) AS DATE) AS first_date,
       CAST(max(strptime(obs_date, '%Y%m%d')) AS DATE) AS last_date
FROM (SELECT DISTINCT * FROM weather_obs) l
GROUP BY station_id, element
"""
WEATHER_FIRST_LINES = """
SELECT station_id AS id, obs_date AS date, element, value, m_flag, q_flag, s_flag, obs_time, line_no
FROM weather_obs WHERE line_no <= 100000
"""
FAILED_CALLS = "SELECT response_id, requested_at, status_code FROM exchange_responses WHERE status_code <> 200"

CUSTOMER_AMOUNT_LISTS = """
WITH l AS (SELECT DISTINCT customer_id, load_id, line_no, purchase_amount, age
           FROM purchase_rows WHERE customer_id IS NOT NULL),
a AS (SELECT customer_id,
             coalesce(list(purchase_amount ORDER BY load_id, line_no) FILTER (WHERE purchase_amount IS NOT NULL),
                      []::DECIMAL(12,2)[]) AS amounts,
             coalesce(list_sort(list_distinct(list(age) FILTER (WHERE age IS NOT NULL))), []::INTEGER[])
               AS distinct_ages
      FROM l GROUP BY customer_id)
SELECT customer_id, amounts, amounts[1] AS first_amount, CAST(len(amounts) AS INTEGER) AS n_amounts,
       CAST(len(list_filter(amounts, lambda x: x = 1000.00)) AS INTEGER) AS n_top,
       CAST(CASE WHEN list_position(amounts, 1000.00) > 0 THEN list_position(amounts, 1000.00) - 1 END AS INTEGER)
         AS top_index,
       list_filter(amounts, lambda x: x > 500.00) AS over_500, distinct_ages
FROM a
"""
EXCHANGE_RECORDS = """
WITH env AS (
  SELECT response_id, json_extract(body, '$.data') AS data FROM exchange_responses
  WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(json_extract(body, '$.data')) = 'ARRAY'),
el AS (SELECT response_id, data, unnest(range(CAST(json_array_length(data) AS BIGINT))) AS pos FROM env),
r AS (SELECT response_id, pos, json_extract(data, '$[' || pos || ']') AS rec FROM el)
SELECT response_id, CAST(pos AS INTEGER) AS pos, rec->>'exchangeId' AS id, rec->>'name' AS name,
       TRY_CAST(trim(rec->>'rank') AS INTEGER) AS rank,
       TRY_CAST(nullif(rec->>'percentTotalVolume', '') AS DOUBLE) AS percentTotalVolume,
       TRY_CAST(nullif(rec->>'volumeUsd', '') AS DOUBLE) AS volumeUsd,
       rec->>'tradingPairs' AS tradingPairs, TRY_CAST(rec->>'socket' AS BOOLEAN) AS socket,
       rec->>'exchangeUrl' AS exchangeUrl, TRY_CAST(rec->>'updated' AS BIGINT) AS updated
FROM r
"""
EXCHANGE_LATEST = f"""
SELECT id, response_id, requested_at, name, rank, percentTotalVolume, volumeUsd, tradingPairs, socket,
       exchangeUrl, updated
FROM ({EXCHANGE_RECORDS}) x JOIN exchange_responses USING (response_id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1
"""

CUSTOMER_CSV_TEXT = """
SELECT CAST(customer_id AS VARCHAR) AS customer_id, coalesce(zipcode, '') AS zipcode, coalesce(city, '') AS city,
       coalesce(state_code, '') AS state_code, coalesce(datetime_created, '') AS datetime_created,
       coalesce(datetime_updated, '') AS datetime_updated
FROM customer_accounts
"""

LATE_ROWS = """
SELECT load_id, line_no, customer_id, purchase_date, loaded_at,
       CAST(date_diff('day', purchase_date, CAST(loaded_at AS DATE)) AS INTEGER) AS days_late
FROM purchase_rows WHERE date_diff('day', purchase_date, CAST(loaded_at AS DATE)) > 2
"""
CUSTOMER_NORMALIZED = f"""
WITH t AS (
  SELECT customer_id, regexp_replace(zipcode, '^{_WS}+|{_WS}+$', '', 'g') AS z,
         regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS c,
         upper(regexp_replace(state_code, '^{_WS}+|{_WS}+$', '', 'g')) AS s,
         datetime_created, datetime_updated
  FROM customer_accounts)
SELECT t.customer_id,
       CASE WHEN regexp_full_match(z, '[0-9]{{5}}') THEN z
            WHEN regexp_full_match(z, '[0-9]{{1,4}}') THEN lpad(z, 5, '0')
            WHEN regexp_full_match(z, '[0-9]{{5}}-[0-9]{{4}}') THEN substr(z, 1, 5) END AS zipcode,
       nullif(lower(c), '') AS city,
       CASE WHEN regexp_full_match(s, '[A-Z]{{2}}') THEN s END AS state_code,
       d.datetime_created, d.datetime_updated
FROM t JOIN ({CUSTOMER_DATETIMES}) d USING (customer_id)
"""

WEATHER_MONTHLY = f"""
SELECT station_id, CAST(date_trunc('month', obs_date) AS DATE) AS month, count(*) AS n_days,
       avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin, max(tmax) AS max_tmax, min(tmin) AS min_tmin,
       CAST(sum(prcp) AS BIGINT) AS total_prcp, count(prcp) AS n_prcp_days
FROM ({WEATHER_DAILY_WIDE}) d
GROUP BY station_id, month
"""

DAILY_TOTALS = f"""
SELECT purchase_date, count(*) AS n_purchases, CAST(sum(purchase_amount) AS DECIMAL(22,2)) AS total_amount,
       CAST(sum(purchase_amount) AS DOUBLE) / count(purchase_amount) AS avg_amount
FROM ({STAGED_CLEAN_ROWS}) k
GROUP BY purchase_date
"""

PURCHASE_TOTALS_PER_CUSTOMER = """
SELECT customer_id, count(*) AS n_purchases, CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(22,2)) AS total_amount,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase
FROM (SELECT DISTINCT * FROM purchase_rows) GROUP BY customer_id
"""

PURCHASE_TOTALS_PER_STATE = """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, upper(state_code) AS state_code,
       count(*) AS n_purchases, count(DISTINCT p.customer_id) AS n_customers,
       CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM (SELECT DISTINCT * FROM purchase_rows) p LEFT JOIN customer_accounts a ON a.customer_id = p.customer_id
GROUP BY ALL
"""

# Every calendar day of each record, those without a value numbered in runs.
WEATHER_SPELLS = """
WITH latest AS (
  SELECT station_id, element, strptime(obs_date, '%Y%m%d')::DATE AS day, arg_max(value, line_no) AS value
  FROM weather_obs GROUP BY ALL
), days AS (
  SELECT station_id, element, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
  FROM latest GROUP BY station_id, element
), missing AS (
  SELECT d.*, d.day - CAST(row_number() OVER (PARTITION BY d.station_id, d.element ORDER BY d.day) AS INTEGER) AS run
  FROM days d LEFT JOIN latest l USING (station_id, element, day) WHERE coalesce(l.value, -9999) = -9999
)
SELECT station_id, element, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days
FROM missing GROUP BY station_id, element, run
"""

# Query name to the SQL stating its result.
LEDGER = """
SELECT load_id, line_no, purchase_date, purchase_amount, row_number() OVER w AS position,
       CAST(sum(coalesce(purchase_amount, 0)) OVER w AS DECIMAL(22,2)) AS running_total
FROM (SELECT DISTINCT load_id, line_no, purchase_date, purchase_amount FROM purchase_rows)
WINDOW w AS (ORDER BY purchase_date NULLS LAST, load_id, line_no ROWS UNBOUNDED PRECEDING)
"""

ADDRESS_OF_THE_DAY = """
WITH versions AS (
  SELECT customer_id, datetime_updated, zipcode, city, state_code, CAST(NULL AS BIGINT) AS batch_id FROM customer_accounts
  UNION ALL
  SELECT customer_id, datetime_updated, zipcode, city, state_code, batch_id FROM customer_account_updates
), timed AS (
  SELECT * REPLACE (CAST(CASE WHEN regexp_full_match(datetime_updated, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:[0-5]\\d')
    THEN try_strptime(replace(datetime_updated, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS TIMESTAMP) AS datetime_updated) FROM versions
)
SELECT p.load_id, p.line_no, p.customer_id, p.purchase_date, v.datetime_updated AS valid_from, v.zipcode, v.city, v.state_code
FROM (SELECT DISTINCT load_id, line_no, customer_id, purchase_date FROM purchase_rows) p
LEFT JOIN timed v ON v.customer_id = p.customer_id AND CAST(v.datetime_updated AS DATE) <= p.purchase_date
QUALIFY row_number() OVER (PARTITION BY p.load_id, p.line_no ORDER BY v.datetime_updated DESC NULLS LAST,
  v.batch_id DESC NULLS LAST, v.zipcode DESC NULLS LAST, v.city DESC NULLS LAST, v.state_code DESC NULLS LAST) = 1
"""

API_OUTAGES = """
WITH failed AS (
  SELECT endpoint, requested_at, row_number() OVER o AS i, lag(requested_at) OVER o AS earlier
  FROM exchange_responses WHERE status_code <> 200 WINDOW o AS (PARTITION BY endpoint ORDER BY requested_at, response_id)
), runs AS (
  SELECT *, count(*) FILTER (earlier IS NULL OR requested_at - earlier > INTERVAL 24 HOURS) OVER (PARTITION BY endpoint ORDER BY i) AS run
  FROM failed
), outages AS (
  SELECT endpoint, min(requested_at) AS began, max(requested_at) AS ended, count(*) AS n_failed FROM runs GROUP BY endpoint, run
)
SELECT *, (SELECT count(*) FROM exchange_responses r WHERE r.endpoint = o.endpoint AND r.status_code = 200
           AND r.requested_at BETWEEN o.began AND o.ended) AS n_succeeded
FROM outages o
"""

COHORTS = """
WITH lines AS (
  SELECT DISTINCT load_id, line_no, customer_id, purchase_date, purchase_amount FROM purchase_rows
  WHERE customer_id IS NOT NULL AND purchase_date IS NOT NULL
), firsts AS (SELECT customer_id, CAST(date_trunc('month', min(purchase_date)) AS DATE) AS cohort FROM lines GROUP BY customer_id)
SELECT cohort, CAST(date_diff('month', cohort, purchase_date) AS INTEGER) AS months_after, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT customer_id) / (SELECT count(*) FROM firsts f WHERE f.cohort = firsts.cohort) AS share,
       CAST(coalesce(sum(purchase_amount), 0) AS DECIMAL(22,2)) AS total_amount
FROM lines JOIN firsts USING (customer_id) GROUP BY cohort, months_after
"""

MARKET_SHARES = f"""
WITH listed AS (
  SELECT id, requested_at, response_id, pos, volumeUsd, CAST(requested_at AS DATE) AS day
  FROM ({EXCHANGE_RECORDS}) x JOIN exchange_responses USING (response_id) WHERE id IS NOT NULL
), daily AS (
  SELECT id, day, volumeUsd FROM listed WHERE volumeUsd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, day ORDER BY requested_at DESC, response_id DESC, pos DESC) = 1
), known AS (
  SELECT d.day, id, volumeUsd AS volume_usd, v.day AS listed_on
  FROM (SELECT DISTINCT day FROM listed) d JOIN daily v ON v.day <= d.day
  QUALIFY row_number() OVER (PARTITION BY d.day, id ORDER BY v.day DESC) = 1
)
SELECT *, volume_usd / nullif(sum(volume_usd) OVER (PARTITION BY day), 0) AS share FROM known
"""

DORMANT_CUSTOMERS = """
WITH dormant AS (
  SELECT customer_id, count(*) AS n_purchases FROM purchase_rows WHERE customer_id IS NOT NULL
  GROUP BY customer_id HAVING max(purchase_date) < DATE '2025-12-31' - 365
)
SELECT *, (SELECT count(*) FROM customer_accounts a WHERE a.customer_id = d.customer_id) AS n_accounts,
       (SELECT count(*) FROM customer_account_updates u WHERE u.customer_id = d.customer_id) AS n_updates
FROM dormant d
"""

SQL_BY_JOB = {
    "clean_purchases": STAGED_CLEAN_ROWS,
    "purchase_report": STAGED_REPORT,
    "purchase_report_first_seen": FIRST_SEEN_REPORT,
    "purchase_report_raw": RAW_REPORT,
    "purchase_report_intervals": INTERVALS_REPORT,
    "purchase_table_maintenance": TABLE_MAINTENANCE,
    "clean_purchases_first_seen": FIRST_SEEN_CLEAN,
    "big_spender_rows": BIG_SPENDER_ROWS,
    "keep_within_bounds": ROWS_WITHIN_BOUNDS,
    "drop_outliers": ROWS_WITHOUT_OUTLIERS,
    "purchase_delete_where": ROWS_WITHOUT_BIG_SPENDERS,
    "fill_columns": ROWS_FILLED,
    "fill_all": ROWS_ALL_FILLED,
    "missing_age_rows": ROWS_MISSING_AGE,
    "gender_recode_or_keep": GENDER_CODE_OR_KEEP,
    "gender_recode_or_null": GENDER_CODE_OR_NULL,
    "gender_recode_or_default": GENDER_BINARY,
    "age_bucket_upper_bounds": AGE_GROUP_UPPER_BOUNDS,
    "age_bucket_ranges": AGE_GROUP_RANGES,
    "age_bucket_intervals": AGE_INTERVALS,
    "distinct_purchase_rows": DISTINCT_ROWS,
    "total_by_gender": TOTAL_PER_GENDER,
    "total_by_known_gender": TOTAL_PER_KNOWN_GENDER,
    "avg_by_age_group": MEAN_PER_AGE_GROUP,
    "avg_by_all_age_groups": MEAN_PER_DECLARED_AGE_GROUP,
    "count_missing_cells": MISSING_CELLS,
    "dedup_keep_first": KEEP_FIRST_PER_CUSTOMER,
    "duplicate_purchase_rows": DISCARDED_BY_KEEP_FIRST,
    "purchase_batches_union": SOURCE_TWICE,
    "purchase_table_reload": SOURCE_ONCE,
    "purchase_drop_name_columns": SOURCE_ROWS,
    "purchase_add_name_columns": NAME_FIELDS_ADDED,
    "purchase_gender_code_update": GENDER_CODE_UPDATED,
    "name_split_first_rest": NAME_FIRST_REST,
    "name_split_words": NAME_WORDS,
    "city_strip": CITY_STRIPPED,
    "purchase_date_format": DATE_TEXT,
    "purchases_last_year": LAST_YEAR_ROWS,
    "purchase_quality_check": PURCHASE_KEY_CHECK.format(table="purchase_rows"),
    "customer_quality_check": PURCHASE_KEY_CHECK.format(table="customer_accounts"),
    "purchase_quality_gate": PURCHASE_GATE_VERDICT,
    "customer_copy": CUSTOMER_DATETIMES,
    "weather_daily_wide": WEATHER_DAILY_WIDE,
    "weather_quality_summary": WEATHER_QUALITY,
    "weather_load_first_rows": WEATHER_FIRST_LINES,
    "exchange_failed_responses": FAILED_CALLS,
    "customer_amount_lists": CUSTOMER_AMOUNT_LISTS,
    "customer_csv_export": CUSTOMER_CSV_TEXT,
    "purchase_late_rows": LATE_ROWS,
    "customer_clean": CUSTOMER_NORMALIZED,
    "weather_monthly_summary": WEATHER_MONTHLY,
    "purchase_daily_totals": DAILY_TOTALS,
    "exchange_load": EXCHANGE_RECORDS,
    "exchange_latest_snapshot": EXCHANGE_LATEST,
    "customer_purchase_totals": PURCHASE_TOTALS_PER_CUSTOMER,
    "purchase_totals_by_state": PURCHASE_TOTALS_PER_STATE,
    "weather_missing_spells": WEATHER_SPELLS,
    "purchase_ledger": LEDGER,
    "purchase_customer_as_of": ADDRESS_OF_THE_DAY,
    "exchange_api_outages": API_OUTAGES,
    "purchase_cohorts": COHORTS,
    "exchange_market_share": MARKET_SHARES,
    "customer_erasure": DORMANT_CUSTOMERS,
}
