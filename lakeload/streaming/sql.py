"""DuckDB reference SQL for the expected output of the streaming queries after all input is processed."""

from lakeload.plans.shared_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    CUSTOMER_COLUMNS_SQL,
    CUSTOMER_RECORDS_CTE,
    FLAT_PRODUCT_COLUMNS_SQL,
    LINES_CTE,
    LISTING_COLUMNS_SQL,
    LATEST_FIRST_ORDER,
    RECORDS_CTE,
    REVIEWS_CTE,
)

CURRENT_CATALOG = f"""
WITH {RECORDS_CTE}
SELECT {LISTING_COLUMNS_SQL}, coalesce(popular, false) AS popular, {ATTRIBUTE_COLUMNS_SQL}
FROM (FROM records UNION ALL BY NAME FROM stored_products)
WHERE isCategoryValid AND category <> ''
QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {LATEST_FIRST_ORDER}, row_id DESC) = 1
"""

ROUTED_PRODUCTS = f"WITH {LINES_CTE} SELECT line_id, pos, {FLAT_PRODUCT_COLUMNS_SQL} FROM line_records WHERE category <> ''"

DISTINCT_VALID_REVIEWS = f"""
WITH {RECORDS_CTE}, {REVIEWS_CTE}
SELECT DISTINCT id, content, name, rating, title
FROM ratings
WHERE isCategoryValid AND id IS NOT NULL AND coalesce(content, name, rating, title) IS NOT NULL
"""

PRICE_EVENTS = f"""
WITH {RECORDS_CTE}, after_load AS (
    SELECT load_no, category, id, price, ProcessedTimestamp
    FROM keyed JOIN (SELECT DISTINCT batch_no AS load_no FROM product_feed) ON batch_no <= load_no
    QUALIFY row_number() OVER (PARTITION BY load_no, category, id ORDER BY {LATEST_FIRST_ORDER}) = 1
)
SELECT load_no AS batch_no, category, id, lag(price) OVER loads AS old_price, price AS new_price, ProcessedTimestamp
FROM after_load
WINDOW loads AS (PARTITION BY category, id ORDER BY load_no)
QUALIFY row_number() OVER loads > 1 AND old_price IS DISTINCT FROM new_price
"""

DAILY_COUNTS = f"""
WITH {RECORDS_CTE}
SELECT processed_at::DATE AS day, category, count(*) AS records, count(*) FILTER (isCategoryValid) AS valid_records,
       count(*) FILTER (arrived_at > processed_at + INTERVAL 24 HOURS) AS late_records
FROM records
WHERE processed_at IS NOT NULL
GROUP BY ALL
"""

UPLOAD_SESSIONS = """
WITH marked AS (
    SELECT *, arrived_at > lag(arrived_at) OVER (PARTITION BY sender ORDER BY arrived_at) + INTERVAL 30 MINUTES AS opens
    FROM product_feed
)
SELECT sender, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS envelopes,
       coalesce(sum(len(products)), 0)::BIGINT AS records
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sender ORDER BY arrived_at) AS session_no FROM marked)
GROUP BY sender, session_no
"""

HOURLY_KEY_COUNTS = """
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS delivered_rows,
       count(*) FILTER (kind = 'missing') AS missing_key_rows,
       count(*) FILTER (kind = 'known') AS known_rows,
       count(*) FILTER (kind = 'unknown') AS unknown_rows
FROM (SELECT arrived_at,
             CASE WHEN customer_id IS NULL OR customer_name IS NULL THEN 'missing'
                  WHEN customer_id IN (SELECT customer_id FROM stored_customers) THEN 'known'
                  ELSE 'unknown' END AS kind
      FROM customer_drops)
GROUP BY hour_start
"""

# All files present at startup form a single micro-batch, so they share one effective date.
STREAMED_CUSTOMERS = f"""
WITH {CUSTOMER_RECORDS_CTE}
SELECT {CUSTOMER_COLUMNS_SQL}, file_id AS source_file_id,
       coalesce(pooled.effective_date, (SELECT max(effective_date)::DATE + 1 FROM stored_customers)) AS effective_date
FROM (FROM customer_records UNION ALL BY NAME FROM stored_customers) AS pooled
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY batch_no DESC NULLS LAST, file_id DESC, line_no DESC, pooled.effective_date DESC, row_id DESC) = 1
"""
