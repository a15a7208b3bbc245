"""DuckDB reference SQL for the expected results of the conversion queries."""

from lakeload.plans.shared_sql import (
    ATTRIBUTE_NAMES,
    LATEST_FIRST_ORDER,
    RECORDS_CTE,
    build_csv_records_cte,
    parse_strict_json_sql,
    parse_timestamp_sql,
)

ALL_FLIGHTS = "FROM flights"

FLIGHT_COLUMN_PROFILES = """
WITH cells AS (
    UNPIVOT (SELECT {'value': COLUMNS(*)::VARCHAR} FROM flights) ON COLUMNS(*) INTO NAME column_name VALUE cell
)
SELECT column_name, count(cell) AS total_rows, count(cell) - count(cell.value) AS null_rows,
       count(DISTINCT cell.value) AS distinct_values,
       max(length(cell.value)) FILTER (column_type = 'VARCHAR')::INT AS max_length, true AS matches_source
FROM (DESCRIBE flights) LEFT JOIN cells USING (column_name)
GROUP BY column_name
"""

MONTHS_AFTER_RELOAD = """
WITH monthly AS (
    SELECT *, coalesce(strftime(flight_date, '%Y-%m'), 'unknown') AS month FROM flights
), reloaded AS (
    FROM monthly WHERE month <> '2025-01' UNION ALL SELECT DISTINCT * FROM monthly WHERE month = '2025-01'
)
SELECT month, (SELECT count(*) FROM monthly WHERE monthly.month = reloaded.month) AS rows_before,
       count(*) AS rows_after, count(*) FILTER (cancelled) AS cancelled_after
FROM reloaded
GROUP BY month
"""

MUSIC_BY_ALBUM = "SELECT * REPLACE (nullif(albumtitle, '') AS albumtitle) FROM music"

MUSIC_FLATTENED_ONE_LEVEL = """
SELECT * EXCLUDE (details), details.released AS details_released, details.imprint AS details_imprint,
       details.audio AS details_audio
FROM music
"""

_ATTRIBUTE_TYPES = ", ".join(f'"{name}": "VARCHAR"' for name in ATTRIBUTE_NAMES)

FLAT_DOCUMENTS = f"""
SELECT doc_id, file_path, doc ->> '$.source.shop' AS source_shop,
       doc ->> '$.source.contact.email' AS source_contact_email,
       doc ->> '$.source.contact.phone' AS source_contact_phone,
       doc ->> '$.export.created' AS export_created,
       (doc ->> '$.export.page.number')::BIGINT AS export_page_number,
       (doc ->> '$.export.page.total')::BIGINT AS export_page_total,
       json_transform(doc -> 'products', '[{{
           "category": "VARCHAR", "id": "VARCHAR", "ProcessedTimestamp": "VARCHAR", "title": "VARCHAR",
           "specs": "VARCHAR", "price": "BIGINT", "inStock": "BIGINT", "eta": "BIGINT", "rating": "DOUBLE",
           "popular": "BOOLEAN", "isCategoryValid": "BOOLEAN", {_ATTRIBUTE_TYPES}, "imgs": ["VARCHAR"],
           "reviews": [{{"content": "VARCHAR", "name": "VARCHAR", "rating": "VARCHAR", "title": "VARCHAR"}}]
       }}]') AS products
FROM (SELECT *, {parse_strict_json_sql("body")} AS doc FROM product_docs)
WHERE json_type(doc) = 'OBJECT'
"""

HEADERLESS_RECORDS = f"""
WITH {build_csv_records_cte("headerless_files", ["col0", "col1", "col2", "col3", "col4"])}
SELECT col0, col1, col2, col3, col4 FROM csv_records
"""

TYPED_MOVEMENTS = f"""
WITH originals AS (
    FROM headerless_files QUALIFY row_number() OVER (PARTITION BY body ORDER BY batch_no, file_id) = 1
), {build_csv_records_cte("originals", ["product_id", "depot", "amount", "moment", "remark"])}
SELECT batch_no, file_id, line_no::INT - 1 AS position, product_id, depot,
       CASE WHEN regexp_full_match(amount, ' *[+-]?[0-9]+ *') THEN try_cast(amount AS BIGINT) END AS quantity,
       {parse_timestamp_sql("moment")} AS moved_at, remark,
       nullif(concat_ws(',', IF(product_id IS NULL, 'no_product', NULL), IF(depot IS NULL, 'no_depot', NULL),
                        IF(quantity IS NULL, 'bad_quantity', NULL), IF(moved_at IS NULL, 'bad_time', NULL)),
              '') AS problems
FROM csv_records
"""

STOCK_LEDGER = f"""
WITH {RECORDS_CTE}, daily AS (
    SELECT product_id, depot, moved_at::DATE AS day, sum(quantity)::BIGINT AS net_units,
           (sum(net_units) OVER (PARTITION BY product_id, depot ORDER BY day))::BIGINT AS balance
    FROM ({TYPED_MOVEMENTS}) WHERE problems IS NULL AND try_cast(quantity AS INT) IS NOT NULL
    GROUP BY product_id, depot, day
)
SELECT daily.*, price, (balance::HUGEINT * price)::DECIMAL(38, 0) AS stock_value
FROM daily LEFT JOIN (FROM records WHERE isCategoryValid AND price > 0) ON id = product_id AND processed_at::DATE <= day
QUALIFY row_number() OVER (PARTITION BY product_id, depot, day ORDER BY {LATEST_FIRST_ORDER}) = 1
"""

VERIFIED_EXPORTS = """
SELECT source_table, unnest([1, 2, 3]) AS run_no, rows_read, 0::BIGINT AS differing_rows
FROM (SELECT 'flights' AS source_table, count(*) AS rows_read FROM flights
      UNION ALL SELECT 'music', count(*) FROM music)
"""
