"""DuckDB reference SQL for the catalog reports."""

from lakeload.plans.shared_sql import (
    ATTRIBUTE_COLUMNS_SQL,
    METADATA_CTE,
    LATEST_FIRST_ORDER,
    RECORDS_CTE,
    build_clusters_cte,
    parse_strict_json_sql,
)

PREVIEW = f"""
WITH {RECORDS_CTE}
SELECT category, row_number() OVER (PARTITION BY category ORDER BY id)::INT AS row_no,
       id, title, price, ProcessedTimestamp
FROM current_products
QUALIFY row_no <= 20
"""

PAGES = f"""
WITH {RECORDS_CTE}
SELECT category, page_no, list(struct_pack(id, title, price, inStock, ProcessedTimestamp) ORDER BY id) AS products
FROM (SELECT *, ((row_number() OVER (PARTITION BY category ORDER BY id) + 99) // 100)::INT AS page_no
      FROM current_products)
GROUP BY ALL
"""

STOCK_ROLLUP = f"""
WITH {RECORDS_CTE}
SELECT CASE grouping(category, Brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'total' END AS level,
       category, Brand, count(*) AS products, count(*) FILTER (popular) AS popular_products,
       coalesce(sum(inStock) FILTER (inStock > 0), 0)::BIGINT AS units,
       coalesce(sum(price::HUGEINT * inStock) FILTER (inStock > 0 AND price > 0), 0)::DECIMAL(38, 0) AS stock_value
FROM current_products
GROUP BY ROLLUP (category, Brand)
HAVING count(*) > 0
"""

FACET_COUNTS = f"""
WITH {RECORDS_CTE}, {METADATA_CTE}
SELECT category, attribute, value, count(*) AS products, min(price) AS min_price, max(price) AS max_price
FROM (UNPIVOT current_products ON {ATTRIBUTE_COLUMNS_SQL} INTO NAME attribute VALUE value)
SEMI JOIN declared USING (category, attribute)
GROUP BY ALL
"""

PRICE_OUTLIERS = f"""
WITH {RECORDS_CTE}, medians AS (
    SELECT category, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM current_products WHERE price > 0 GROUP BY category
)
SELECT category, id, price, median_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN price > 10 * median_price::HUGEINT THEN 'high'
            WHEN 10 * price::HUGEINT < median_price THEN 'low' END AS reason
FROM current_products LEFT JOIN medians USING (category)
WHERE reason IS NOT NULL
"""

SPECS = f"""
WITH {RECORDS_CTE}, parsed AS (
    SELECT category, id, specs, {parse_strict_json_sql("specs")} AS doc,
           coalesce(json_type(doc) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$[*]')),
                    false) AS from_array,
           IF(from_array, json_extract_string(doc, '$[*]'), [specs]) AS entries
    FROM current_products
), entries AS (
    SELECT *, unnest(entries) AS entry, (generate_subscripts(entries, 1) - 1)::INT AS pos FROM parsed
)
SELECT category, id, pos,
       IF(from_array AND contains(entry, ':'), trim(split_part(entry, ':', 1), ' '), NULL) AS spec_name,
       trim(IF(from_array, regexp_replace(entry, '^[^:]*:', ''), entry), ' ') AS spec_value,
       from_array
FROM entries
WHERE entry IS NOT NULL
"""

IMAGES = f"""
WITH {RECORDS_CTE}, images AS (
    SELECT category, id, url, min(place - 1)::INT AS pos
    FROM (SELECT category, id, unnest(imgs) AS url, generate_subscripts(imgs, 1) AS place FROM current_products)
    WHERE url <> ''
    GROUP BY ALL
)
SELECT category, id, url, images.pos, used_by
FROM current_products
LEFT JOIN images USING (category, id)
LEFT JOIN (SELECT url, count(DISTINCT id) AS used_by FROM images GROUP BY url) USING (url)
"""

PRICE_PERIODS = f"""
WITH {RECORDS_CTE}, points AS (
    FROM keyed WHERE processed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, id, processed_at ORDER BY {LATEST_FIRST_ORDER}) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY category, id ORDER BY processed_at)
            - row_number() OVER (PARTITION BY category, id, price ORDER BY processed_at) AS run
    FROM points
)
SELECT category, id, min(processed_at) AS valid_from,
       lead(min(processed_at)) OVER (PARTITION BY category, id ORDER BY min(processed_at)) AS valid_to,
       price, count(*) AS versions
FROM runs
GROUP BY category, id, price, run
"""

CATALOG_AS_OF = f"""
WITH {RECORDS_CTE}, past AS (
    SELECT *, row_number() OVER (PARTITION BY category, id ORDER BY {LATEST_FIRST_ORDER}) AS age
    FROM keyed WHERE processed_at <= TIMESTAMP '2025-02-24'
), known_then AS (
    SELECT DISTINCT ON (category, id) category, id, ProcessedTimestamp AS known_timestamp, price AS known_price
    FROM past WHERE arrived_at <= TIMESTAMP '2025-02-24' ORDER BY age
)
SELECT category, id, ProcessedTimestamp, title, price, inStock, known_timestamp, known_price
FROM past LEFT JOIN known_then USING (category, id)
WHERE age = 1
"""

STALE_CATEGORY_ROWS = f"""
WITH {RECORDS_CTE}
SELECT id, category, ProcessedTimestamp AS last_seen,
       first(category) OVER newest AS home_category, first(ProcessedTimestamp) OVER newest AS home_seen
FROM current_products
WINDOW newest AS (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER})
QUALIFY row_number() OVER newest > 1
"""

LISTING_CLUSTERS = f"""
WITH RECURSIVE {RECORDS_CTE}, nodes AS (
    SELECT DISTINCT id AS node FROM records WHERE id IS NOT NULL
), holdings AS (
    SELECT DISTINCT node, shared FROM (SELECT id AS node, unnest(imgs) AS shared FROM records)
    WHERE node IS NOT NULL AND shared <> ''
), {build_clusters_cte("nodes", "holdings")}
SELECT DISTINCT id, first(id) OVER (PARTITION BY least_node ORDER BY {LATEST_FIRST_ORDER}) AS surviving_id, cluster_size
FROM records JOIN clusters ON node = id
"""
