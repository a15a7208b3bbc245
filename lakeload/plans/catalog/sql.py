"""DuckDB reference SQL for the expected results of the catalog queries."""

from lakeload.plans.shared_sql import (
    ATTRIBUTE_NAMES,
    ATTRIBUTE_COLUMNS_SQL,
    FLAT_PRODUCT_COLUMNS_SQL,
    LINES_CTE,
    LISTING_COLUMNS_SQL,
    METADATA_CTE,
    LATEST_FIRST_ORDER,
    RECORDS_CTE,
    matches_type_sql,
    explode_reviews_sql,
)


def _category_projection_sql(
    source_table: str,
    popular_expr: str,
    files: str = "true",
    listing: str = LISTING_COLUMNS_SQL,
) -> str:
    attributes_sql = ", ".join(
        f"""IF('{name}' IN allowed, "{name}", NULL) AS "{name}" """
        for name in ATTRIBUTE_NAMES
    )
    return f"""
SELECT {listing}, {popular_expr} AS popular, {attributes_sql}
FROM {source_table}
LEFT JOIN (SELECT category, list(attribute) AS allowed FROM declared WHERE {files} GROUP BY ALL) USING (category)
WHERE isCategoryValid AND category IN (SELECT category FROM described WHERE {files})
"""


def _category_tables_sql(
    source_table: str, order_by: str, popular_expr: str, files: str = "true"
) -> str:
    dedup_clause = (
        f"QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {order_by}) = 1"
    )
    return _category_projection_sql(source_table, popular_expr, files) + dedup_clause


CLEANSED_CATALOG = f"WITH {RECORDS_CTE}, {METADATA_CTE}" + _category_tables_sql(
    "records", LATEST_FIRST_ORDER, "coalesce(popular, false)"
)

CATALOG_FROM_LINES = f"WITH {LINES_CTE}, {METADATA_CTE}" + _category_tables_sql(
    "line_records",
    "ProcessedTimestamp DESC NULLS LAST, line_id DESC, pos DESC",
    "coalesce(popular, false)",
)

CATALOG_BY_NEWEST_METADATA = (
    f"WITH {RECORDS_CTE}, {METADATA_CTE}"
    + _category_tables_sql(
        "records",
        LATEST_FIRST_ORDER,
        "popular",
        files="file_name = (SELECT max(file_name) FROM category_metadata)",
    )
)

COLUMN_MAP = f"""
WITH {METADATA_CTE}, fixed AS (
    SELECT unnest(['category', 'id', 'ProcessedTimestamp', 'title', 'specs', 'price', 'inStock', 'eta', 'rating',
                   'popular']) AS column_name
)
SELECT *, column_name IN (FROM fixed) AS is_fixed
FROM (SELECT category, column_name FROM known, fixed UNION SELECT category, attribute FROM declared)
"""

SPLIT_FOLDERS = f"WITH {RECORDS_CTE} SELECT {FLAT_PRODUCT_COLUMNS_SQL} FROM records WHERE category <> ''"

MERGED_FOLDERS = f"""
WITH {RECORDS_CTE}, delivered AS (SELECT {FLAT_PRODUCT_COLUMNS_SQL} FROM records WHERE category <> '')
SELECT {FLAT_PRODUCT_COLUMNS_SQL}
FROM (FROM delivered UNION ALL BY NAME FROM stored_products)
QUALIFY category NOT IN (SELECT category FROM delivered)
     OR ProcessedTimestamp = max(ProcessedTimestamp) OVER (PARTITION BY category, id)
"""

_CHANGE_SET_CTE = f"""{RECORDS_CTE}, change_set AS (
    SELECT {FLAT_PRODUCT_COLUMNS_SQL}, imgs FROM records WHERE id IS NOT NULL
    QUALIFY ProcessedTimestamp = max(ProcessedTimestamp) OVER (PARTITION BY id) AND category <> ''
)"""

REPLACED_PRODUCTS = f"""
WITH {_CHANGE_SET_CTE}
FROM change_set
UNION ALL BY NAME
SELECT * EXCLUDE (row_id) FROM stored_products ANTI JOIN change_set USING (category, id)
"""

NEW_PRODUCTS = f"WITH {_CHANGE_SET_CTE} FROM change_set ANTI JOIN stored_products USING (category, id)"

_LATEST_VALUES = ", ".join(
    f"first({name} ORDER BY age) FILTER ({name} IS NOT NULL) AS {name}"
    for name in [
        "ProcessedTimestamp",
        "title",
        "specs",
        "Brand",
        "price",
        "inStock",
        "eta",
        "rating",
        "popular",
    ]
)

PATCHED_PRODUCTS = f"""
WITH {RECORDS_CTE}, ranked AS (
    SELECT *, row_number() OVER (ORDER BY {LATEST_FIRST_ORDER}, row_id DESC) AS age
    FROM (FROM keyed UNION ALL BY NAME FROM stored_products WHERE iscategoryvalid AND id IS NOT NULL)
)
SELECT category, id, {_LATEST_VALUES} FROM ranked GROUP BY category, id
"""

COMMITTED_COUNTS = f"""
WITH {RECORDS_CTE}, valid AS (FROM records WHERE isCategoryValid)
SELECT batch_no,
       (SELECT coalesce(sum(greatest(len(reviews), 1)), 0)::BIGINT FROM valid
        WHERE valid.batch_no = loads.batch_no) AS rating_rows,
       (SELECT count(DISTINCT (category, id)) FROM valid
        WHERE category IS NOT NULL AND valid.batch_no <= loads.batch_no) AS table_rows
FROM (SELECT DISTINCT batch_no FROM product_feed) AS loads
"""

_EVOLVED_FIELD_TYPE_CHECKS = " AND ".join(
    matches_type_sql(f"json_extract(p, '$.{path}')", data_type)
    for path, data_type in {
        "WarrantyMonths": "bigint",
        "Pack": "struct",
        "Pack.kg": "double",
        "Pack.units": "bigint",
        "Returnable": "boolean",
    }.items()
)

SCHEMA_EVOLVED_PRODUCTS = f"""
WITH {LINES_CTE}
SELECT id, category, ProcessedTimestamp, title, price, Genre, p ->> 'Finish' AS Finish,
       try_cast(p ->> 'WarrantyMonths' AS BIGINT) AS WarrantyMonths,
       json_transform(p -> 'Pack', '{{"kg": "DOUBLE", "units": "BIGINT"}}') AS Pack,
       try_cast(p ->> 'Returnable' AS BOOLEAN) AS Returnable
FROM line_records
WHERE id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM line_records WHERE NOT ({_EVOLVED_FIELD_TYPE_CHECKS}))
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY ProcessedTimestamp DESC NULLS LAST, batch_no DESC, line_id DESC, pos DESC) = 1
"""

ALL_RECORDS = f"WITH {RECORDS_CTE} SELECT envelope_id, pos, {FLAT_PRODUCT_COLUMNS_SQL}, imgs, reviews FROM records"

_PRODUCT_COLUMNS_WITH_POSITION = (
    f"envelope_id, pos, {LISTING_COLUMNS_SQL}, popular, {ATTRIBUTE_COLUMNS_SQL}"
)

VALID_RECORDS = f"WITH {RECORDS_CTE} SELECT {_PRODUCT_COLUMNS_WITH_POSITION} FROM records WHERE isCategoryValid"

ALL_RATINGS = f"WITH {RECORDS_CTE} SELECT id, content, name, rating, title FROM ({explode_reviews_sql('records')})"

PHONE_RECORDS = f"WITH {RECORDS_CTE} SELECT {FLAT_PRODUCT_COLUMNS_SQL} FROM records WHERE category = 'Phones'"

CONFORMED_RECORDS = f"WITH {RECORDS_CTE}, {METADATA_CTE}" + _category_projection_sql(
    "records",
    "coalesce(popular, false)",
    listing=f"envelope_id, pos, {LISTING_COLUMNS_SQL}",
)

LATEST_RECORDS = (
    f"WITH {RECORDS_CTE} SELECT {_PRODUCT_COLUMNS_WITH_POSITION} FROM current_products"
)

CHANGE_SET = f"WITH {_CHANGE_SET_CTE} FROM change_set"

COMBINED_PRODUCTS = f"""
WITH {RECORDS_CTE} SELECT {FLAT_PRODUCT_COLUMNS_SQL} FROM (FROM records WHERE category <> '' UNION ALL BY NAME FROM stored_products)
"""

PUBLISHED_COUNTS = f"""
WITH {RECORDS_CTE}, runs AS (SELECT DISTINCT batch_no FROM product_feed), folders AS (
    SELECT batch_no AS written_by, category, count(*) AS rows_read, count(DISTINCT id) AS ids_read
    FROM records WHERE category <> '' GROUP BY ALL
)
SELECT runs.batch_no, 'ratings' AS kind, NULL AS category,
       count(ratings.batch_no) AS rows_read, count(DISTINCT id) AS ids_read
FROM runs LEFT JOIN ({explode_reviews_sql("records")}) AS ratings USING (batch_no) GROUP BY runs.batch_no
UNION ALL
SELECT batch_no, 'products', category, rows_read, ids_read FROM runs JOIN folders ON written_by <= batch_no
QUALIFY row_number() OVER (PARTITION BY batch_no, category ORDER BY written_by DESC) = 1
"""

_DECLARED_NAMES = [
    *FLAT_PRODUCT_COLUMNS_SQL.replace('"', "").split(", "),
    "imgs",
    "reviews",
]

# Assumes that every field added through schema evolution has its expected type.
FOLDERS_WITH_ALL_FIELDS = f"""
WITH product_lines AS (
    SELECT * REPLACE (regexp_replace(body, '(?i)"products"', '"products"') AS body) FROM main.product_lines
), {LINES_CTE}
SELECT {FLAT_PRODUCT_COLUMNS_SQL}, p ->> 'Finish' AS Finish, (p ->> 'WarrantyMonths')::BIGINT AS WarrantyMonths,
       json_transform(p -> 'Pack', '{{"kg": "DOUBLE", "units": "BIGINT"}}') AS Pack,
       (p ->> 'Returnable')::BOOLEAN AS Returnable,
       list_sort([entry.key FOR entry IN map_entries(p::MAP(VARCHAR, JSON))
                  IF entry.key NOT IN {_DECLARED_NAMES} AND json_type(entry.value) <> 'NULL']) AS further_fields
FROM line_records WHERE category <> ''
"""
