"""DuckDB SQL reference implementations of the customer queries."""

from lakeload.plans.shared_sql import (
    CUSTOMER_COLUMNS_SQL,
    CUSTOMER_COLUMN_NAMES,
    CUSTOMER_RECORDS_CTE,
    build_clusters_cte,
)

_DETAIL_COLUMNS = CUSTOMER_COLUMN_NAMES[1:]
_DETAIL_COLUMNS_SQL = ", ".join(_DETAIL_COLUMNS)


def _parse_integer_sql(expr: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def _effective_dated_rows_sql(batch_filter: str = "true") -> str:
    """Build a CTE of stored and incoming rows, dating the nth load n days after the latest stored date."""
    return f"""
dated AS (
    SELECT *, 0 AS load_no FROM stored_customers
    UNION ALL BY NAME
    SELECT *, ((SELECT max(effective_date)::DATE FROM stored_customers) + load_no)::TIMESTAMP AS effective_date
    FROM (SELECT *, dense_rank() OVER (ORDER BY batch_no)::INT AS load_no FROM customer_drops WHERE {batch_filter})
)"""


_FINAL_STATE_SELECT = f"""
SELECT {CUSTOMER_COLUMNS_SQL}, effective_date FROM dated
QUALIFY max(load_no) OVER () = 0
     OR row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, row_id DESC) = 1
"""

FIRST_LOAD = f"""
WITH {CUSTOMER_RECORDS_CTE} SELECT {CUSTOMER_COLUMNS_SQL}, TIMESTAMP '2025-02-03 12:30:00' AS effective_date FROM customer_records
"""

UPSERTED_CUSTOMERS = f"WITH {_effective_dated_rows_sql()} {_FINAL_STATE_SELECT}"

CUSTOMERS_WITHOUT_THIRD_BATCH = (
    f"WITH {_effective_dated_rows_sql('batch_no <> 3')} {_FINAL_STATE_SELECT}"
)

CUSTOMERS_FROM_FILES = f"""
WITH {CUSTOMER_RECORDS_CTE}
SELECT {CUSTOMER_COLUMNS_SQL},
       IF(load_no = 0, TIMESTAMP '2025-02-03 12:30:00', (DATE '2025-02-03' + load_no)::TIMESTAMP) AS effective_date
FROM (SELECT *, dense_rank() OVER (ORDER BY batch_no)::INT - 1 AS load_no FROM customer_records)
QUALIFY max(load_no) OVER () = 0
     OR row_number() OVER (PARTITION BY customer_id ORDER BY load_no DESC, file_id DESC, line_no DESC) = 1
"""

TABLE_VERSIONS = f"""
WITH {_effective_dated_rows_sql()}, versions AS (
    SELECT load_no AS version_no, batch_no FROM dated UNION SELECT 0, NULL
), contents AS (
    SELECT version_no, versions.batch_no, effective_date
    FROM versions JOIN dated ON load_no <= version_no
    QUALIFY version_no = 0 OR row_number() OVER (PARTITION BY version_no, customer_id ORDER BY effective_date DESC) = 1
)
SELECT version_no, versions.batch_no, count(effective_date) AS table_rows, max(effective_date) AS max_effective_date,
       count(*) FILTER (effective_date = greatest_date) AS rows_at_max,
       version_no > max(version_no) OVER () - 3 AS retained
FROM versions
LEFT JOIN (SELECT *, max(effective_date) OVER (PARTITION BY version_no) AS greatest_date FROM contents)
USING (version_no)
GROUP BY version_no, versions.batch_no
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"IF({name} IS DISTINCT FROM lag({name}) OVER loads, '{name}', NULL)"
    for name in _DETAIL_COLUMNS
)

_STATES_CTE = f"""
states AS (
    SELECT *, row_number() OVER loads = 1 AS is_first, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed
    FROM ((SELECT DISTINCT ON (customer_id) * FROM stored_customers ORDER BY effective_date DESC, row_id DESC)
          UNION ALL BY NAME
          (SELECT DISTINCT ON (customer_id, batch_no) * FROM customer_drops ORDER BY row_id DESC))
    WHERE customer_id IS NOT NULL
    WINDOW loads AS (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
)"""

CUSTOMER_VERSIONS = f"""
WITH {_STATES_CTE}
SELECT customer_id, (row_number() OVER runs)::INT AS version_no, {_DETAIL_COLUMNS_SQL},
       batch_no AS from_batch, lead(batch_no) OVER runs AS to_batch, lead(customer_id) OVER runs IS NULL AS is_current
FROM states
WHERE is_first OR changed <> ''
WINDOW runs AS (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
"""

CUSTOMER_CHANGES = f"""
WITH {_STATES_CTE}
SELECT batch_no, customer_id, IF(is_first, 'insert', 'update') AS change,
       IF(is_first, NULL, changed) AS changed_columns,
       {_DETAIL_COLUMNS_SQL}
FROM states
WHERE batch_no IS NOT NULL AND (is_first OR changed <> '')
"""

KEY_FLAGS = f"""
WITH {CUSTOMER_RECORDS_CTE}
SELECT {CUSTOMER_COLUMNS_SQL}, customer_id IS NOT NULL AND customer_name IS NOT NULL AS isPkeyDataExist FROM customer_records
"""

_CONFLICTING_COLUMN_EXPRS = ", ".join(
    f"IF(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _DETAIL_COLUMNS
)

DUPLICATE_KEYS = f"""
SELECT batch_no, customer_id, count(*) AS copies, count(DISTINCT ({_DETAIL_COLUMNS_SQL})) AS variants,
       nullif(concat_ws(',', {_CONFLICTING_COLUMN_EXPRS}), '') AS differing_columns, max(row_id) AS kept_row_id
FROM customer_drops
GROUP BY batch_no, customer_id
HAVING copies > 1
"""

DELIVERY_OVERLAP = """
SELECT batch_no, count(*) AS delivered_rows, count(*) FILTER (customer_id IS NULL) AS null_id_rows,
       count(DISTINCT customer_id) FILTER (is_stored) AS stored_ids,
       count(DISTINCT customer_id) FILTER (NOT is_stored AND batch_no > first_batch) AS redelivered_ids,
       count(DISTINCT customer_id) FILTER (NOT is_stored AND batch_no = first_batch) AS new_ids
FROM (SELECT *, min(batch_no) OVER (PARTITION BY customer_id) AS first_batch,
             EXISTS (FROM stored_customers s WHERE s.customer_id = d.customer_id) AS is_stored
      FROM customer_drops d)
GROUP BY batch_no
"""

TYPED_CUSTOMERS = f"""
SELECT row_id, id_number AS customer_id, customer_name, mobile_number, email, address, zip_code, age_number AS age,
       CASE WHEN d.customer_id IS NULL OR customer_name IS NULL THEN 'missing_key'
            WHEN id_number IS NULL THEN 'bad_id'
            WHEN d.age IS NOT NULL AND age_number IS NULL THEN 'bad_age' END AS reject_reason
FROM (SELECT *, {_parse_integer_sql("trim(customer_id, ' ')", "BIGINT")} AS id_number,
             {_parse_integer_sql("trim(age, ' ')", "INT")} AS age_number
      FROM customer_drops) AS d
"""

COLUMN_TYPES = f"""
WITH {CUSTOMER_RECORDS_CTE}
SELECT file_id, column_name,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN count(value) = count({_parse_integer_sql("value", "INT")}) THEN 'int'
            WHEN count(value) = count({_parse_integer_sql("value", "BIGINT")}) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?[0-9]+(\\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(value) AS filled
FROM (SELECT file_id, unnest({CUSTOMER_COLUMN_NAMES}) AS column_name, unnest([{CUSTOMER_COLUMNS_SQL}]) AS value FROM customer_records)
GROUP BY file_id, column_name
"""

FILE_AUDIT = f"""
WITH {CUSTOMER_RECORDS_CTE}, files AS (
    SELECT file_id, nullif(first(file_id) OVER (PARTITION BY body ORDER BY batch_no, file_id), file_id) AS copy_of
    FROM customer_files
)
SELECT file_id, count(*) FILTER (line_no = 1 AND fields = {CUSTOMER_COLUMN_NAMES}) = 1 AS header_ok,
       count(*) FILTER (line_no > 1) AS records,
       count(*) FILTER (line_no > 1 AND len(fields) < 7) AS short_records,
       count(*) FILTER (line_no > 1 AND len(fields) > 7) AS long_records,
       copy_of
FROM files LEFT JOIN csv_records USING (file_id)
GROUP BY file_id, copy_of
"""

# DuckDB computes edit distance in bytes, so first map the characters of each pair to single-byte characters.
SIMILAR_NAMES = """
WITH latest AS (
    SELECT DISTINCT ON (customer_id) customer_id, zip_code, lower(trim(customer_name, ' ')) AS name
    FROM customer_drops ORDER BY batch_no DESC, row_id DESC
), pairs AS (
    SELECT a.customer_id AS id_a, b.customer_id AS id_b, zip_code, a.name AS name_a, b.name AS name_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
           array_to_string(list_transform(range(1, 128), lambda code: chr(code::INT)), '') AS bytes
    FROM latest a JOIN latest b USING (zip_code)
    WHERE a.customer_id < b.customer_id AND zip_code <> '' AND a.name <> '' AND b.name <> ''
)
SELECT id_a, id_b, zip_code,
       levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes))::INT AS edits
FROM pairs
WHERE edits <= 2
"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE everyone AS (
    SELECT customer_id AS node, lower(trim(email, ' ')) AS email,
           regexp_replace(mobile_number, '[^0-9]', '', 'g') AS phone
    FROM (FROM customer_drops UNION ALL BY NAME FROM stored_customers)
    WHERE customer_id IS NOT NULL
), contacts AS (
    SELECT node, email AS shared FROM everyone WHERE contains(email, '@')
    UNION
    SELECT node, phone FROM everyone WHERE length(phone) >= 7
), {build_clusters_cte("everyone", "contacts")}
SELECT node AS customer_id, least_node AS cluster_id, cluster_size FROM clusters
"""
