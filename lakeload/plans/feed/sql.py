"""DuckDB SQL equivalents of the product feed data quality checks."""

from lakeload.plans.shared_sql import (
    ATTRIBUTE_NAMES,
    LINES_CTE,
    METADATA_CTE,
    LATEST_FIRST_ORDER,
    RECORDS_CTE,
    matches_type_sql,
    matches_product_schema_sql,
    parse_strict_json_sql,
    parse_timestamp_sql,
)

_LISTING_FIELDS_SQL = "(title, price, inStock, eta, rating, popular, specs)"

_ATTRIBUTE_VALUES_CTE = """
attribute_values AS (
    SELECT product.category, product.id, field.key AS attribute
    FROM (SELECT unnest(products) AS product FROM product_feed), json_each(to_json(product)) AS field
    WHERE product.isCategoryValid AND field.type <> 'NULL'
)"""

LINE_STATUSES = f"""
WITH {LINES_CTE} SELECT line_id, batch_no, status, IF(status = 'ok', len(items), 0)::INT AS records FROM checked_lines
"""

_HEADER_TYPE_CHECKS = " AND ".join(
    matches_type_sql(f"json_extract(doc, '$.{path}')", kind)
    for path, kind in {
        "source": "struct",
        "source.contact": "struct",
        "export": "struct",
        "export.page": "struct",
        "export.page.number": "bigint",
        "export.page.total": "bigint",
        "products": "array",
    }.items()
)

DOCUMENT_STATUSES = f"""
SELECT doc_id, file_path,
       CASE WHEN regexp_full_match(body, '[ \\t\\r\\n]*') THEN 'blank'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN NOT ({_HEADER_TYPE_CHECKS}) OR false IN list_transform(items, lambda p: {matches_product_schema_sql("p")}) THEN 'mistyped'
            ELSE 'ok' END AS status,
       IF(status = 'ok', len(items), 0)::INT AS records
FROM (SELECT *, {parse_strict_json_sql("body")} AS doc, json_extract(doc, '$.products[*]') AS items FROM product_docs)
"""

INFERRED_FIELDS = f"""
WITH {LINES_CTE}
SELECT batch_no, member.key AS field,
       CASE WHEN bool_and({matches_type_sql("member.value", "bigint")}) THEN 'bigint'
            WHEN bool_and({matches_type_sql("member.value", "double")}) THEN 'double'
            WHEN bool_and(member.type = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(member.type = 'ARRAY') THEN 'array'
            WHEN bool_and(member.type = 'OBJECT') THEN 'struct'
            ELSE 'string' END AS inferred_type,
       count(*) AS records,
       batch_no = min(batch_no) OVER (PARTITION BY member.key) AS is_new
FROM (SELECT batch_no, unnest(items) AS p FROM parsed_lines), json_each(p) AS member
WHERE json_type(p) = 'OBJECT' AND member.type <> 'NULL'
GROUP BY batch_no, member.key
"""

INVALID_RECORDS = f"""
WITH {RECORDS_CTE}, {METADATA_CTE}
SELECT envelope_id, pos, batch_no, id, category,
       concat_ws(',',
           IF(isCategoryValid, NULL, 'not_valid'),
           IF(category IN (FROM known), NULL, 'unknown_category'),
           IF(id <> '', NULL, 'no_id'),
           IF(processed_at IS NULL, 'bad_timestamp', NULL)) AS reasons
FROM records
WHERE reasons <> ''
"""

RECONCILIATION = f"""
WITH {RECORDS_CTE}, {METADATA_CTE}, fates AS (
    SELECT batch_no, category, id,
           CASE WHEN isCategoryValid IS NOT TRUE THEN 'invalid'
                WHEN category IN (FROM known) THEN 'kept' ELSE 'unknown' END AS fate
    FROM records
), batches AS (
    SELECT batch_no, count(*) AS envelopes, count(*) FILTER (coalesce(len(products), 0) = 0) AS empty_envelopes
    FROM product_feed GROUP BY batch_no
)
SELECT batch_no, envelopes, empty_envelopes, count(fate) AS records,
       count(*) FILTER (fate = 'invalid') AS invalid,
       count(*) FILTER (fate = 'unknown') AS unknown_category,
       count(*) FILTER (fate = 'kept') - count(DISTINCT (category, id)) FILTER (fate = 'kept') AS superseded,
       count(DISTINCT (category, id)) FILTER (fate = 'kept') AS passed
FROM batches LEFT JOIN fates USING (batch_no)
GROUP BY ALL
"""

CATEGORY_SIZES = f"""
WITH {RECORDS_CTE}, {METADATA_CTE}
SELECT category, bool_or(pos IS NULL) AS is_known, count(pos) AS records,
       count(*) FILTER (isCategoryValid) AS valid_records, count(DISTINCT id) AS products
FROM (FROM records UNION ALL BY NAME FROM known)
GROUP BY category
"""

ATTRIBUTE_FILL_RATES = f"""
WITH {RECORDS_CTE}, {METADATA_CTE}, {_ATTRIBUTE_VALUES_CTE}
SELECT *, filled / nullif(records, 0) AS fill_rate
FROM (
    SELECT category, attribute,
           EXISTS (FROM declared d WHERE d.category = k.category AND d.attribute = k.attribute) AS is_allowed,
           (SELECT count(*) FROM records r WHERE r.isCategoryValid AND r.category = k.category) AS records,
           (SELECT count(*) FROM attribute_values v
            WHERE v.category = k.category AND v.attribute = k.attribute) AS filled
    FROM (SELECT category, unnest({ATTRIBUTE_NAMES}) AS attribute FROM known) AS k
)
"""

METADATA_CHANGES = f"""
WITH {RECORDS_CTE}, {METADATA_CTE}, {_ATTRIBUTE_VALUES_CTE}, steps AS (
    SELECT file_name, lag(file_name) OVER (ORDER BY file_name) AS older FROM category_metadata QUALIFY older IS NOT NULL
), now AS (
    SELECT file_name, category, attribute FROM steps JOIN declared USING (file_name)
), earlier AS (
    SELECT steps.file_name, category, attribute FROM steps JOIN declared ON declared.file_name = older
)
SELECT *, (SELECT count(DISTINCT id) FROM attribute_values v
           WHERE v.category = c.category AND v.attribute = c.attribute) AS products
FROM (SELECT *, 'added' AS change FROM (FROM now EXCEPT FROM earlier)
      UNION ALL
      SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM now)) AS c
"""

FRESHNESS = f"""
WITH {RECORDS_CTE}, identified AS (
    SELECT *, max(ProcessedTimestamp) OVER (PARTITION BY id) AS latest_timestamp, max(processed_at) OVER () AS feed_time
    FROM records WHERE id IS NOT NULL
)
SELECT id, latest_timestamp, count(*) AS records,
       count(*) FILTER (ProcessedTimestamp = latest_timestamp) AS records_at_latest,
       (feed_time::DATE - ({parse_timestamp_sql("latest_timestamp")})::DATE)::INT AS days_behind
FROM identified
GROUP BY id, latest_timestamp, feed_time
"""

LATE_RECORDS = f"""
WITH {RECORDS_CTE}
SELECT envelope_id, pos, batch_no, category, id, ProcessedTimestamp,
       max(ProcessedTimestamp) OVER lower_batches AS loaded_timestamp,
       date_diff('second', processed_at, max(processed_at) OVER lower_batches) AS seconds_behind
FROM keyed
WHERE processed_at IS NOT NULL
WINDOW lower_batches AS (PARTITION BY category, id ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY ProcessedTimestamp < loaded_timestamp
"""

TIE_CONFLICTS = f"""
WITH {RECORDS_CTE}
SELECT category, id, ProcessedTimestamp, count(*) AS records, count(DISTINCT {_LISTING_FIELDS_SQL}) AS variants,
       rank() OVER (PARTITION BY category, id ORDER BY ProcessedTimestamp DESC NULLS LAST) = 1 AS is_latest
FROM keyed
GROUP BY category, id, ProcessedTimestamp
QUALIFY variants > 1
"""

MERGE_METRICS = f"""
WITH {RECORDS_CTE}, offers AS (
    SELECT batch_no, category, id, max(ProcessedTimestamp) AS offered FROM keyed GROUP BY ALL
), outcomes AS (
    SELECT this.batch_no, this.category,
           CASE WHEN count(lower.id) = 0 THEN 'inserted'
                WHEN max(lower.offered) IS NULL OR this.offered >= max(lower.offered) THEN 'updated'
                ELSE 'ignored' END AS outcome
    FROM offers this
    LEFT JOIN offers lower ON lower.category = this.category AND lower.id = this.id AND lower.batch_no < this.batch_no
    GROUP BY this.batch_no, this.category, this.id, this.offered
)
SELECT batch_no, category,
       count(*) FILTER (outcome = 'inserted') AS inserted,
       count(*) FILTER (outcome = 'updated') AS updated,
       count(*) FILTER (outcome = 'ignored') AS ignored,
       (SELECT count(DISTINCT id) FROM offers
        WHERE offers.category = o.category AND offers.batch_no <= o.batch_no) AS table_rows
FROM outcomes o
GROUP BY batch_no, category
"""

CATALOG_DIFF = f"""
WITH {RECORDS_CTE}, delivered AS (
    SELECT category, id, ProcessedTimestamp AS time, price, {_LISTING_FIELDS_SQL} AS listed
    FROM records WHERE category IS NOT NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {LATEST_FIRST_ORDER}) = 1
), kept AS (
    SELECT category, id, processedtimestamp AS time, price, {_LISTING_FIELDS_SQL} AS listed
    FROM stored_products WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY processedtimestamp DESC NULLS LAST, row_id DESC) = 1
)
SELECT category, id,
       CASE WHEN kept.id IS NULL THEN 'new'
            WHEN delivered.id IS NULL THEN 'absent'
            WHEN delivered.time < kept.time OR (delivered.time IS NULL AND kept.time IS NOT NULL) THEN 'stale'
            WHEN delivered.listed IS DISTINCT FROM kept.listed THEN 'changed'
            ELSE 'unchanged' END AS status,
       kept.time AS old_timestamp, delivered.time AS new_timestamp,
       kept.price AS old_price, delivered.price AS new_price
FROM delivered FULL JOIN kept USING (category, id)
"""
