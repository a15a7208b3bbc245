"""Common table expressions that the `sql` modules share, in DuckDB's dialect over the landed tables.

They say what a result is in the plainest way, with no regard for scale, and use none of the jobs' code.
"""

ATTRIBUTE_NAMES = [
    "Brand",
    "DisplaySize",
    "For",
    "Genre",
    "HasSSD",
    "Language",
    "Processor",
    "RAM",
    "Type",
]
ATTRIBUTE_COLUMNS_SQL = ", ".join(f'"{name}"' for name in ATTRIBUTE_NAMES)
LISTING_COLUMNS_SQL = (
    "category, id, ProcessedTimestamp, title, specs, price, inStock, eta, rating"
)
FLAT_PRODUCT_COLUMNS_SQL = (
    f"{LISTING_COLUMNS_SQL}, popular, isCategoryValid, {ATTRIBUTE_COLUMNS_SQL}"
)

CUSTOMER_COLUMN_NAMES = [
    "customer_id",
    "customer_name",
    "mobile_number",
    "email",
    "address",
    "zip_code",
    "age",
]
CUSTOMER_COLUMNS_SQL = ", ".join(CUSTOMER_COLUMN_NAMES)

LATEST_FIRST_ORDER = "ProcessedTimestamp DESC NULLS LAST, batch_no DESC NULLS LAST, envelope_id DESC, pos DESC"


def parse_timestamp_sql(text: str) -> str:
    """SQL for `text` as a timestamp if it is written `yyyy-MM-dd HH:mm:ss`, else null."""
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0 THEN {parsed} END"


RECORDS_CTE = f"""
records AS (
    SELECT envelope_id, batch_no, arrived_at, pos::INT AS pos, product.*,
           {parse_timestamp_sql("product.ProcessedTimestamp")} AS processed_at
    FROM (SELECT *, unnest(products) AS product, generate_subscripts(products, 1) - 1 AS pos FROM product_feed)
), keyed AS (
    FROM records WHERE isCategoryValid AND category IS NOT NULL AND id IS NOT NULL
), current_products AS (
    FROM keyed QUALIFY row_number() OVER (PARTITION BY category, id ORDER BY {LATEST_FIRST_ORDER}) = 1
)"""


def explode_reviews_sql(records: str) -> str:
    """SQL for one row per review of `records`, or one of nulls for a record without any."""
    return f"""
    SELECT id, review.content, review.name, review.rating, review.title, batch_no, isCategoryValid
    FROM (SELECT *, unnest(CASE WHEN len(reviews) > 0 THEN reviews ELSE [NULL] END) AS review FROM {records})"""


REVIEWS_CTE = f"""
ratings AS ({explode_reviews_sql("records")}
), distinct_reviews AS (
    SELECT DISTINCT id, content, name, rating, title,
           CASE WHEN regexp_full_match(trim(rating, ' '), '[0-9]+(\\.[0-9]+)?')
                 AND try_cast(rating AS DOUBLE) BETWEEN 1 AND 5 THEN try_cast(rating AS DOUBLE) END AS stars
    FROM ratings
    WHERE id IS NOT NULL AND coalesce(content, name, rating, title) IS NOT NULL
)"""


def parse_strict_json_sql(text: str) -> str:
    """SQL for `text` as JSON, or null. DuckDB alone would let trailing commas and NaN pass."""
    outside_strings = rf"""regexp_replace({text}, '"([^"\\]|\\.)*"', '""', 'g')"""
    lenient = rf"regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf')"
    return f"CASE WHEN json_valid({text}) AND NOT {lenient} THEN {text} END::JSON"


METADATA_CTE = f"""
described AS (
    SELECT file_name, top.key AS category, top.value AS description
    FROM (SELECT file_name, {parse_strict_json_sql("body")} AS doc FROM category_metadata), json_each(doc) AS top
    WHERE json_type(doc) = 'OBJECT' AND top.type = 'OBJECT'
), declared AS (
    SELECT DISTINCT file_name, category, unnest(json_keys(member.value)) AS attribute
    FROM described, json_each(description) AS member
    WHERE member.type = 'OBJECT'
), known AS (
    SELECT DISTINCT category FROM described
)"""


def matches_type_sql(value: str, kind: str) -> str:
    """SQL that tells whether a JSON value, which may be absent or null, is of a `kind` of column."""
    json_types = {
        "bigint": "'BIGINT', 'UBIGINT'",
        "double": "'BIGINT', 'UBIGINT', 'DOUBLE'",
        "boolean": "'BOOLEAN'",
        "array": "'ARRAY'",
        "struct": "'OBJECT'",
    }
    in_range = (
        f" AND try_cast(({value})::VARCHAR AS BIGINT) IS NOT NULL"
        if kind == "bigint"
        else ""
    )
    return f"(coalesce(json_type({value}), 'NULL') = 'NULL' OR json_type({value}) IN ({json_types[kind]}){in_range})"


_TYPED_FIELDS = {
    "price": "bigint",
    "inStock": "bigint",
    "eta": "bigint",
    "rating": "double",
    "popular": "boolean",
    "isCategoryValid": "boolean",
}
_TEXT_FIELDS = [
    "category",
    "id",
    "ProcessedTimestamp",
    "title",
    "specs",
    *ATTRIBUTE_NAMES,
]
_FIELD_EXPRS = ", ".join(
    f"""try_cast(json_extract_string(p, '{name}') AS {_TYPED_FIELDS.get(name, "varchar")}) AS "{name}" """
    for name in [*_TEXT_FIELDS, *_TYPED_FIELDS]
)


def matches_product_schema_sql(product: str) -> str:
    """SQL that tells whether a JSON value fits the product schema at every depth."""
    kinds = {**_TYPED_FIELDS, "imgs": "array", "reviews": "array"}
    fields = [
        matches_type_sql(f"json_extract({product}, '{name}')", kind)
        for name, kind in kinds.items()
    ]
    reviews = f"json_extract(coalesce({product}, 'null'), '$.reviews[*]')"
    each_review = f"false NOT IN list_transform({reviews}, lambda r: {matches_type_sql('r', 'struct')})"
    return " AND ".join([matches_type_sql(product, "struct"), *fields, each_review])


LINES_CTE = f"""
parsed_lines AS (
    SELECT *, {parse_strict_json_sql("body")} AS doc, json_extract(doc, '$.products[*]') AS items FROM product_lines
), checked_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(body, '[ \\t\\r\\n]*') THEN 'blank'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                WHEN NOT {matches_type_sql("json_extract(doc, 'products')", "array")}
                     OR false IN list_transform(items, lambda p: {matches_product_schema_sql("p")}) THEN 'mistyped'
                WHEN len(items) = 0 THEN 'no_products'
                ELSE 'ok' END AS status
    FROM parsed_lines
), line_records AS (
    SELECT line_id, batch_no, pos::INT AS pos, p, {_FIELD_EXPRS},
           list_transform(json_extract(p, '$.reviews[*]'), lambda r: {{
               'content': json_extract_string(r, 'content'), 'name': json_extract_string(r, 'name'),
               'rating': json_extract_string(r, 'rating'), 'title': json_extract_string(r, 'title')
           }}) AS reviews
    FROM (SELECT *, unnest(items) AS p, generate_subscripts(items, 1) - 1 AS pos FROM checked_lines WHERE status = 'ok')
)"""


def build_csv_records_cte(files: str, names: list[str]) -> str:
    """The expression `csv_records`: the records of `files`, numbered from 1 in `line_no`, with their `fields`.

    Splitting at the quotes leaves the text outside them in the odd pieces. There, line ends and
    commas become the ASCII record and unit separators.
    """
    values = ", ".join(
        f"fields[{number}] AS {name}" for number, name in enumerate(names, 1)
    )
    return f"""
csv_lines AS (
    SELECT file_id, batch_no, list_filter(string_split(array_to_string(list_transform(
               string_split(regexp_replace(body, '^' || chr(65279), ''), '"'),
               lambda piece, n: IF(n % 2 = 0, piece,
                                   replace(regexp_replace(piece, '\\r?\\n', chr(30), 'g'), ',', chr(31)))
           ), '"'), chr(30)), lambda line: line <> '') AS lines
    FROM {files}
), csv_records AS (
    SELECT file_id, batch_no, line_no,
           list_transform(string_split(line, chr(31)),
                          lambda f: nullif(IF(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields,
           {values}
    FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM csv_lines)
)"""


CUSTOMER_RECORDS_CTE = f"""{build_csv_records_cte("customer_files", CUSTOMER_COLUMN_NAMES)}, customer_records AS (
    FROM csv_records WHERE line_no > 1
)"""


def build_clusters_cte(nodes: str, holdings: str) -> str:
    """The recursive expression `clusters`: each `node` with its `least_node` and `cluster_size`.

    Two nodes are linked if `holdings` gives them one `shared` value.
    """
    return f"""
reached(node, other) AS (
    SELECT node, node FROM {nodes}
    UNION
    SELECT far.node, reached.other
    FROM reached JOIN {holdings} near USING (node) JOIN {holdings} far USING (shared)
    WHERE far.node > reached.other
), clusters AS (
    SELECT node, min(other) AS least_node, count(*) OVER (PARTITION BY min(other)) AS cluster_size
    FROM reached GROUP BY node
)"""
