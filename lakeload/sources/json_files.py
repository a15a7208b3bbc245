"""JSON sources: line-delimited product envelopes and whole-file documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeload.functions.json_spelling import quote_raw_values
from lakeload.functions.json_text import (
    is_blank,
    is_object,
    parse_object_verbatim,
    parse_object,
)
from lakeload.functions.text import BYTE_ORDER_MARK
from lakeload.operators.shape import with_column_once
from lakeload.schemas import PRODUCT_SCHEMA, STRING, struct
from lakeload.sources.json_inference import infer_type

# Statuses of non-blank lines that cannot be parsed as an envelope.
UNREADABLE_STATUSES = ("malformed", "mistyped")


def read_lines(
    spark: SparkSession, location: str, batch_no: int | None = None
) -> DataFrame:
    """Read a file, directory or glob as one batch, with each line in the `body` column.

    Sorting by `file_split`, then `line_id`, orders the lines by file path and position in the file. The
    `line_id` values depend on how Spark packs splits into tasks, but this ordering does not.
    """
    return spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
        F.lit(batch_no).cast("int").alias("batch_no"),
        F.format_string(
            "%s %019d", "_metadata.file_path", "_metadata.file_block_start"
        ).alias("file_split"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("body"),
    )


def read_objects(spark: SparkSession, location: str) -> DataFrame:
    """Read small JSON files into `file_name` and `body` columns. A file holds one object, or one per line."""
    files_df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    text = F.ltrim("value", F.lit(BYTE_ORDER_MARK))
    objects = F.when(is_object(text), F.array(text)).otherwise(
        F.split(text, r"\n(?=\{)")
    )
    return files_df.select("_metadata.file_name", F.explode(objects).alias("body"))


def read_documents(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read a directory recursively and return one row per JSON object.

    A file holds one object, an array of objects, or several objects that each start on a new line; an object
    may span multiple lines. If `schema` is omitted it is inferred, which costs extra scans. Files in any other
    format and objects that do not match the schema are retained as raw text in the `unreadable` column.
    """
    files_df = spark.read.text(location, wholetext=True, recursiveFileLookup=True)
    texts_df = files_df.select(
        F.ltrim("value", F.lit(BYTE_ORDER_MARK)).alias("text")
    ).filter(~is_blank(F.col("text")))
    bodies_df = texts_df.select(
        F.explode(_split_json_objects(F.col("text"))).alias("body")
    )
    body = F.col("body")
    infer_schema = schema is None
    if infer_schema:
        schema = infer_type(bodies_df, F.when(is_object(body), F.try_parse_json(body)))
        schema = schema if isinstance(schema, StructType) else StructType()
    parsed_df = with_column_once(
        bodies_df, "document", parse_object_verbatim(body, schema)
    )
    is_unreadable = F.col("document").isNull()
    if infer_schema and parsed_df.filter(is_unreadable).isEmpty():
        return parsed_df.select("document.*")
    return parsed_df.select(
        "document.*", F.when(is_unreadable, body).alias("unreadable")
    )


def validate_documents(
    df: DataFrame, schema: StructType, ignore_case: bool = False
) -> DataFrame:
    """Parse each `body` into the fields of `schema` (all null on a mismatch) and add a `status` column.

    The status is `blank`, `malformed` (not exactly one JSON object), `mistyped` (a declared field would
    need type coercion) or `ok`. A valid document is parsed once and its `body` is set to null, so
    the result can be cached without storing the data twice.
    """
    body, document = F.col("body"), F.col("_document")
    status = (
        F.when(document.isNotNull(), "ok")
        .when(is_blank(body), "blank")
        .when(is_object(body), "mistyped")
        .otherwise("malformed")
    )
    return (
        with_column_once(
            df, "_document", parse_object_verbatim(body, schema, ignore_case)
        )
        .select("*", "_document.*", status.alias("status"))
        .withColumn("body", F.when(document.isNull(), body))
        .drop("_document")
    )


def validate_lines(
    lines_df: DataFrame,
    product_schema: StructType = PRODUCT_SCHEMA,
    ignore_case: bool = False,
) -> DataFrame:
    """Apply `validate_documents` to `products` envelopes. With `ignore_case`, the key may also be `Products`.

    A valid envelope with no products gets the status `no_products`.
    """
    status = F.col("status")
    is_empty = (status == "ok") & (F.coalesce(F.array_size("products"), F.lit(0)) == 0)
    validated_df = validate_documents(
        lines_df, struct(products=ArrayType(product_schema)), ignore_case
    )
    return validated_df.withColumn(
        "status", F.when(is_empty, "no_products").otherwise(status)
    )


def infer_undeclared_fields(lines_df: DataFrame) -> StructType:
    """Infer the schema of product fields not in `PRODUCT_SCHEMA`, using every value in the valid envelopes."""
    envelope_schema = struct(products=ArrayType(PRODUCT_SCHEMA))
    bodies_df = with_column_once(
        lines_df.select("body"),
        "spelled",
        quote_raw_values(F.col("body"), envelope_schema, any_case=True),
    )
    valid_df = bodies_df.filter(
        parse_object(F.col("spelled"), envelope_schema).isNotNull()
    )
    products = F.try_variant_get(
        F.try_parse_json("spelled"), "$.products", "array<variant>"
    )
    product_type = infer_type(
        valid_df.select(F.explode(products).alias("product")), F.col("product")
    )
    fields = product_type if isinstance(product_type, StructType) else []
    return StructType(
        [field for field in fields if field.name not in PRODUCT_SCHEMA.names]
    )


def to_envelopes(validated_df: DataFrame) -> DataFrame:
    """Convert validated lines to the parsed envelope schema. Unreadable lines have null `products`."""
    return validated_df.drop("body", "status").withColumnRenamed(
        "line_id", "envelope_id"
    )


def get_unreadable_records(validated_df: DataFrame) -> DataFrame:
    """Return the malformed and mistyped records to quarantine, with their raw text unchanged."""
    return validated_df.filter(F.col("status").isin(*UNREADABLE_STATUSES)).drop(
        "products"
    )


def _split_json_objects(text: Column) -> Column:
    """Split file contents into JSON object strings, or keep them as one element if not a list of objects."""
    wrapped_array = F.when(
        text.rlike(r"\A\s*+\["), F.concat(F.lit('{"objects":'), text, F.lit("}"))
    )
    elements = parse_object_verbatim(wrapped_array, struct(objects=ArrayType(STRING)))[
        "objects"
    ]
    valid_elements = F.when(F.size(F.json_object_keys(wrapped_array)) == 1, elements)
    parts = F.coalesce(valid_elements, F.split(text, r"(?<=\})[ \t\r]*+\n\s*+(?=\{)"))

    def select_objects_or_raw_text(candidates: Column) -> Column:
        return F.when(
            (candidates != F.array(text)) & F.forall(candidates, is_object), candidates
        ).otherwise(F.array(text))

    return F.transform(F.array(parts), select_objects_or_raw_text)[0]
