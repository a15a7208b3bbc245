"""Record extraction, filtering and deduplication shared by all product jobs.

An envelope has `batch_no`, `envelope_id` and an array of `products`. A record is one element of that
array and represents one version of a product.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.text import parse_timestamp, quoted
from lakeload.operators.latest import latest_per_key
from lakeload.operators.shape import column_names, conform_to_schema, unnest
from lakeload.schemas import CATALOG_COLUMNS, LONG, PRODUCT_SCHEMA

PRODUCT_KEY = ("category", "id")

# Fields compared to detect changes between two versions of a product.
LISTING_FIELDS = ("title", "price", "inStock", "eta", "rating", "popular", "specs")

# Timestamps are compared as strings; ties go to the record that arrived last. Only envelopes read from
# files have a `file_split`. Rows that predate the feed have only `row_id` as a tie-breaker, so they lose ties.
VERSION_ORDER = (
    "ProcessedTimestamp",
    "batch_no",
    "file_split",
    "envelope_id",
    "pos",
    "row_id",
)


def get_version_order(*dfs: DataFrame) -> list[str]:
    """Return the version ordering columns present in any of the DataFrames, in order of precedence."""
    return [name for name in VERSION_ORDER if any(name in df.columns for df in dfs)]


def map_extra_columns(
    fields: Iterable[str], existing_columns: Iterable[str] = ()
) -> dict[str, str]:
    """Map each field outside the product schema to its column name in a table with `existing_columns`."""
    lineage_columns = [
        name for name in VERSION_ORDER if name not in PRODUCT_SCHEMA.names
    ]
    return column_names(
        fields, [*PRODUCT_SCHEMA.names, *existing_columns], reserved=lineage_columns
    )


def further_fields(envelopes: DataFrame) -> list[str]:
    """Return the product fields in the envelopes' schema that are not in the standard product schema."""
    return [
        name
        for name in envelopes.schema["products"].dataType.elementType.names
        if name not in PRODUCT_SCHEMA.names
    ]


def records(
    envelopes: DataFrame,
    fields: Iterable[str] = PRODUCT_SCHEMA.names,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode envelopes into one row per record, with the envelope columns, array index `pos` and given `fields`.

    Only the requested fields are read, so pass just the ones you need.
    """
    return unnest(
        envelopes, "products", list(dict.fromkeys(fields)), keep_empty=keep_empty
    )


def valid_records(envelopes: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Return the records that the source flagged as valid; a null flag counts as invalid."""
    return records(envelopes, ["isCategoryValid", *fields]).filter("isCategoryValid")


def get_keyed_records(envelopes: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return the valid records with a non-null category and id, including their timestamp and `fields`."""
    return valid_records(
        envelopes, [*PRODUCT_KEY, "ProcessedTimestamp", *fields]
    ).dropna(subset=PRODUCT_KEY)


def get_timestamped_records(
    envelopes: DataFrame, fields: Iterable[str] = ()
) -> DataFrame:
    """Return the keyed records with a well-formed timestamp, parsed into `processed_at`."""
    return (
        get_keyed_records(envelopes, fields)
        .withColumn("processed_at", parse_processed_timestamp())
        .dropna(subset="processed_at")
    )


def parse_processed_timestamp() -> Column:
    return parse_timestamp(F.col("ProcessedTimestamp"))


def get_latest_versions(
    versions_df: DataFrame, keys: Iterable[str] = PRODUCT_KEY
) -> DataFrame:
    """Deduplicate by `keys`, keeping the latest version."""
    return latest_per_key(versions_df, list(keys), get_version_order(versions_df))


def get_current_products(envelopes: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Return the current catalog: the latest keyed record per category and id."""
    return get_latest_versions(get_keyed_records(envelopes, fields))


def select_catalog_columns(
    products_df: DataFrame, extra_columns: Iterable[str] = ()
) -> DataFrame:
    """Select the catalog columns, any `extra_columns`, and the tie-breaker columns needed by later upserts."""
    return products_df.select(
        *map(
            quoted,
            dict.fromkeys(
                [*CATALOG_COLUMNS, *extra_columns, *get_version_order(products_df)]
            ),
        )
    )


def build_product_schema(fields: Iterable[str]) -> StructType:
    return StructType([PRODUCT_SCHEMA[name] for name in fields])


def normalize_stored_records(stored_df: DataFrame, fields: Iterable[str]) -> DataFrame:
    """Conform previously loaded rows to the product schema, keeping `fields` and `row_id`."""
    return conform_to_schema(
        stored_df, build_product_schema(fields).add("row_id", LONG)
    )
