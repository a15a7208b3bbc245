"""Individual catalog load steps, run against a landing directory to inspect each transformation.

The steps are read-only and call the same functions as the full loads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.upsert import union_by_name
from lakeload.plans.catalog.changes import build_change_set
from lakeload.plans.catalog.cleanse import cleanse_records
from lakeload.plans.catalog.folders import extract_categorised_records
from lakeload.plans.metadata import CategoryLayout
from lakeload.plans.products import get_current_products, records, valid_records
from lakeload.plans.ratings.extract import ratings
from lakeload.schemas import CATALOG_COLUMNS, FLAT_PRODUCT_COLUMNS, PRODUCT_SCHEMA
from lakeload.sources.landing import read_landing_table


def explode_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the feed into one row per product record, with all fields, its envelope ID and its position."""
    return records(read_landing_table(spark, data_dir, "product_feed")).select(
        "envelope_id", "pos", *PRODUCT_SCHEMA.names
    )


def valid_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass the validity filter, without images and reviews."""
    valid_df = valid_records(
        read_landing_table(spark, data_dir, "product_feed"), CATALOG_COLUMNS
    )
    return valid_df.select("envelope_id", "pos", *CATALOG_COLUMNS)


def explode_outer_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratings of all records, valid or not, as written by the category split."""
    return ratings(read_landing_table(spark, data_dir, "product_feed"))


def filter_category(
    spark: SparkSession, data_dir: str, category: str = "Phones"
) -> DataFrame:
    """Return the records that the category split writes to the partition for `category`."""
    return extract_categorised_records(
        read_landing_table(spark, data_dir, "product_feed")
    ).filter(F.col("category") == category)


def category_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all versions passed to the upsert, conformed to their category metadata with null `popular` filled."""
    layout = CategoryLayout.from_files(
        read_landing_table(spark, data_dir, "category_metadata")
    )
    return cleanse_records(
        read_landing_table(spark, data_dir, "product_feed"), layout
    ).select("envelope_id", "pos", *CATALOG_COLUMNS)


def newest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each product, with its envelope ID and position."""
    current_df = get_current_products(
        read_landing_table(spark, data_dir, "product_feed"), CATALOG_COLUMNS
    )
    return current_df.select("envelope_id", "pos", *CATALOG_COLUMNS)


def feed_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's change set: the records with the latest timestamp per ID, including ties."""
    return build_change_set(read_landing_table(spark, data_dir, "product_feed"))


def union_evolved_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union incoming and stored rows for a merge, allowing for differences in column order, case and count."""
    incoming_df = extract_categorised_records(
        read_landing_table(spark, data_dir, "product_feed")
    )
    stored_df = read_landing_table(spark, data_dir, "stored_products")
    return union_by_name(incoming_df, stored_df).select(*FLAT_PRODUCT_COLUMNS)
