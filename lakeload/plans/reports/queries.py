"""Catalog report jobs that read from a landing directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans.reports import current, details, history
from lakeload.plans.reports.relistings import build_listing_clusters
from lakeload.runtime import create_workspace
from lakeload.sinks.formats import JSON
from lakeload.sinks.table import VersionedTable
from lakeload.sources.landing import read_landing_table


def _read_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "product_feed")


def catalog_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return a deterministic preview of the first products in each category, ordered by id."""
    return current.preview_catalog(_read_product_feed(spark, data_dir), rows)


def catalog_nested_export(
    spark: SparkSession, data_dir: str, page_size: int = 100, output: str | None = None
) -> DataFrame:
    """Export the current catalog as paginated JSON envelopes, for consumers that expect the source format."""
    table = VersionedTable(
        spark, output or create_workspace(spark, "catalog-pages"), JSON
    )
    table.overwrite(
        current.paginate_catalog(_read_product_feed(spark, data_dir), page_size)
    )
    return table.read()


def category_stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock quantity and value by brand, by category and in total."""
    return current.build_stock_rollup(_read_product_feed(spark, data_dir))


def catalog_facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shop's search facets: product count and price range per category and attribute value."""
    return current.compute_facet_counts(
        _read_product_feed(spark, data_dir),
        read_landing_table(spark, data_dir, "category_metadata"),
    )


def price_outliers(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Flag prices that are non-positive or far from the category median, for review before they go live."""
    return current.find_price_outliers(_read_product_feed(spark, data_dir), factor)


def product_specs_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current product specs as name/value rows for filtering and joining."""
    return details.build_specs_table(_read_product_feed(spark, data_dir))


def product_images_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the image URLs of current products, which the category tables omit."""
    return details.build_images_table(_read_product_feed(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price validity intervals, which upserts do not retain."""
    return history.build_price_history(_read_product_feed(spark, data_dir))


def catalog_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 2, 24)
) -> DataFrame:
    """Return the catalog as of `moment` alongside the values known at that time, to show late-arriving corrections."""
    return history.get_catalog_as_of(_read_product_feed(spark, data_dir), moment)


def recategorised_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale rows of products that changed category. Upserts do not delete these rows."""
    return history.find_stale_category_rows(_read_product_feed(spark, data_dir))


def product_listing_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster relisted products transitively linked by shared images, mapping each id to its surviving listing."""
    return build_listing_clusters(_read_product_feed(spark, data_dir))
