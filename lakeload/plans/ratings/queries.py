"""Ratings jobs that read from a landing directory. Jobs write to a new workspace if `output` is omitted."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans.ratings.extract import compact_ratings, ratings, get_ratings_table
from lakeload.plans.ratings.summary import get_best_reviewed_products, summarize_reviews
from lakeload.runtime import create_workspace
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.json_files import validate_lines, to_envelopes
from lakeload.sources.landing import iter_batches, read_landing_table


def ratings_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ratings of all valid records to CSV and read the result back."""
    table = get_ratings_table(spark, output or create_workspace(spark, "ratings"))
    table.overwrite(
        ratings(read_landing_table(spark, data_dir, "product_feed"), valid_only=True)
    )
    return table.read()


def ratings_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Idempotently append each raw batch's ratings to one CSV extract and return the full extract."""
    table = get_ratings_table(spark, output or create_workspace(spark, "ratings"))
    lines_df = read_landing_table(spark, data_dir, "product_lines")
    ratings_df = ratings(to_envelopes(validate_lines(lines_df)), "batch_no")
    for batch_no, batch_df in iter_batches(lines_df, ratings_df):
        table.append(batch_df.drop("batch_no"), LoadId.of_batch(batch_no))
    return table.read_or_empty(ratings_df.drop("batch_no").schema)


def ratings_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the ratings from all batches into a deduplicated table."""
    table = VersionedTable(
        spark, output or create_workspace(spark, "compacted-ratings")
    )
    compact_ratings(
        ratings(read_landing_table(spark, data_dir, "product_feed"), "batch_no"), table
    )
    return table.read()


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's distinct review count and mean rating, alongside the shop's listed rating."""
    return summarize_reviews(read_landing_table(spark, data_dir, "product_feed"))


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten current products per category by mean rating, among those with at least three ratings."""
    return get_best_reviewed_products(
        read_landing_table(spark, data_dir, "product_feed")
    )
