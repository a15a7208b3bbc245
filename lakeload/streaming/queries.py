"""Entry points that run the streaming jobs until all data in a landing directory is processed.

Given the `output` of an earlier run, a job resumes from its checkpoint and processes only new files.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.runtime import create_workspace
from lakeload.schemas import CATALOG_COLUMNS, CUSTOMER_COLUMNS
from lakeload.sources.inbox import deliver, with_numbered_paths
from lakeload.sources.landing import read_landing_table, read_landing_stream
from lakeload.streaming import catalog, monitors
from lakeload.streaming.customers import ingest_customer_files


def stream_catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored catalog, keeping the latest version regardless of arrival order."""
    envelopes_df = read_landing_stream(spark, data_dir, "product_feed")
    stored_df = read_landing_table(spark, data_dir, "stored_products")
    table = catalog.upsert_catalog(
        envelopes_df, output or create_workspace(spark, "streamed-catalog"), stored_df
    )
    return table.read().select(*CATALOG_COLUMNS)


def stream_category_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the products from raw JSON lines partitioned by category, and read the result back."""
    lines_df = read_landing_stream(spark, data_dir, "product_lines")
    return catalog.route_lines(
        lines_df, output or create_workspace(spark, "streamed-folders")
    ).read()


def stream_new_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the feed's reviews, since every version of a product repeats its earlier reviews."""
    envelopes_df = read_landing_stream(spark, data_dir, "product_feed")
    return catalog.append_new_reviews(
        envelopes_df, output or create_workspace(spark, "new-reviews")
    ).read()


def stream_price_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an event whenever a batch changes a product's current price."""
    envelopes_df = read_landing_stream(spark, data_dir, "product_feed")
    return catalog.emit_price_changes(
        envelopes_df, output or create_workspace(spark, "price-changes")
    ).read()


def stream_daily_feed_counts(
    spark: SparkSession,
    data_dir: str,
    late_after: timedelta = timedelta(hours=24),
    output: str | None = None,
) -> DataFrame:
    """Count total, valid and late product records per processing date and category."""
    envelopes_df = read_landing_stream(spark, data_dir, "product_feed")
    return monitors.publish_daily_counts(
        envelopes_df, output or create_workspace(spark, "daily-counts"), late_after
    ).read()


def stream_delivery_sessions(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = timedelta(minutes=30),
    output: str | None = None,
) -> DataFrame:
    """Track each sender's upload sessions, so that a load can start once a session becomes inactive."""
    envelopes_df = read_landing_stream(spark, data_dir, "product_feed")
    return monitors.track_sessions(
        envelopes_df, output or create_workspace(spark, "sessions"), gap
    ).read()


def stream_customer_key_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count incoming customer rows per hour, broken down by missing key, known id and unknown id."""
    incoming_df = read_landing_stream(spark, data_dir, "customer_drops")
    stored_df = read_landing_table(spark, data_dir, "stored_customers")
    return monitors.monitor_customer_keys(
        incoming_df, output or create_workspace(spark, "key-monitor"), stored_df
    ).read()


def stream_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed CSV files to a new inbox, stream them into the customer table and archive them."""
    workspace = create_workspace(spark, "customer-stream")
    input_location, table_location, archive_location = (
        f"{workspace}/{name}" for name in ("inbox", "customers", "archive")
    )
    deliver(
        with_numbered_paths(read_landing_table(spark, data_dir, "customer_files")),
        input_location,
    )
    customer_table = ingest_customer_files(
        spark,
        input_location,
        table_location,
        archive_location,
        read_landing_table(spark, data_dir, "stored_customers"),
    )
    return customer_table.versions.read().select(
        *CUSTOMER_COLUMNS, F.col("file_id").alias("source_file_id"), "effective_date"
    )
