"""Product feed checks that read from a landing directory. Quarantined rows go to `output` or a new workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.plans.feed import coverage, sketches, validation, versions
from lakeload.plans.metadata import CategoryLayout
from lakeload.plans.products import records
from lakeload.runtime import create_workspace
from lakeload.schemas import PRODUCT_DOCUMENT_SCHEMA
from lakeload.sinks.table import VersionedTable
from lakeload.sources.json_files import validate_documents, validate_lines
from lakeload.sources.landing import read_landing_table


def _read_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "product_feed")


def _metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "category_metadata")


def product_line_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each raw JSON line against the product schema and quarantine malformed lines."""
    validated_df = validate_lines(read_landing_table(spark, data_dir, "product_lines"))
    quarantine_table = VersionedTable(
        spark, output or create_workspace(spark, "unreadable-lines")
    )
    return validation.quarantine_unreadable(
        validated_df, ["line_id", "batch_no"], quarantine_table
    )


def product_document_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each JSON document and quarantine malformed ones, to account for those dropped during flattening."""
    validated_df = validate_documents(
        read_landing_table(spark, data_dir, "product_docs"), PRODUCT_DOCUMENT_SCHEMA
    )
    quarantine_table = VersionedTable(
        spark, output or create_workspace(spark, "unreadable-documents")
    )
    return validation.quarantine_unreadable(
        validated_df, ["doc_id", "file_path"], quarantine_table
    )


def product_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the product fields and types in each raw batch to detect new fields and type drift."""
    return validation.infer_product_fields(
        read_landing_table(spark, data_dir, "product_lines")
    )


def feed_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid records with all their fields, and return their identifiers and failure reasons."""
    quarantine_table = VersionedTable(
        spark, output or create_workspace(spark, "failing-records")
    )
    layout = CategoryLayout.from_files(_metadata(spark, data_dir))
    quarantine_table.overwrite(
        validation.find_invalid_records(_read_product_feed(spark, data_dir), layout)
    )
    return quarantine_table.read().select(
        "envelope_id", "pos", "batch_no", "id", "category", "reasons"
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's record counts by outcome: invalid, unknown category, superseded or loaded."""
    return validation.reconcile_record_counts(
        _read_product_feed(spark, data_dir), _metadata(spark, data_dir)
    )


def category_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for every category in the feed or the metadata, to identify unknown and unused categories."""
    return coverage.summarize_categories(
        _read_product_feed(spark, data_dir), _metadata(spark, data_dir)
    )


def attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fill rates to find unpopulated allowed attributes and incoming values that the metadata excludes."""
    return coverage.compute_attribute_fill_rates(
        _read_product_feed(spark, data_dir), _metadata(spark, data_dir)
    )


def metadata_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attributes that each metadata file adds or removes, with the number of affected products."""
    return coverage.compute_change_impact(
        _read_product_feed(spark, data_dir), _metadata(spark, data_dir)
    )


def product_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest processing time and its lag behind the feed, to identify stale products."""
    return versions.compute_freshness(_read_product_feed(spark, data_dir))


def late_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving records that would overwrite a newer version in an unconditional upsert."""
    return versions.find_late_records(_read_product_feed(spark, data_dir))


def timestamp_tie_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting product versions with the same timestamp, where delivery order is the only tiebreaker."""
    return versions.find_tie_conflicts(_read_product_feed(spark, data_dir))


def catalog_merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inserted, updated and ignored row counts per load and category, with the resulting table size."""
    return versions.compute_merge_metrics(_read_product_feed(spark, data_dir))


def catalog_outer_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a merge, classifying each product as new, changed, unchanged, stale or missing from the feed."""
    return versions.diff_catalog(
        read_landing_table(spark, data_dir, "stored_products"),
        _read_product_feed(spark, data_dir),
    )


def feed_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct products and reviewers in each category, per batch and overall, for load sizing."""
    return sketches.estimate_distinct_counts(_read_product_feed(spark, data_dir))


def category_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per category and batch to detect distribution drift."""
    return sketches.estimate_price_quantiles(_read_product_feed(spark, data_dir))


def hot_upsert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product and customer ids that account for about 1% or more of incoming rows and would skew a join."""
    product_keys_df = sketches.find_hot_keys(
        records(_read_product_feed(spark, data_dir), ["id"]), "id"
    )
    customer_keys_df = sketches.find_hot_keys(
        read_landing_table(spark, data_dir, "customer_drops"), "customer_id"
    )
    return product_keys_df.select(F.lit("product").alias("source"), "*").unionByName(
        customer_keys_df.withColumn("source", F.lit("customer"))
    )
