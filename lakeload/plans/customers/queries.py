"""Customer jobs that read from a landing directory. Jobs write to a new workspace unless `output` is set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.operators.upsert import union_by_name
from lakeload.plans.customers import checks, files, history, identity
from lakeload.plans.customers.load import (
    CustomerTable,
    parse_customer_records,
    load_and_archive,
)
from lakeload.runtime import materialize, create_workspace
from lakeload.schemas import CUSTOMER_COLUMNS
from lakeload.sinks.table import VersionedTable
from lakeload.sources.inbox import deliver, with_numbered_paths
from lakeload.sources.landing import iter_batches, read_landing_table

FIRST_LOAD_TIME = datetime(2025, 2, 3, 12, 30)


def _read_stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "stored_customers")


def _read_customer_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "customer_drops")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landing_table(spark, data_dir, "customer_files")


def _load_all_batches(
    spark: SparkSession, data_dir: str, output: str | None
) -> CustomerTable:
    table = CustomerTable(spark, output or create_workspace(spark, "customers"))
    table.adopt(_read_stored_customers(spark, data_dir))
    table.load_batches(_read_customer_drops(spark, data_dir))
    return table


def customer_initial_load(
    spark: SparkSession,
    data_dir: str,
    load_time: datetime = FIRST_LOAD_TIME,
    output: str | None = None,
) -> DataFrame:
    """Run a full load of all CSV files into a new table."""
    table = CustomerTable(spark, output or create_workspace(spark, "customers"))
    table.load(parse_customer_records(_files(spark, data_dir)), load_time)
    return table.read()


def customer_incremental_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each batch into the stored customers, advancing the effective date with each one."""
    return _load_all_batches(spark, data_dir, output).read()


def customer_load_and_archive(
    spark: SparkSession, data_dir: str, load_time: datetime = FIRST_LOAD_TIME
) -> DataFrame:
    """Rebuild the table by staging, loading and archiving the landed CSV files one batch at a time."""
    workspace = create_workspace(spark, "customer-inbox")
    input_location, table_location, archive_location = (
        f"{workspace}/{name}" for name in ("inbox", "customers", "archive")
    )
    for _, batch_df in iter_batches(with_numbered_paths(_files(spark, data_dir))):
        deliver(batch_df, input_location)
        load_and_archive(
            spark, input_location, table_location, archive_location, load_time
        )
    return CustomerTable(spark, table_location).read()


def customer_load_rollback(
    spark: SparkSession, data_dir: str, batch_no: int = 3, output: str | None = None
) -> DataFrame:
    """Load all batches, roll back `batch_no` and return the resulting table."""
    table = _load_all_batches(spark, data_dir, output)
    table.withdraw(batch_no, _read_customer_drops(spark, data_dir))
    return table.read()


def customer_table_versions(
    spark: SparkSession, data_dir: str, keep: int = 3
) -> DataFrame:
    """Load all batches, summarize each version, expire all but the latest `keep` and flag those retained."""
    table = _load_all_batches(spark, data_dir, None)
    version_stats_df = materialize(table.describe_versions())
    table.versions.expire(keep)
    return version_stats_df.withColumn(
        "retained", F.col("version_no").isin(table.versions.version_numbers())
    )


def customer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history: every version of each customer, with the batch range in which it was valid."""
    table = VersionedTable(spark, output or create_workspace(spark, "customer-history"))
    table.overwrite(
        history.build_version_history(
            _read_stored_customers(spark, data_dir),
            _read_customer_drops(spark, data_dir),
        )
    )
    return table.read()


def customer_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a change feed for downstream replicas, with one directory per batch and no-op updates excluded."""
    feed = history.ChangeFeed(
        spark, output or create_workspace(spark, "customer-changes")
    )
    feed.publish(
        history.capture_changes(
            _read_stored_customers(spark, data_dir),
            _read_customer_drops(spark, data_dir),
        )
    )
    return feed.read()


def customer_key_check(
    spark: SparkSession, data_dir: str, dialect: CsvDialect = COMMA_SEPARATED
) -> DataFrame:
    """Return every CSV record with a flag indicating whether both key fields are present."""
    return checks.flag_key_presence(
        parse_customer_records(_files(spark, data_dir), dialect).select(
            *CUSTOMER_COLUMNS
        )
    )


def customer_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each batch, distinguishing exact duplicates from conflicting records."""
    return checks.find_duplicate_keys(_read_customer_drops(spark, data_dir))


def customer_delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids in each batch that are already stored, redelivered or new."""
    return checks.compute_delivery_overlap(
        _read_stored_customers(spark, data_dir), _read_customer_drops(spark, data_dir)
    )


def customer_typed_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast incoming rows into a typed table, quarantine invalid ones, and return the rows of both tables."""
    output = output or create_workspace(spark, "typed-customers")
    accepted_table, quarantine_table = (
        VersionedTable(spark, f"{output}/{name}") for name in ("accepted", "quarantine")
    )
    return checks.load_typed_customers(
        _read_customer_drops(spark, data_dir), accepted_table, quarantine_table
    )


def customer_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file to detect type mismatches between files."""
    return files.infer_column_types(_files(spark, data_dir))


def customer_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the CSV files for header mismatches, ragged records and duplicate files."""
    return files.audit_files(_files(spark, data_dir))


def customer_fuzzy_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible duplicate customers: id pairs with the same zip code and similar names."""
    return identity.find_fuzzy_name_matches(_read_customer_drops(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster ids into connected components linked by shared emails or phone numbers."""
    return identity.build_identity_clusters(
        union_by_name(
            _read_customer_drops(spark, data_dir),
            _read_stored_customers(spark, data_dir),
        )
    )
