"""CLI for the ingestion jobs: defines the subcommands and maps job parameters to options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from lakeload.commands import Options, add_commands, run_command
from lakeload.functions.csv_text import CsvDialect
from lakeload.plans.catalog import queries as catalog_queries
from lakeload.plans.catalog import steps as catalog_steps
from lakeload.plans.catalog.cleanse import Catalog, cleanse_files
from lakeload.plans.catalog.evolution import evolve_from_files
from lakeload.plans.catalog.folders import merge_files, replace_from_files, split_files
from lakeload.plans.conversions import queries as conversion_queries
from lakeload.plans.conversions.exports import (
    export_parquet,
    export_partitioned_json,
    flatten_files,
)
from lakeload.plans.conversions.headerless import append_csv_files
from lakeload.plans.customers import queries as customer_queries
from lakeload.plans.customers.checks import check_file_keys
from lakeload.plans.customers.load import load_and_archive
from lakeload.plans.feed import queries as feed_queries
from lakeload.plans.models import queries as model_queries
from lakeload.plans.ratings import queries as rating_queries
from lakeload.plans.reports import queries as report_queries
from lakeload.sinks.table import VersionedTable
from lakeload.sinks.views import publish_view
from lakeload.streaming import queries as streaming_queries
from lakeload.streaming.customers import ingest_customer_files

QUERY_MODULES = (
    catalog_queries,
    catalog_steps,
    rating_queries,
    feed_queries,
    report_queries,
    customer_queries,
    conversion_queries,
    streaming_queries,
    model_queries,
)

OPTIONS: Options = {
    "input_location": ("--input", str, "the delivered file, folder or pattern"),
    "metadata_location": (
        "--metadata",
        str,
        "a category metadata file, or a folder of them",
    ),
    "output_location": ("--output", str, "the folder for the job's outputs"),
    "table_location": ("--table", str, "the folder of the versioned table"),
    "archive_location": ("--archive", str, "the folder that loaded files move to"),
    "data_dir": ("--landing", str, "the folder of landed Parquet tables"),
    "output": (
        "--output",
        str,
        "the folder for the job's tables; by default a new one in the shared folder",
    ),
    "table_name": ("--source", str, "a table of the session's catalog"),
    "column": ("--partition-by", str, "the column whose values name the folders"),
    "batch_no": ("--batch-no", int, "the number of the delivery"),
    "extra_fields": (
        "--extra-fields",
        str,
        "further product fields to keep, like 'Finish string, Months int'",
    ),
    "all_fields": (
        "--all-fields",
        bool,
        "keep every delivered product field, with types found from all lines",
    ),
    "view": (
        "--view",
        str,
        "the catalog name under which other tools find the current rows",
    ),
    "by_header": (
        "--by-header",
        bool,
        "read each file by its own header and keep further columns",
    ),
    "numbered_by": (
        "--numbered-by",
        str,
        "the column whose greatest number wins among a customer's records",
    ),
    "load_time": ("--load-time", datetime.fromisoformat, "the date of a first load"),
    "dialect": ("--separator", CsvDialect, "the character between CSV fields"),
    "width": ("--width", int, "the number of fields to keep of each record"),
    "fill_popular": (
        "--fill-popular",
        bool,
        "take a product not said to be popular as not popular",
    ),
    "infer_types": (
        "--infer-types",
        bool,
        "take column names and types from the files",
    ),
    "max_levels": (
        "--max-levels",
        int,
        "how many levels of objects to open; 0 opens all",
    ),
    "separator": (
        "--name-separator",
        str,
        "what joins the names of an object and its member",
    ),
    "metadata_file": ("--metadata-file", str, "the name of a landed metadata file"),
    "category": ("--category", str, "the exact name of a category"),
    "moment": ("--moment", datetime.fromisoformat, "the past moment"),
    "month": ("--month", str, "the month to reload, as yyyy-MM"),
    "factor": ("--factor", int, "how many times off the median a price may be"),
    "page_size": ("--page-size", int, "products per envelope"),
    "per_reviewer": ("--per-reviewer", int, "recommendations for each person"),
    "rows": ("--rows", int, "products per category"),
    "late_after": (
        "--late-after-hours",
        lambda text: timedelta(hours=float(text)),
        "when a record counts as late",
    ),
    "gap": (
        "--gap-minutes",
        lambda text: timedelta(minutes=float(text)),
        "the silence that ends a session",
    ),
    "files_per_micro_batch": (
        "--files-per-micro-batch",
        int,
        "the most files to load in one version",
    ),
    "version": ("--version", int, "a version number"),
    "keep": ("--keep", int, "how many of the newest versions stay readable"),
}


def show_category(
    spark: SparkSession, output_location: str, category: str
) -> DataFrame:
    """Read one category's table from the cleansing job's output."""
    return Catalog(spark, output_location).read_category(category)


def show_table(
    spark: SparkSession, table_location: str, version: int | None = None
) -> DataFrame:
    """Read a versioned table, defaulting to the latest version."""
    return VersionedTable(spark, table_location).read(version)


def list_versions(spark: SparkSession, table_location: str) -> list[str]:
    """List a table's readable versions and their commit properties."""
    return [
        f"{version.number}\t{version.properties}"
        for version in VersionedTable(spark, table_location).history()
    ]


def list_locations(spark: SparkSession, table_location: str) -> list[str]:
    """List the data directories of a table's latest version for external readers."""
    return VersionedTable(spark, table_location).locations()


def publish_table(spark: SparkSession, table_location: str, view: str) -> None:
    """Publish a table's latest version as a catalog view for tools that do not use this library."""
    publish_view(VersionedTable(spark, table_location), view)


def restore_table(spark: SparkSession, table_location: str, version: int) -> None:
    """Restore a table to an earlier version."""
    VersionedTable(spark, table_location).restore(version)


def compact_table(spark: SparkSession, table_location: str) -> None:
    """Compact a table into fewer, larger files."""
    VersionedTable(spark, table_location).compact()


def expire_versions(
    spark: SparkSession, table_location: str, keep: int = 3
) -> list[str]:
    """Expire old table versions and list the directories that can now be deleted."""
    return VersionedTable(spark, table_location).expire(keep)


COMMANDS: dict[str, Callable] = {
    "cleanse": cleanse_files,
    "split": split_files,
    "merge": merge_files,
    "replace": replace_from_files,
    "evolve": evolve_from_files,
    "load-customers": load_and_archive,
    "stream-customers": ingest_customer_files,
    "check-customer-keys": check_file_keys,
    "to-parquet": export_parquet,
    "to-json": export_partitioned_json,
    "flatten": flatten_files,
    "append-csv": append_csv_files,
    "show-category": show_category,
    "show": show_table,
    "versions": list_versions,
    "locations": list_locations,
    "publish": publish_table,
    "restore": restore_table,
    "compact": compact_table,
    "expire": expire_versions,
}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir)` functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="lakeload", description="Load product and customer deliveries into tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    add_commands(subparsers.add_parser, COMMANDS, OPTIONS)
    query_parser = subparsers.add_parser(
        "query", help="Run a load, check, report or model over a landing folder."
    )
    add_commands(
        query_parser.add_subparsers(required=True, metavar="NAME").add_parser,
        discover_queries(),
        OPTIONS,
    )
    run_command(parser, argv)
