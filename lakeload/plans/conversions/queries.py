"""Conversion queries that run against a landing directory. Each returns the data read back from its output."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.compare import row_differences
from lakeload.operators.shape import flatten
from lakeload.operators.upsert import union_by_name
from lakeload.plans.conversions import exports
from lakeload.plans.conversions.headerless import parse_headerless_records
from lakeload.plans.conversions.monthly import MonthlyTable
from lakeload.plans.conversions.movements import build_stock_ledger, parse_movements
from lakeload.runtime import (
    tune_listing_parallelism,
    create_workspace,
    stage_as_parquet,
)
from lakeload.schemas import PRODUCT_DOCUMENT_SCHEMA
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.json_files import validate_documents
from lakeload.sources.landing import (
    iter_batches,
    read_landing_table,
    register_landing_table,
)


def flights_to_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the flights catalog table to compressed Parquet."""
    table_name = register_landing_table(spark, data_dir, "flights")
    return exports.export_parquet(
        spark, table_name, output or create_workspace(spark, "flights")
    )


def flights_conversion_check(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the flights table, validate the output against the source, and profile each column."""
    return exports.validate_conversion(
        read_landing_table(spark, data_dir, "flights"),
        flights_to_parquet(spark, data_dir, output),
    )


def flights_month_backfill(
    spark: SparkSession,
    data_dir: str,
    month: str = "2025-01",
    output: str | None = None,
) -> DataFrame:
    """Backfill one month of flights with deduplicated rows and return monthly row counts before and after."""
    flights_df = read_landing_table(spark, data_dir, "flights")
    monthly_table = MonthlyTable(
        spark, output or create_workspace(spark, "monthly-flights"), "flight_date"
    )
    if monthly_table.table.latest() is None:
        monthly_table.load(flights_df)
    monthly_table.reload_month(flights_df, month)
    counts_before_df = (
        monthly_table.with_month(flights_df)
        .groupBy("month")
        .agg(F.count("*").alias("rows_before"))
    )
    counts_after_df = (
        monthly_table.table.read()
        .groupBy("month")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if("cancelled").alias("cancelled_after"),
        )
    )
    return counts_before_df.join(counts_after_df, "month", "right").fillna(0)


def music_export_by_album(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the music table as JSON, partitioned by album title."""
    table_name = register_landing_table(spark, data_dir, "music")
    return exports.export_partitioned_json(
        spark, table_name, output or create_workspace(spark, "music"), "albumtitle"
    )


def table_exports_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the flights and music exports three times in place, interrupting the second, and check the view after each."""
    build_flights_export = partial(
        exports.Export.as_parquet,
        spark,
        register_landing_table(spark, data_dir, "flights"),
    )
    build_music_export = partial(
        exports.Export.as_partitioned_json,
        spark,
        register_landing_table(spark, data_dir, "music"),
        "albumtitle",
    )
    return union_by_name(
        *_run_export_three_times(spark, "flights", build_flights_export),
        *_run_export_three_times(spark, "music", build_music_export),
    )


def _run_export_three_times(
    spark: SparkSession, source: str, prepare: Callable[[], exports.Export]
) -> list[DataFrame]:
    location = create_workspace(spark, source)
    view = f"{source}_{uuid.uuid4().hex}"
    run_metrics = []
    for run_no in (1, 2, 3):
        export = prepare()
        if run_no == 2:
            export.run_without_publishing(location)
        else:
            export.run(location, view)
        published_df = spark.table(view)
        diff_count_df = row_differences(published_df, export.rows).agg(
            F.zeroifnull(F.sum(F.abs("surplus"))).alias("differing_rows")
        )
        labels = F.lit(source).alias("source_table"), F.lit(run_no).alias("run_no")
        rows_read = published_df.agg(F.count("*")).scalar().alias("rows_read")
        with tune_listing_parallelism(spark):
            run_metrics.append(
                stage_as_parquet(
                    diff_count_df.select(*labels, rows_read, "differing_rows"),
                    "reading",
                )
            )
    return run_metrics


def music_flatten_one_level(
    spark: SparkSession, data_dir: str, max_levels: int = 1
) -> DataFrame:
    """Flatten the music table's nested structs up to `max_levels` deep."""
    return flatten(
        read_landing_table(spark, data_dir, "music"), max_levels, separator="_"
    )


def flatten_to_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fully flatten the valid product documents and write them as compressed JSON."""
    validated_df = validate_documents(
        read_landing_table(spark, data_dir, "product_docs"), PRODUCT_DOCUMENT_SCHEMA
    )
    documents_df = validated_df.filter("status = 'ok'").drop("body", "status")
    return exports.export_flattened(
        documents_df, output or create_workspace(spark, "flat-documents"), separator="_"
    )


def headerless_csv_append(
    spark: SparkSession, data_dir: str, width: int = 5, output: str | None = None
) -> DataFrame:
    """Idempotently append each batch of headerless CSV files to a single Parquet table."""
    table = VersionedTable(spark, output or create_workspace(spark, "appended-records"))
    files_df = read_landing_table(spark, data_dir, "headerless_files")
    for batch_no, batch_df in iter_batches(files_df):
        table.append(
            parse_headerless_records(batch_df, width), LoadId.of_batch(batch_no)
        )
    return table.read_or_empty(parse_headerless_records(files_df, width).schema)


def stock_movement_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the headerless files as typed stock movements, skipping duplicate files and flagging invalid records."""
    table = VersionedTable(spark, output or create_workspace(spark, "stock-movements"))
    table.overwrite(
        parse_movements(read_landing_table(spark, data_dir, "headerless_files"))
    )
    return table.read()


def depot_stock_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the daily stock per product and depot, valued at the catalog price as of that day."""
    table = VersionedTable(spark, output or create_workspace(spark, "stock-ledger"))
    table.overwrite(
        build_stock_ledger(
            read_landing_table(spark, data_dir, "headerless_files"),
            read_landing_table(spark, data_dir, "product_feed"),
        )
    )
    return table.read()
