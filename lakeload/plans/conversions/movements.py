"""Parse headerless depot files into typed stock movements, deduplicating resent files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.text import parse_timestamp, matching_check_names, parse_integer
from lakeload.operators.joins import lookup_join
from lakeload.operators.upsert import union_by_name
from lakeload.plans.products import (
    get_latest_versions,
    parse_processed_timestamp,
    valid_records,
)
from lakeload.runtime import stage_as_parquet
from lakeload.sources.csv_files import parse_csv

# The fields of a movement record, in file order.
MOVEMENT_COLUMNS = ("product_id", "depot", "quantity", "moved_at", "remark")


def deduplicate_files(files_df: DataFrame) -> DataFrame:
    """Deduplicate files by the SHA-256 digest of `body`, keeping the first by `batch_no` and `file_id`."""
    digests_df = stage_as_parquet(
        files_df.select("batch_no", "file_id", F.sha2("body", 256).alias("digest")),
        "digests",
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("batch_no", "file_id")).file_id.alias("original")
    )
    duplicates_df = (
        lookup_join(digests_df, originals_df, ["digest"], "inner")
        .filter("file_id != original")
        .select("file_id")
    )
    return lookup_join(
        files_df,
        stage_as_parquet(duplicates_df, "resent-files"),
        ["file_id"],
        "left_anti",
        measured=True,
    )


def parse_movements(files_df: DataFrame) -> DataFrame:
    """Parse deduplicated files into typed records, listing validation failures in `problems`.

    Identical records within a file or across distinct files are kept, because the same movement can occur twice.
    """
    unique_files_df = deduplicate_files(files_df.select("batch_no", "file_id", "body"))
    typed_df = parse_csv(unique_files_df, MOVEMENT_COLUMNS, header=False).withColumns(
        {
            "quantity": parse_integer(F.trim("quantity"), "bigint"),
            "moved_at": parse_timestamp(F.col("moved_at")),
        }
    )
    required_columns = {
        "no_product": "product_id",
        "no_depot": "depot",
        "bad_quantity": "quantity",
        "bad_time": "moved_at",
    }
    null_checks = {
        check_name: F.col(column).isNull()
        for check_name, column in required_columns.items()
    }
    return typed_df.withColumn("problems", matching_check_names(null_checks))


def build_stock_ledger(files_df: DataFrame, envelopes_df: DataFrame) -> DataFrame:
    """Compute daily `net_units`, running `balance` and stock value at the as-of `price` per product and depot.

    Only days with a valid movement are included, and quantities outside the 32-bit range are excluded.
    Movements and prices are aggregated to daily grain before windowing, which bounds the size of each
    window partition by the number of days.
    """
    valid_df = parse_movements(files_df).filter(
        F.col("problems").isNull() & F.col("quantity").between(-(2**31), 2**31 - 1)
    )
    daily_groups = valid_df.groupBy(
        "product_id", "depot", F.col("moved_at").cast("date").alias("day")
    )
    balance_window = Window.partitionBy("product_id", "depot").orderBy("day")
    daily_df = daily_groups.agg(F.sum("quantity").alias("net_units")).withColumn(
        "balance", F.sum("net_units").over(balance_window)
    )
    daily_df = stage_as_parquet(daily_df, "daily-stock")

    lookup_keys_df = daily_df.select(
        "product_id", "day", F.lit(True).alias("is_asked")
    ).distinct()
    as_of_window = Window.partitionBy("product_id").orderBy(
        "day", F.asc_nulls_first("is_asked")
    )
    forward_filled_df = union_by_name(
        _get_closing_prices(envelopes_df), lookup_keys_df
    ).withColumn("price", F.last("price", ignorenulls=True).over(as_of_window))
    priced_df = lookup_join(
        daily_df,
        forward_filled_df.filter("is_asked").drop("is_asked"),
        ["product_id", "day"],
    )
    balance, price = (
        F.col(name).cast("decimal(19,0)") for name in ("balance", "price")
    )
    return priced_df.withColumn("stock_value", (balance * price).cast("decimal(38,0)"))


def _get_closing_prices(envelopes_df: DataFrame) -> DataFrame:
    """Return the latest positive `price` per product and `day`, using only valid records."""
    priced_df = valid_records(
        envelopes_df, ["id", "ProcessedTimestamp", "price"]
    ).filter("price > 0")
    dated_df = priced_df.withColumn(
        "day", parse_processed_timestamp().cast("date")
    ).dropna(subset=["id", "day"])
    return get_latest_versions(dated_df, ["id", "day"]).select(
        F.col("id").alias("product_id"), "day", "price"
    )
