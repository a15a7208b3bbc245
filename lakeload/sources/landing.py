"""Readers for the landing directory, which has one Parquet table, `<name>.parquet`, per input dataset."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.schemas import LANDING_TABLE_SCHEMAS

# Maximum input size per micro-batch. Large, because every micro-batch commits a new table version.
BYTES_PER_MICRO_BATCH = 256 * 2**30

# By default, a file stream skips files modified more than a week before the newest file.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def read_landing_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a landing table with its declared schema."""
    return spark.read.schema(LANDING_TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_landing_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    bytes_per_micro_batch: int | None = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Read a landing table as a file stream. Without a size limit, a micro-batch includes all new files."""
    reader = spark.readStream.schema(LANDING_TABLE_SCHEMAS[table_name]).options(
        **UNLIMITED_FILE_AGE_OPTIONS
    )
    if bytes_per_micro_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_micro_batch)
    # Use a glob: a file stream requires a directory or glob, and the table may be a single file.
    return reader.parquet(f"{data_dir}/{{{table_name}.parquet}}")


def register_landing_table(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Register a landing table as a temporary view and return the view name."""
    view_name = f"landed_{table_name}"
    read_landing_table(spark, data_dir, table_name).createOrReplaceTempView(view_name)
    return view_name


def get_batch_numbers(df: DataFrame) -> list[int]:
    """Return the distinct `batch_no` values in ascending order, one per load to run."""
    return sorted(row.batch_no for row in df.select("batch_no").distinct().collect())


def iter_batches(
    raw_df: DataFrame, parsed_df: DataFrame | None = None
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each `batch_no` of `raw_df` in ascending order with its rows, taken from `parsed_df` if given.

    The filter is pushed down to the scan, so each batch is parsed only when it is processed.
    """
    df = raw_df if parsed_df is None else parsed_df
    for batch_no in get_batch_numbers(raw_df):
        yield batch_no, df.filter(F.col("batch_no") == batch_no)
