"""Append headerless CSV files to a Parquet table with columns named `col0`, `col1` and so on."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.csv_files import parse_csv, read_csv


def generate_column_names(width: int) -> list[str]:
    return [f"col{index}" for index in range(width)]


def parse_headerless_records(
    files_df: DataFrame, width: int, dialect: CsvDialect = COMMA_SEPARATED
) -> DataFrame:
    """Parse each file's `body` as CSV and return the first `width` fields of each record as strings."""
    columns = generate_column_names(width)
    return parse_csv(files_df, columns, header=False, dialect=dialect).select(*columns)


def append_csv_files(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    width: int,
    batch_no: int | None = None,
    dialect: CsvDialect = COMMA_SEPARATED,
) -> VersionedTable:
    """Atomically append the files in a directory and its subdirectories. Each `batch_no` is appended at most once."""
    table = VersionedTable(spark, table_location)
    records_df = read_csv(
        spark.read,
        input_location,
        generate_column_names(width),
        header=False,
        dialect=dialect,
    )
    table.append(records_df, LoadId.of_batch(batch_no))
    return table
