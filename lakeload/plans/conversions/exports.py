"""Export tables to other file formats.

Each run writes plain files to a new directory under the export location and publishes them only once the
write completes, so exports are safe to rerun, even after a failure. If `view` is given, it exposes exactly the
rows of the last successful run to other tools. Each export function returns the data read back from its output.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import quoted
from lakeload.operators.compare import profile_columns, row_differences
from lakeload.operators.shape import flatten
from lakeload.runtime import session_defaults
from lakeload.sinks.formats import JSON, PARQUET, SNAPPY_JSON, FileFormat
from lakeload.sinks.table import VersionedTable
from lakeload.sinks.views import publish_view
from lakeload.sources.json_files import read_documents

# File-open overhead dominates writes to many partitions, so even small datasets benefit from multiple tasks.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


class ConversionMismatch(RuntimeError):
    """Raised when the rows of a converted table do not match its source."""


@dataclass(frozen=True)
class Export:
    """A DataFrame to export, with its output format and optional partition column."""

    rows: DataFrame
    file_format: FileFormat
    partition_by: str | None = None

    @classmethod
    def as_parquet(cls, spark: SparkSession, table_name: str) -> "Export":
        return cls(spark.read.table(table_name), PARQUET)

    @classmethod
    def as_partitioned_json(
        cls, spark: SparkSession, table_name: str, column: str
    ) -> "Export":
        """Build a JSON export rebalanced on `column`: small partitions get one file, skewed ones span several tasks."""
        partition_col = F.col(quoted(column))
        df = spark.read.table(table_name).withColumn(
            column, F.nullif(partition_col.cast("string"), F.lit(""))
        )
        return cls(df.hint("rebalance", partition_col), JSON, column)

    def run(self, location: str, view: str | None = None) -> DataFrame:
        target = self._target(location)
        with session_defaults(target.spark, _SMALL_PARTITION_CONF):
            target.overwrite(self.rows)
        if view:
            publish_view(target, view)
        return target.read()

    def run_without_publishing(self, location: str) -> None:
        """Leave behind what a run does that is stopped after writing its data."""
        self._target(location).write_unpublished(self.rows)

    def _target(self, location: str) -> VersionedTable:
        return VersionedTable(
            self.rows.sparkSession, location, self.file_format, self.partition_by
        )


def export_parquet(
    spark: SparkSession, table_name: str, output_location: str, view: str | None = None
) -> DataFrame:
    """Write a catalog table as unpartitioned, snappy-compressed Parquet."""
    return Export.as_parquet(spark, table_name).run(output_location, view)


def export_partitioned_json(
    spark: SparkSession,
    table_name: str,
    output_location: str,
    column: str,
    view: str | None = None,
) -> DataFrame:
    """Write a catalog table as uncompressed JSON, partitioned by `column` cast to string.

    Null and empty values both go to the default partition.
    """
    return Export.as_partitioned_json(spark, table_name, column).run(
        output_location, view
    )


def export_flattened(
    documents_df: DataFrame,
    location: str,
    max_levels: int = 0,
    separator: str = ".",
    view: str | None = None,
) -> DataFrame:
    """Flatten nested documents and write them as snappy-compressed JSON."""
    return Export(flatten(documents_df, max_levels, separator), SNAPPY_JSON).run(
        location, view
    )


def flatten_files(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    max_levels: int = 0,
    separator: str = ".",
    view: str | None = None,
) -> DataFrame:
    """Flatten and export the JSON files in a directory and its subdirectories, regardless of schema."""
    return export_flattened(
        read_documents(spark, input_location),
        output_location,
        max_levels,
        separator,
        view,
    )


def validate_conversion(source_df: DataFrame, converted_df: DataFrame) -> DataFrame:
    """Verify that `converted_df` has the same rows as `source_df` and return their shared column profile.

    Raises `ConversionMismatch` if any row differs or occurs a different number of times.
    """
    if mismatch := row_differences(source_df, converted_df).orderBy("surplus").first():
        raise ConversionMismatch(f"source and copy differ, for instance in {mismatch}")
    return profile_columns(converted_df).withColumn("matches_source", F.lit(True))
