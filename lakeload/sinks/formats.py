"""File formats and the read/write options that let every value round-trip losslessly."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeload.functions.text import quoted
from lakeload.runtime import tune_listing_parallelism
from lakeload.sinks import partitions

MAX_ROWS_PER_FILE = 2_000_000


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options, identified by `name` in table metadata."""

    name: str
    source: str
    write_options: Mapping[str, str]
    read_options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self,
        df: DataFrame,
        location: str,
        partition_by: str | None = None,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ) -> None:
        """Write `df` to a new folder, optionally partitioned by the string column `partition_by`.

        Fails if `location` already exists, so data is never overwritten.
        """
        writer = df.write
        if partition_by:
            writer = partitions.encode_partition_values(
                df, partition_by
            ).write.partitionBy(partition_by)
        writer.format(self.source).options(
            maxRecordsPerFile=max_rows_per_file, **self.write_options
        ).save(location)

    def read(
        self,
        spark: SparkSession,
        locations: str | list[str],
        schema: StructType,
        partition_by: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Read the data that `write` saved to `locations`, decoding any partition values."""
        read_schema = (
            StructType(list(schema)).add(
                partitions.RAW_PARTITION_VALUE_COLUMN, "string"
            )
            if partition_by
            else schema
        )
        with tune_listing_parallelism(spark):
            df = spark.read.load(
                locations, self.source, read_schema, **self.read_options, **options
            )
        if partition_by:
            return partitions.decode_partition_values(df, partition_by).selectExpr(
                *map(quoted, schema.names)
            )
        return df


# RFC 4180 quoting. A fixed line separator stops Spark from rewriting line breaks inside values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and an empty string as "". The reader only distinguishes them if
# `nullValue` is non-empty, so use a random sentinel that won't appear in the data.
_CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "multiLine": "true",
    "nullValue": uuid.uuid4().hex,
    "mode": "FAILFAST",
}

PARQUET = FileFormat("parquet", "parquet", {"compression": "snappy"})
JSON = FileFormat("json", "json", {"compression": "none"}, {"mode": "FAILFAST"})
SNAPPY_JSON = FileFormat(
    "snappy-json", "json", {"compression": "snappy"}, {"mode": "FAILFAST"}
)
CSV = FileFormat("csv", "csv", _CSV_DIALECT, _CSV_READ_OPTIONS)

FORMATS = {
    file_format.name: file_format for file_format in (PARQUET, JSON, SNAPPY_JSON, CSV)
}
