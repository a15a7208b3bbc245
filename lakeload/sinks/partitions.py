"""Encode arbitrary string partition values as path-safe labels.

Most values are used as is, as in `category=Phones`. Unsafe values (empty, long, whitespace-padded,
non-ASCII or reserved by Spark) are replaced with a sanitized prefix plus an MD5 hash, and the
original value is stored in an extra column.
"""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeload.functions.text import quoted

RAW_PARTITION_VALUE_COLUMN = "_partition_value"
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SAFE_PARTITION_VALUE_PATTERN = (
    rf"\A(?!{HIVE_DEFAULT_PARTITION}\z)(?!.*\._COPYING_\z)[!-|]([ -|]{{0,62}}[!-|])?\z"
)


def label(value: Column) -> Column:
    """Return the path-safe label for a partition value, or null if the value is null."""
    sanitized_prefix = F.regexp_replace(F.left(value, F.lit(24)), "[^A-Za-z0-9]", "_")
    return F.when(value.rlike(_SAFE_PARTITION_VALUE_PATTERN), value).otherwise(
        F.concat(sanitized_prefix, F.lit("~"), F.md5(value))
    )


def label_of_folder(folder: str) -> str | None:
    """Parse the partition label from the last path segment. Return None for the null partition."""
    partition_label = unquote(folder.rpartition("=")[2])
    return None if partition_label == HIVE_DEFAULT_PARTITION else partition_label


def encode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Replace the values of string partition column `column` with labels, storing the raw value where it differs."""
    if df.schema[column].dataType != StringType():
        raise ValueError(f"the partition column {column} must hold text")
    value = F.col(quoted(column))
    encoded_df = df.withColumns(
        {column: label(value), RAW_PARTITION_VALUE_COLUMN: value}
    )
    return encoded_df.withColumn(
        RAW_PARTITION_VALUE_COLUMN, F.nullif(RAW_PARTITION_VALUE_COLUMN, quoted(column))
    )


def decode_partition_values(df: DataFrame, column: str) -> DataFrame:
    """Restore the original partition values. This is the inverse of `encode_partition_values`."""
    return df.withColumn(
        column, F.coalesce(RAW_PARTITION_VALUE_COLUMN, quoted(column))
    ).drop(RAW_PARTITION_VALUE_COLUMN)
