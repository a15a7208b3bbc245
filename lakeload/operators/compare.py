"""Column profiling and exact row-level comparison of tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeload.functions.text import quoted


def row_differences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows whose counts differ between the two sides; `surplus` is the left count minus the right.

    Compares full rows rather than checksums. Duplicates are partially aggregated before the single shuffle.
    """
    signed = left.withColumn("surplus", F.lit(1)).unionByName(
        right.withColumn("surplus", F.lit(-1))
    )
    net_counts = signed.groupBy(*map(quoted, left.columns)).agg(
        F.sum("surplus").alias("surplus")
    )
    return net_counts.filter("surplus != 0")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact row, null and distinct counts and its maximum string length."""
    row_count, profiles = F.count("*"), []
    for field in df.schema:
        column = quoted(field.name)
        max_length = (
            F.max(F.length(column))
            if isinstance(field.dataType, StringType)
            else F.lit(None)
        )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                row_count.alias("total_rows"),
                (row_count - F.count(column)).alias("null_rows"),
                F.count_distinct(column).alias("distinct_values"),
                max_length.cast("int").alias("max_length"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))
