"""Exact ranking within groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.upsert import union_by_name
from lakeload.runtime import materialize

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `weight` within each group, and `group_total`.

    `order_by` must be unique within a group. Rows are range-partitioned by (keys, order_by), so a large
    group spans many partitions. Each partition is summed independently, offset by the group's total
    in the preceding partitions. Range boundaries are sampled, so the partitions are materialised to
    keep them stable across task retries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    staged = materialize(
        partitioned.withColumns({"_slice": F.spark_partition_id(), "_weight": weight})
    )
    group_window = Window.partitionBy(*keys)
    prior_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    total = F.sum("_weight")
    partition_offsets = (
        staged.groupBy(*keys, "_slice")
        .agg(total.alias("_weight"))
        .select(
            *keys,
            "_slice",
            total.over(prior_window).alias("_weight"),
            total.over(group_window).alias("_total")
        )
    )
    is_data_row = F.col("_total").isNull()
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(is_data_row, *order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_by_name(staged, partition_offsets)
        .withColumns(
            {
                "running_total": total.over(running_window),
                "group_total": F.max("_total").over(running_window),
            }
        )
        .filter(is_data_row)
        .drop("_slice", "_weight", "_total")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each group, ordered by `order_by`."""
    numbered = running_total(df, keys, order_by, F.lit(1))
    return numbered.withColumnRenamed("running_total", output_col).drop("group_total")


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group by `order_by`, with their 1-based row number in `output_col`.

    Spark applies a small limit to each input partition before the shuffle. Limits too large for that
    optimisation fall back to range-partitioned row numbering.
    """
    if limit < int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        numbered = df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
        )
    else:
        numbered = number_rows(df, keys, order_by, output_col)
    return numbered.filter(F.col(output_col) <= limit).withColumn(
        output_col, F.col(output_col).cast("int")
    )


def lower_median(
    df: DataFrame, keys: Sequence[str], column: str, output_col: str
) -> DataFrame:
    """Return the exact lower median of `column` per group: the value at rank ceil(n / 2) of its n non-null values."""
    histogram = df.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    cumulative_counts = running_total(histogram, keys, [column], F.col("count"))
    median_rank = F.expr("(group_total + 1) div 2")
    contains_median = median_rank.between(
        F.col("running_total") - F.col("count") + 1, F.col("running_total")
    )
    return cumulative_counts.filter(contains_median).select(
        *keys, F.col(column).alias(output_col)
    )
