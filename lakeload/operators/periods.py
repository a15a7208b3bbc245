"""Conversion of time series observations into validity periods."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_periods(
    points: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's consecutive points with equal `value_col` into one period, using null-safe equality.

    Expects at most one point per key and `time_col` value. Returns the keys, `valid_from`, `valid_to` (the
    start of the next period, null for the last), the value and the number of `points`.

    Periods are first built within each day, so no task processes a key's entire series. Only a day's first
    and last periods can cross a day boundary, so only those are merged across days in the second pass.
    """
    periods = points.select(
        *keys,
        F.col(time_col).alias("valid_from"),
        F.lit(None).cast(points.schema[time_col].dataType).alias("valid_to"),
        value_col,
        F.lit(1).alias("points"),
        F.col(time_col).cast("date").alias("_day"),
    )
    daily = _merge_adjacent_periods(periods, [*keys, "_day"], value_col)
    is_interior = ~F.col("_first") & F.col("valid_to").isNotNull()
    merged = _merge_adjacent_periods(
        daily.withColumn("_day", F.when(is_interior, F.col("_day"))),
        [*keys, "_day"],
        value_col,
    )
    return merged.drop("_day", "_first")


def _merge_adjacent_periods(
    periods: DataFrame, partition_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Close each open-ended period at the start of the next in its partition, merging them if their values match."""
    window = Window.partitionBy(*partition_cols).orderBy("valid_from")
    previous_is_open = F.lag(F.col("valid_to").isNull(), default=False).over(window)
    starts_run = ~(
        previous_is_open & F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
    )
    flagged = periods.withColumns(
        {
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(window)),
            "_starts": starts_run.cast("int"),
        }
    )
    return (
        flagged.withColumn("_run", F.sum("_starts").over(window))
        .groupBy(*partition_cols, "_run", value_col)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.sum("points").alias("points"),
        )
        .select(
            *partition_cols,
            "valid_from",
            "valid_to",
            value_col,
            "points",
            (F.col("_run") == 1).alias("_first"),
        )
    )
