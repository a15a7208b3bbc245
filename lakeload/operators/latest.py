"""Selection of the latest records for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.joins import lookup_join


def latest_per_key(
    df: DataFrame, keys: Sequence[str], newest_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by the `newest_by` columns descending with nulls last.

    Null is a valid key. Spark plans the row number filter as a window group limit before the shuffle,
    so a hot key shuffles one row per input partition instead of all its versions.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, newest_by))
    return (
        df.withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def max_per_key(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the maximum non-null value of `column` for each key."""
    return df.groupBy(*keys).agg(F.max(column).alias(column))


def rows_at_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the rows where `column` equals the maximum for their key, keeping ties and excluding null values.

    Joins against the aggregated maxima because a skewed join can be split across tasks, whereas
    a window would send all tied rows of a key to one task.
    """
    non_null_df = df.filter(F.col(column).isNotNull())
    return lookup_join(
        non_null_df,
        max_per_key(non_null_df, keys, column),
        [*keys, column],
        "left_semi",
    )
