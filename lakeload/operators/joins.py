"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    measured: bool = False,
) -> DataFrame:
    """Join `df` with `lookup_df` on `keys` using null-safe equality.

    Spark's size estimates ignore the rows added by an explode, so broadcasting is disabled unless
    `measured` marks `lookup_df` as a materialised table, which Spark broadcasts if its files are small.

    Otherwise adaptive query execution splits skewed partitions across tasks. This requires both sides
    to come directly from a shuffle, which is not the case when `lookup_df` was just grouped by the join
    keys. The null-safe comparison forces a separate shuffle on that side; a test covers this behaviour.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    right = lookup_df.withColumnsRenamed(key_aliases)
    return df.join(
        right if measured else right.hint("merge"), join_condition, how
    ).drop(*key_aliases.values())


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key appears in `right`."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose join key does not appear in `right`."""
    return lookup_join(left, right.select(*keys).distinct(), keys, "left_anti")
