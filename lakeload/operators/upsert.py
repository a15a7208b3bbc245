"""Upsert strategies for merging delivered rows into stored rows.

All strategies match columns by name, so a delivery may add new columns or omit existing ones. None
of them deletes a key.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.joins import anti_join
from lakeload.operators.latest import latest_per_key, rows_at_max
from lakeload.runtime import materialize

# A merge function: takes the stored and delivered rows and returns the table's new contents.
Combine = Callable[[DataFrame, DataFrame], DataFrame]

# Maximum number of keys to broadcast. Each is sent as an eight-byte hash.
MAX_BROADCAST_KEYS = 4_000_000


def union_by_name(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    for other in others:
        first = first.unionByName(other, allowMissingColumns=True)
    return first


def latest_wins(
    stored: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
) -> DataFrame:
    """Return the latest row per key across both inputs. Reapplying a delivery is idempotent."""
    return latest_per_key(union_by_name(stored, delivered), keys, newest_by)


def latest_with_ties(
    stored: DataFrame, delivered: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return the rows with the maximum non-null `column` per key across both inputs, keeping ties."""
    return rows_at_max(union_by_name(stored, delivered), keys, column)


def delivery_wins(
    stored: DataFrame, delivered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all delivered rows, regardless of recency, plus the stored rows of all other keys."""
    return union_by_name(anti_join(stored, delivered, keys), delivered)


def merge_latest_non_null(
    stored: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    newest_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return one row per key with the latest non-null value of each of `columns`."""
    version_order = F.struct(*newest_by)
    latest_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), version_order)).alias(name)
        for name in columns
    )
    return union_by_name(stored, delivered).groupBy(*keys).agg(*latest_values)


def combine_affected(
    stored: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    merge_fn: Combine,
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Apply `merge_fn` to the affected rows only. It must leave the stored rows of other keys unchanged.

    The delivered keys are counted first. If there are at most `max_keys`, unaffected stored rows
    bypass the merge, so the shuffle scales with the delivery instead of the table. A hash collision
    only sends an extra row through `merge_fn`. A larger delivery falls back to merging with the
    whole table.
    """
    key_hash = F.xxhash64(*keys)
    hashes = _key_hashes(delivered, keys)
    if hashes.count() > max_keys:
        return merge_fn(stored, delivered)
    affected = stored.join(
        F.broadcast(hashes), key_hash == F.col("_key_hash"), "left_semi"
    )
    unaffected = stored.join(
        F.broadcast(hashes), key_hash == F.col("_key_hash"), "left_anti"
    )
    return union_by_name(merge_fn(affected, delivered), unaffected)


def filter_affected_rows(
    stored: DataFrame,
    delivered: DataFrame,
    keys: Sequence[str],
    max_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return the stored rows that match a delivered key, plus rare false positives from hash collisions.

    Up to `max_keys` keys are broadcast, so that `stored` is scanned but not shuffled.
    """
    hashes = _key_hashes(delivered, keys)
    hinted_hashes = (
        F.broadcast(hashes) if hashes.count() <= max_keys else hashes.hint("merge")
    )
    return stored.join(
        hinted_hashes, F.xxhash64(*keys) == F.col("_key_hash"), "left_semi"
    )


def _key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(df.select(F.xxhash64(*keys).alias("_key_hash")).distinct())
