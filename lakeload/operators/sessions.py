"""Gap-based sessionisation that supports extending sessions incrementally.

A span summarises consecutive events for one key with `first_arrival`, `last_arrival` and aggregated totals.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def event_spans(
    events: DataFrame,
    key: str,
    time_col: str,
    gap: timedelta,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events into one span per key and tumbling window of length `gap`.

    Events in the same window always belong to the same session. The number of output rows per key is
    bounded by the number of windows, regardless of event volume.
    """
    time_window = F.window(
        time_col, f"{gap // timedelta(microseconds=1)} microseconds"
    ).alias("_slot")
    return (
        events.groupBy(key, time_window)
        .agg(
            F.min(time_col).alias("first_arrival"),
            F.max(time_col).alias("last_arrival"),
            *(F.sum(amount).alias(name) for name, amount in totals.items()),
        )
        .drop("_slot")
    )


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, totals: Sequence[str]
) -> DataFrame:
    """Merge each key's spans that overlap or are at most `gap` apart, summing their totals."""
    window = Window.partitionBy(key).orderBy("first_arrival", "last_arrival")
    max_previous_end = F.max("last_arrival").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "_opens", F.col("first_arrival") > max_previous_end + F.lit(gap)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(key, "_session")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            *(F.sum(name).alias(name) for name in totals),
        )
        .drop("_session")
    )
