"""Product version checks: freshness, late-arriving records, timestamp ties and changes per load.

All windows run on data pre-aggregated to one row per key and batch,
so products with many records do not skew the window partitions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.text import parse_timestamp
from lakeload.operators.joins import lookup_join
from lakeload.operators.latest import max_per_key
from lakeload.plans.products import (
    LISTING_FIELDS,
    PRODUCT_KEY,
    get_keyed_records,
    get_latest_versions,
    parse_processed_timestamp,
    records,
    normalize_stored_records,
    get_timestamped_records,
)


def _over_previous_batches(agg_expr: Column) -> Column:
    batch_window = Window.partitionBy(*PRODUCT_KEY).orderBy("batch_no")
    return agg_expr.over(batch_window.rowsBetween(Window.unboundedPreceding, -1))


def _is_older(timestamp: Column, other: Column) -> Column:
    """Compare timestamps using the upsert ordering: as strings, with nulls first."""
    return other.isNotNull() & (timestamp.isNull() | (timestamp < other))


def compute_freshness(envelopes: DataFrame) -> DataFrame:
    """Return each id's latest timestamp and its lag in days behind the latest timestamp in the feed."""
    records_df = records(envelopes, ["id", "ProcessedTimestamp"]).dropna(subset="id")
    latest_feed_date = records_df.agg(
        F.max(parse_processed_timestamp()).cast("date")
    ).scalar()
    latest_timestamp = F.col("latest.ProcessedTimestamp")
    return (
        records_df.groupBy("id", "ProcessedTimestamp")
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("records"),
            F.max(F.struct("ProcessedTimestamp", "count")).alias("latest"),
        )
        .select(
            "id",
            latest_timestamp.alias("latest_timestamp"),
            "records",
            F.when(latest_timestamp.isNotNull(), F.col("latest.count"))
            .otherwise(0)
            .alias("records_at_latest"),
            F.datediff(
                latest_feed_date, parse_timestamp(latest_timestamp).cast("date")
            ).alias("days_behind"),
        )
    )


def find_late_records(envelopes: DataFrame) -> DataFrame:
    """Return records older than a version loaded by an earlier batch, with the lag in seconds."""
    timestamped_df = get_timestamped_records(envelopes)
    batch_keys = [*PRODUCT_KEY, "batch_no"]
    previous_max_df = max_per_key(timestamped_df, batch_keys, "processed_at").select(
        *batch_keys, _over_previous_batches(F.max("processed_at")).alias("loaded_at")
    )
    return (
        lookup_join(
            timestamped_df,
            previous_max_df.dropna(subset="loaded_at"),
            batch_keys,
            "inner",
        )
        .filter(F.col("processed_at") < F.col("loaded_at"))
        .select(
            "envelope_id",
            "pos",
            "batch_no",
            *PRODUCT_KEY,
            "ProcessedTimestamp",
            F.col("loaded_at").cast("string").alias("loaded_timestamp"),
            (F.col("loaded_at") - F.col("processed_at"))
            .cast("bigint")
            .alias("seconds_behind"),
        )
    )


def find_tie_conflicts(envelopes: DataFrame) -> DataFrame:
    """Return the timestamps at which a product has conflicting records that only the tie-breaker resolves."""
    conflicts_df = (
        get_keyed_records(envelopes, LISTING_FIELDS)
        .groupBy(*PRODUCT_KEY, "ProcessedTimestamp", *LISTING_FIELDS)
        .count()
        .groupBy(*PRODUCT_KEY, "ProcessedTimestamp")
        .agg(F.sum("count").alias("records"), F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    latest_df = max_per_key(
        get_keyed_records(envelopes), PRODUCT_KEY, "ProcessedTimestamp"
    )
    return (
        lookup_join(
            conflicts_df,
            latest_df.withColumnRenamed("ProcessedTimestamp", "latest"),
            PRODUCT_KEY,
            "inner",
        )
        .withColumn(
            "is_latest", F.col("ProcessedTimestamp").eqNullSafe(F.col("latest"))
        )
        .drop("latest")
    )


def compute_merge_metrics(envelopes: DataFrame) -> DataFrame:
    """Count the ids an upsert inserts, updates and ignores, and the resulting table rows, per batch and category."""
    outcome = (
        F.when(_over_previous_batches(F.count("*")) == 0, "inserted")
        .when(
            _is_older(
                F.col("ProcessedTimestamp"),
                _over_previous_batches(F.max("ProcessedTimestamp")),
            ),
            "ignored",
        )
        .otherwise("updated")
    )
    return (
        max_per_key(
            get_keyed_records(envelopes),
            [*PRODUCT_KEY, "batch_no"],
            "ProcessedTimestamp",
        )
        .withColumn("outcome", outcome)
        .groupBy("batch_no", "category")
        .agg(
            *(
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("inserted", "updated", "ignored")
            )
        )
        .withColumn(
            "table_rows",
            F.sum("inserted").over(Window.partitionBy("category").orderBy("batch_no")),
        )
    )


def diff_catalog(stored_df: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Compare each key's latest stored and incoming rows and classify it as new, absent, stale, changed or unchanged."""
    compare_columns = ["ProcessedTimestamp", *LISTING_FIELDS]

    def get_latest_as_struct(versions_df: DataFrame, alias: str) -> DataFrame:
        return get_latest_versions(versions_df.dropna(subset=PRODUCT_KEY)).select(
            *PRODUCT_KEY, F.struct(*compare_columns).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "absent")
        .when(_is_older(new.ProcessedTimestamp, old.ProcessedTimestamp), "stale")
        .when(
            old.dropFields("ProcessedTimestamp")
            != new.dropFields("ProcessedTimestamp"),
            "changed",
        )
        .otherwise("unchanged")
    )
    return (
        get_latest_as_struct(
            normalize_stored_records(stored_df, [*PRODUCT_KEY, *compare_columns]), "old"
        )
        .join(
            get_latest_as_struct(
                records(envelopes, [*PRODUCT_KEY, *compare_columns]), "new"
            ),
            list(PRODUCT_KEY),
            "full",
        )
        .select(
            *PRODUCT_KEY,
            status.alias("status"),
            old.ProcessedTimestamp.alias("old_timestamp"),
            new.ProcessedTimestamp.alias("new_timestamp"),
            old.price.alias("old_price"),
            new.price.alias("new_price"),
        )
    )
