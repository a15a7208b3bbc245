"""Running counts over the incoming data, published after every micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.joins import lookup_join
from lakeload.operators.sessions import event_spans, merge_spans
from lakeload.operators.upsert import filter_affected_rows, union_by_name
from lakeload.plans.customers.checks import has_required_keys
from lakeload.plans.products import parse_processed_timestamp, records
from lakeload.runtime import cached, materialize, stage_as_parquet
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.streaming.runner import SMALL_STATE_CONF, advance_state, run_stream


def compute_daily_counts(envelopes_df: DataFrame, late_after: timedelta) -> DataFrame:
    """Count total, valid and late records per processing date and category."""
    processed_at = F.col("processed_at")
    return (
        records(envelopes_df, ["category", "ProcessedTimestamp", "isCategoryValid"])
        .withColumn("processed_at", parse_processed_timestamp())
        .dropna(subset="processed_at")
        .groupBy(processed_at.cast("date").alias("day"), "category")
        .agg(
            F.count("*").alias("records"),
            F.count_if("isCategoryValid").alias("valid_records"),
            F.count_if(F.col("arrived_at") > processed_at + F.lit(late_after)).alias(
                "late_records"
            ),
        )
    )


def publish_daily_counts(
    envelopes_df: DataFrame,
    location: str,
    late_after: timedelta = timedelta(hours=24),
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Maintain a table of `compute_daily_counts` over a stream. The state has one row per day and category."""
    table = VersionedTable(envelopes_df.sparkSession, location)

    def publish_batch(counts_df: DataFrame, load_id: LoadId) -> None:
        if table.holds(load_id):
            advance_state(counts_df)
        else:
            table.overwrite(counts_df, load_id)

    run_stream(
        compute_daily_counts(envelopes_df, late_after),
        publish_batch,
        location,
        trigger_interval,
        "complete",
        SMALL_STATE_CONF,
    )
    return table


def compute_hourly_key_counts(
    incoming_df: DataFrame, stored_ids_df: DataFrame
) -> DataFrame:
    """Count customer rows per arrival hour, broken down by missing key, known id and unknown id.

    Rows are pre-aggregated by hour and id, so a hot key contributes only a few rows to the join.
    `stored_ids_df` must be distinct, and is filtered to the incoming ids before the join.
    """
    arrived_at = F.col("arrived_at")
    customer_id = F.col("customer_id")
    row_count = F.col("count")
    hour_start = F.concat(
        F.substring_index(arrived_at.cast("string"), ":", 1), F.lit(":00")
    ).cast("timestamp_ntz")
    count_conditions = {
        "missing_key_rows": customer_id.isNull(),
        "known_rows": F.col("stored").isNotNull(),
        "unknown_rows": customer_id.isNotNull() & F.col("stored").isNull(),
    }
    valid_id = F.when(has_required_keys(), customer_id).alias("customer_id")
    counts_df = materialize(
        incoming_df.groupBy(hour_start.alias("hour_start"), valid_id).count()
    )
    known_ids_df = filter_affected_rows(
        stored_ids_df, counts_df, ["customer_id"]
    ).withColumn("stored", F.lit(True))
    return (
        lookup_join(counts_df, known_ids_df, ["customer_id"])
        .groupBy("hour_start")
        .agg(
            F.sum(row_count).alias("delivered_rows"),
            *(
                F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )


def monitor_customer_keys(
    incoming_df: DataFrame,
    location: str,
    stored_df: DataFrame,
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Maintain a table of `compute_hourly_key_counts` by adding each micro-batch's counts to the totals."""
    table = VersionedTable(incoming_df.sparkSession, location)
    stored_ids_df = stage_as_parquet(
        stored_df.select("customer_id").dropna().distinct(), "stored-ids"
    )

    def merge_counts(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        count_columns = new_df.drop("hour_start").columns
        return (
            union_by_name(existing_df, new_df)
            .groupBy("hour_start")
            .agg(*(F.sum(name).alias(name) for name in count_columns))
        )

    def publish_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.merge(
            compute_hourly_key_counts(batch_df, stored_ids_df), merge_counts, load_id
        )

    run_stream(
        incoming_df.select("arrived_at", "customer_id", "customer_name"),
        publish_batch,
        location,
        trigger_interval,
    )
    return table


def track_sessions(
    envelopes_df: DataFrame,
    location: str,
    gap: timedelta = timedelta(minutes=30),
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Incrementally sessionize uploads by sender. A late envelope may extend a session or merge two.

    A micro-batch processes only those sessions of its senders that it could affect, and writes those that change.
    """
    table = VersionedTable(envelopes_df.sparkSession, location)
    totals = {"envelopes": F.lit(1), "records": F.col("records")}

    def publish_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(
            event_spans(batch_df, "sender", "arrived_at", gap, totals)
        ) as spans_df:
            may_overlap = (
                F.col("last_arrival") + F.lit(gap)
                >= spans_df.agg(F.min("first_arrival")).scalar()
            )
            sessions_df = filter_affected_rows(
                table.read_or_empty(spans_df.schema).filter(may_overlap),
                spans_df,
                ["sender"],
            )
            table.amend(
                sessions_df,
                merge_spans(
                    union_by_name(sessions_df, spans_df), "sender", gap, list(totals)
                ),
                load_id,
            )
        table.tidy()

    # Count products using one narrow nested field to avoid reading the full struct.
    product_count = F.coalesce(F.array_size("products.isCategoryValid"), F.lit(0))
    run_stream(
        envelopes_df.select("sender", "arrived_at", product_count.alias("records")),
        publish_batch,
        location,
        trigger_interval,
    )
    return table
