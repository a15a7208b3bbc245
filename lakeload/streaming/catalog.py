"""Streaming jobs that load product envelopes into the catalog, category partitions, reviews and price events."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.text import has_text
from lakeload.operators.upsert import filter_affected_rows, union_by_name
from lakeload.plans.catalog.folders import extract_categorised_records
from lakeload.plans.products import (
    PRODUCT_KEY,
    VERSION_ORDER,
    select_catalog_columns,
    get_keyed_records,
    get_latest_versions,
    records,
    normalize_stored_records,
    get_version_order,
)
from lakeload.plans.ratings.extract import RATING_COLUMNS, get_ratings_table, reviews
from lakeload.runtime import cached, run_together
from lakeload.schemas import FLAT_PRODUCT_COLUMNS
from lakeload.sinks.formats import JSON
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.json_files import validate_lines, get_unreadable_records
from lakeload.streaming.runner import LARGE_STATE_CONF, advance_state, run_stream


def upsert_catalog(
    envelopes_df: DataFrame,
    location: str,
    stored_df: DataFrame | None = None,
    trigger_interval: str | None = None,
) -> VersionedTable:
    """Upsert the latest valid version per category and id into a table initialized from `stored_df`.

    Rows retain their tie-breaker columns, so the result is independent of arrival order. A micro-batch
    neither reads nor rewrites the stored rows.
    """
    table = VersionedTable(envelopes_df.sparkSession, location, partition_by="category")

    def clean_products(products_df: DataFrame) -> DataFrame:
        valid_df = products_df.filter(
            F.col("isCategoryValid") & has_text(F.col("category"))
        )
        return select_catalog_columns(valid_df).fillna({"popular": False})

    def upsert_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        table.upsert(batch_df, PRODUCT_KEY, VERSION_ORDER, load_id)
        table.tidy()

    if stored_df is not None and table.latest() is None:
        table.overwrite(
            get_latest_versions(
                clean_products(
                    normalize_stored_records(stored_df, FLAT_PRODUCT_COLUMNS)
                )
            )
        )
    run_stream(
        clean_products(records(envelopes_df, FLAT_PRODUCT_COLUMNS)),
        upsert_batch,
        location,
        trigger_interval,
    )
    return table


def route_lines(
    lines_df: DataFrame, location: str, trigger_interval: str | None = None
) -> VersionedTable:
    """Append products parsed from raw JSON lines to `categories`, and unreadable lines to `dead_letters`."""
    spark = lines_df.sparkSession
    categories_table = VersionedTable(
        spark, f"{location}/categories", JSON, partition_by="category"
    )
    dead_letter_table = VersionedTable(spark, f"{location}/dead_letters", JSON)

    def route_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with cached(batch_df) as validated_df:
            run_together(
                spark,
                partial(
                    categories_table.append,
                    extract_categorised_records(validated_df, "line_id", "pos"),
                    load_id,
                ),
                partial(
                    dead_letter_table.append,
                    get_unreadable_records(validated_df),
                    load_id,
                ),
            )
        categories_table.tidy()
        dead_letter_table.tidy()

    run_stream(validate_lines(lines_df), route_batch, location, trigger_interval)
    return categories_table


def append_new_reviews(
    envelopes_df: DataFrame, location: str, trigger_interval: str | None = None
) -> VersionedTable:
    """Deduplicate the reviews of valid products and append each to a ratings CSV when first seen.

    The state tracks the first and last micro-batch in which a review was seen; the review is
    new if the two are equal. Unlike `dropDuplicates`, this aggregation combines the duplicates
    of a frequently repeated review before the shuffle.
    """
    table = get_ratings_table(envelopes_df.sparkSession, location)
    new_reviews_df = (
        reviews(envelopes_df, valid_only=True)
        .withColumn("micro_batch", F.current_timestamp())
        .groupBy(*RATING_COLUMNS)
        .agg((F.min("micro_batch") == F.max("micro_batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def append_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        if table.holds(load_id):
            advance_state(batch_df)
        else:
            table.append(batch_df, load_id)
            table.tidy()

    run_stream(
        new_reviews_df,
        append_batch,
        location,
        trigger_interval,
        "update",
        LARGE_STATE_CONF,
    )
    return table


def emit_price_changes(
    envelopes_df: DataFrame, location: str, trigger_interval: str | None = None
) -> VersionedTable:
    """Append to `events` whenever a batch changes a product's current price.

    `offers` stores the latest record per product and batch, so the rest of a batch, or an entire earlier
    batch, may arrive in any later micro-batch. Events invalidated by the late data are retracted.
    """
    spark = envelopes_df.sparkSession
    events_table, offers_table = (
        VersionedTable(spark, f"{location}/{name}") for name in ("events", "offers")
    )
    offer_key = [*PRODUCT_KEY, "batch_no"]

    def process_batch(batch_df: DataFrame, load_id: LoadId) -> None:
        with (
            cached(get_latest_versions(batch_df, offer_key)) as incoming_df,
            cached(
                filter_affected_rows(
                    offers_table.read_or_empty(incoming_df.schema),
                    incoming_df,
                    PRODUCT_KEY,
                )
            ) as existing_df,
        ):
            # Write the events first: a retry can recompute them as long as `offers` is unchanged.
            events_table.amend(
                detect_price_changes(existing_df),
                detect_price_changes(
                    get_latest_versions(
                        union_by_name(existing_df, incoming_df), offer_key
                    )
                ),
                load_id,
            )
            offers_table.upsert(incoming_df, offer_key, VERSION_ORDER, load_id)
        events_table.tidy()
        offers_table.tidy()

    prices_df = get_keyed_records(envelopes_df, ["price"])
    run_stream(
        prices_df.select(*PRODUCT_KEY, *get_version_order(prices_df), "price"),
        process_batch,
        location,
        trigger_interval,
    )
    return events_table


def detect_price_changes(offers_df: DataFrame) -> DataFrame:
    """Return the price change events for `offers_df`, which must have one row per product key and batch."""
    product_window = Window.partitionBy(*PRODUCT_KEY).orderBy("batch_no")
    latest_record = F.max(F.struct(*get_version_order(offers_df), "price"))
    before, after = F.col("before"), F.col("after")
    return (
        offers_df.select(
            "batch_no",
            *PRODUCT_KEY,
            latest_record.over(
                product_window.rowsBetween(Window.unboundedPreceding, -1)
            ).alias("before"),
            latest_record.over(
                product_window.rowsBetween(Window.unboundedPreceding, 0)
            ).alias("after"),
        )
        .filter(before.isNotNull() & ~before.price.eqNullSafe(after.price))
        .select(
            "batch_no",
            *PRODUCT_KEY,
            before.price.alias("old_price"),
            after.price.alias("new_price"),
            "after.ProcessedTimestamp",
        )
    )
