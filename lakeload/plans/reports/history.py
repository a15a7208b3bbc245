"""History that upserts overwrite: past prices, point-in-time catalog snapshots and previous categories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import timestamp_ntz_literal
from lakeload.operators.joins import lookup_join
from lakeload.operators.periods import value_periods
from lakeload.plans.products import (
    PRODUCT_KEY,
    get_current_products,
    get_latest_versions,
    get_timestamped_records,
    get_version_order,
)


def build_price_history(envelopes: DataFrame) -> DataFrame:
    """Build each product's price validity intervals (SCD Type 2). Late-arriving records are ordered by event time."""
    prices_df = get_latest_versions(
        get_timestamped_records(envelopes, ["price"]), [*PRODUCT_KEY, "processed_at"]
    )
    return value_periods(
        prices_df, PRODUCT_KEY, "processed_at", "price"
    ).withColumnRenamed("points", "versions")


def get_catalog_as_of(envelopes: DataFrame, as_of: datetime) -> DataFrame:
    """Return the catalog snapshot at `as_of`. The `known_` columns use only records that had arrived by then."""
    cutoff = timestamp_ntz_literal(as_of)
    history_df = get_timestamped_records(
        envelopes, ["title", "price", "inStock"]
    ).filter(F.col("processed_at") <= cutoff)
    version_order = get_version_order(history_df)
    return (
        history_df.groupBy(*PRODUCT_KEY)
        .agg(
            F.max(F.struct(*version_order, "title", "price", "inStock")).alias(
                "actual"
            ),
            F.max(
                F.when(F.col("arrived_at") <= cutoff, F.struct(*version_order, "price"))
            ).alias("known"),
        )
        .select(
            *PRODUCT_KEY,
            "actual.ProcessedTimestamp",
            "actual.title",
            "actual.price",
            "actual.inStock",
            F.col("known.ProcessedTimestamp").alias("known_timestamp"),
            F.col("known.price").alias("known_price"),
        )
    )


def find_stale_category_rows(envelopes: DataFrame) -> DataFrame:
    """Find rows whose category differs from the product's latest category."""
    current_df = get_current_products(envelopes)
    latest_categories_df = get_latest_versions(current_df, ["id"]).select(
        "id",
        F.col("category").alias("home_category"),
        F.col("ProcessedTimestamp").alias("home_seen"),
    )
    categories_df = current_df.select(
        "id", "category", F.col("ProcessedTimestamp").alias("last_seen")
    )
    return lookup_join(categories_df, latest_categories_df, ["id"], "inner").filter(
        "category != home_category"
    )
