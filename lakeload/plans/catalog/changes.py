"""Apply deliveries to stored products, either as full-row replacements or as partial updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import has_text, quoted
from lakeload.operators.joins import anti_join
from lakeload.operators.latest import rows_at_max
from lakeload.operators.upsert import delivery_wins, merge_latest_non_null
from lakeload.plans.products import (
    PRODUCT_KEY,
    further_fields,
    get_keyed_records,
    records,
    normalize_stored_records,
    get_version_order,
)
from lakeload.runtime import stage_as_parquet
from lakeload.schemas import FLAT_PRODUCT_COLUMNS

CHANGE_COLUMNS = (*FLAT_PRODUCT_COLUMNS, "imgs")
PATCHED_COLUMNS = (
    "ProcessedTimestamp",
    "title",
    "specs",
    "Brand",
    "price",
    "inStock",
    "eta",
    "rating",
    "popular",
)


def build_change_set(envelopes: DataFrame) -> DataFrame:
    """Select the latest records per id across categories, keeping ties, then drop those without a category.

    The result is staged as Parquet because applying it reads it twice: once for keys and once for rows.
    """
    fields = [*CHANGE_COLUMNS, *further_fields(envelopes)]
    records_with_id = (
        records(envelopes, fields).dropna(subset="id").select(*map(quoted, fields))
    )
    return stage_as_parquet(
        rows_at_max(records_with_id, ["id"], "ProcessedTimestamp").filter(
            has_text(F.col("category"))
        ),
        "changes",
    )


def new_products(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the inserts: changes whose (category, id) key is not in `stored`."""
    return anti_join(changes, stored, PRODUCT_KEY)


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` by category and id, replacing stored rows even if they are newer."""
    return delivery_wins(
        normalize_stored_records(stored, CHANGE_COLUMNS).drop("row_id"),
        changes,
        PRODUCT_KEY,
    )


def patch_products(stored: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Upsert valid records column by column, so that a null does not overwrite an existing value."""
    existing = normalize_stored_records(
        stored, [*PRODUCT_KEY, "isCategoryValid", *PATCHED_COLUMNS]
    )
    existing = existing.filter("isCategoryValid").dropna(subset=PRODUCT_KEY)
    delivered = get_keyed_records(envelopes, PATCHED_COLUMNS)
    return merge_latest_non_null(
        existing,
        delivered,
        PRODUCT_KEY,
        get_version_order(existing, delivered),
        PATCHED_COLUMNS,
    )
