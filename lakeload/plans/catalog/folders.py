"""Write uncleansed products as JSON partitioned by category, along with their ratings."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.text import has_text, quoted
from lakeload.operators.upsert import delivery_wins, latest_with_ties
from lakeload.plans.catalog.changes import build_change_set
from lakeload.plans.catalog.lines import parsed_once
from lakeload.plans.products import (
    PRODUCT_KEY,
    further_fields,
    records,
    normalize_stored_records,
)
from lakeload.plans.ratings.extract import ratings, get_ratings_table
from lakeload.runtime import run_together
from lakeload.schemas import FLAT_PRODUCT_COLUMNS
from lakeload.sinks.formats import JSON
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sinks.views import publish_view
from lakeload.sources.json_files import read_lines, infer_undeclared_fields

log = logging.getLogger(__name__)


def extract_categorised_records(
    envelopes: DataFrame, *envelope_columns: str, counts: Observation | None = None
) -> DataFrame:
    """Return the records that have a category, valid or not, without their images and reviews.

    The first action on the result reports the number of dropped records to `counts` as the `left_out` metric.
    """
    fields = [*FLAT_PRODUCT_COLUMNS, *further_fields(envelopes)]
    has_category = has_text(F.col("category"))
    flattened = records(envelopes, fields).select(
        *envelope_columns, *map(quoted, fields)
    )
    if counts is not None:
        flattened = flattened.observe(
            counts, F.count_if(~has_category).alias("left_out")
        )
    return flattened.filter(has_category)


class CategoryFolders:
    """The `categories` folders, the `ratings` CSV and the `unreadable_lines` table under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.categories = VersionedTable(
            spark, f"{location}/categories", JSON, partition_by="category"
        )
        self.ratings = get_ratings_table(spark, f"{location}/ratings")
        self.unreadable_lines = VersionedTable(spark, f"{location}/unreadable_lines")

    def adopt(self, stored: DataFrame) -> None:
        """Bootstrap the category folders from externally stored rows, unless the folders already exist."""
        if self.categories.latest() is None:
            self.categories.overwrite(
                normalize_stored_records(stored, FLAT_PRODUCT_COLUMNS).drop("row_id")
            )

    def split(self, envelopes: DataFrame) -> int:
        """Overwrite the ratings and each delivered category's partition, keeping all record versions and duplicates.

        Returns the number of records dropped for having no category.
        """
        counts = Observation()
        run_together(
            self.spark,
            partial(
                self.categories.replace_partitions,
                extract_categorised_records(envelopes, counts=counts),
            ),
            partial(self.ratings.overwrite, ratings(envelopes)),
        )
        dropped_count = counts.get["left_out"]
        log.info("%d records have no category and were left out", dropped_count)
        return dropped_count

    def merge(self, envelopes: DataFrame, load: LoadId) -> None:
        """Merge an incremental batch, keeping each product's latest rows, and append its ratings.

        Each output records `load`, so a retry skips writes that are already committed.
        """
        keep_latest = partial(
            latest_with_ties, keys=PRODUCT_KEY, column="ProcessedTimestamp"
        )
        run_together(
            self.spark,
            partial(
                self.categories.merge,
                extract_categorised_records(envelopes),
                keep_latest,
                load,
            ),
            partial(self.ratings.append, ratings(envelopes), load),
        )

    def replace(self, envelopes: DataFrame, load: LoadId | None = None) -> None:
        """Apply the envelopes' change set, replacing stored rows even if they are newer."""
        self.categories.merge(
            build_change_set(envelopes),
            partial(delivery_wins, keys=PRODUCT_KEY),
            load,
            PRODUCT_KEY,
        )

    def publish(self, view: str | None) -> None:
        """Publish the current rows as the views `<view>_products` and `<view>_ratings`, if `view` is given."""
        for suffix, table in {
            "products": self.categories,
            "ratings": self.ratings,
        }.items():
            if view and table.latest():
                publish_view(table, f"{view}_{suffix}")

    @contextmanager
    def reading(
        self,
        lines: DataFrame,
        extra_fields: str = "",
        all_fields: bool = False,
        load: LoadId | None = None,
    ) -> Iterator[DataFrame]:
        """Parse JSON lines into envelopes for a `with` block, quarantining unreadable lines and counting empty ones.

        `extra_fields` is DDL for additional product fields to keep, e.g. `Finish string, Months int`. All lines are
        scanned for undeclared fields. With `all_fields` those are kept too, and the `products` key is matched
        case-insensitively; otherwise their names are logged.
        """
        declared = StructType.fromDDL(f"struct<{extra_fields}>")
        inferred = [
            field
            for field in infer_undeclared_fields(lines)
            if field.name not in declared.names
        ]
        if inferred and not all_fields:
            log.warning(
                "these delivered fields are not kept: %s",
                [field.name for field in inferred],
            )
        extra_schema = StructType([*declared, *inferred]) if all_fields else declared
        with parsed_once(
            lines,
            self.unreadable_lines,
            load,
            extra_schema,
            self.categories,
            any_case=all_fields,
        ) as parsed:
            yield parsed.envelopes


def split_files(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    extra_fields: str = "",
    all_fields: bool = False,
    view: str | None = None,
) -> int:
    """Split delivered JSON lines into category folders and return the number of records with no category."""
    folders = CategoryFolders(spark, output_location)
    with folders.reading(
        read_lines(spark, input_location), extra_fields, all_fields
    ) as envelopes:
        dropped_count = folders.split(envelopes)
    folders.publish(view)
    return dropped_count


def merge_files(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    batch_no: int,
    extra_fields: str = "",
    all_fields: bool = False,
    view: str | None = None,
) -> None:
    """Merge delivered JSON lines into the category folders, once per `batch_no`."""
    folders = CategoryFolders(spark, output_location)
    load = LoadId.of_batch(batch_no)
    with folders.reading(
        read_lines(spark, input_location, batch_no), extra_fields, all_fields, load
    ) as envelopes:
        folders.merge(envelopes, load)
    folders.publish(view)


def replace_from_files(
    spark: SparkSession,
    input_location: str,
    output_location: str,
    extra_fields: str = "",
    all_fields: bool = False,
    view: str | None = None,
) -> None:
    """Apply delivered JSON lines to the category folders as a change set. This is idempotent."""
    folders = CategoryFolders(spark, output_location)
    with folders.reading(
        read_lines(spark, input_location), extra_fields, all_fields
    ) as envelopes:
        folders.replace(envelopes)
    folders.publish(view)
