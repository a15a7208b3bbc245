"""The main job: cleanse a product delivery and upsert it into one table per category."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import quoted
from lakeload.operators.shape import field_of
from lakeload.operators.upsert import latest_wins
from lakeload.plans.catalog.lines import parsed_once
from lakeload.plans.metadata import CategoryLayout
from lakeload.plans.products import (
    PRODUCT_KEY,
    select_catalog_columns,
    further_fields,
    build_product_schema,
    valid_records,
    get_version_order,
)
from lakeload.plans.ratings.extract import ratings, get_ratings_table
from lakeload.runtime import run_together
from lakeload.schemas import ATTRIBUTE_COLUMNS, CATALOG_COLUMNS, FIXED_COLUMNS
from lakeload.sinks.table import LoadId, Version, VersionedTable
from lakeload.sources.json_files import read_lines, read_objects

log = logging.getLogger(__name__)


def cleanse_records(
    envelopes: DataFrame, layout: CategoryLayout, fill_popular: bool = True
) -> DataFrame:
    """Return the valid records of known categories, each with only the attributes of its category.

    With `fill_popular`, a null `popular` defaults to False.
    """
    extra_fields = further_fields(envelopes)
    valid = valid_records(envelopes, [*CATALOG_COLUMNS, *extra_fields])
    products = select_catalog_columns(
        layout.shape(valid, [*ATTRIBUTE_COLUMNS, *extra_fields]), extra_fields
    )
    return products.fillna({"popular": False}) if fill_popular else products


def unknown_categories(envelopes: DataFrame, layout: CategoryLayout) -> DataFrame:
    """Return the categories missing from the metadata, with the number of valid `records` dropped for each."""
    dropped = valid_records(envelopes, ["category"]).filter(
        ~layout.knows(F.col("category"))
    )
    return dropped.groupBy("category").agg(F.count("*").alias("records"))


def upsert_products(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Keep the latest version per category and id. A product that changes category stays in both."""
    return latest_wins(
        stored, delivered, PRODUCT_KEY, get_version_order(stored, delivered)
    )


class Catalog:
    """The output tables of the cleansing job under one location.

    categories           the category tables
    ratings              the reviews of the last load's valid records, as CSV
    unknown_categories   the last load's categories that are missing from the metadata
    unreadable_lines     the lines from all loads that could not be parsed as envelopes

    The category tables are the partitions of one versioned table. A load therefore takes a fixed number
    of passes regardless of the category count, rewrites only the affected partitions, and commits
    them atomically.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.categories = VersionedTable(
            spark, f"{location}/categories", partition_by="category"
        )
        self.ratings = get_ratings_table(spark, f"{location}/ratings")
        self.unknown_categories = VersionedTable(
            spark, f"{location}/unknown_categories"
        )
        self.unreadable_lines = VersionedTable(spark, f"{location}/unreadable_lines")

    def load(
        self,
        envelopes: DataFrame,
        layout: CategoryLayout,
        load: LoadId | None = None,
        fill_popular: bool = True,
    ) -> Version:
        """Load parsed envelopes. Each output reads only the fields it needs, so the writes run concurrently."""
        products = cleanse_records(envelopes, layout, fill_popular)
        attributes = self._widened(layout)
        version, _, _ = run_together(
            envelopes.sparkSession,
            partial(
                self.categories.merge,
                products,
                upsert_products,
                load,
                PRODUCT_KEY,
                attributes=attributes,
            ),
            lambda: self.ratings.overwrite(ratings(envelopes, valid_only=True), load),
            lambda: self.unknown_categories.overwrite(
                unknown_categories(envelopes, layout), load
            ),
        )
        return version

    def load_lines(
        self,
        lines: DataFrame,
        layout: CategoryLayout,
        load: LoadId | None = None,
        fill_popular: bool = True,
    ) -> int:
        """Load raw JSON lines and return the number quarantined as unreadable.

        An attribute defined only in the metadata is read as a string, so adding one needs no code change.
        """
        with parsed_once(
            lines,
            self.unreadable_lines,
            load,
            layout.further_attributes(),
            self.categories,
        ) as parsed:
            self.load(parsed.envelopes, layout, load, fill_popular)
        return parsed.set_aside

    def read(self) -> DataFrame:
        """Read the union of all category tables. A declared attribute is null for categories that lack it."""
        return self.categories.read_or_empty(
            build_product_schema(CATALOG_COLUMNS)
        ).select(*CATALOG_COLUMNS)

    def read_category(self, category: str) -> DataFrame:
        """Read one category's table: the fixed columns and its own attributes."""
        allowed = self.attributes()[category]
        stored = self.categories.read_partition(category)
        attributes = [
            name
            for name in stored.columns
            if name not in (*FIXED_COLUMNS, *get_version_order(stored))
        ]
        return stored.select(
            *FIXED_COLUMNS,
            *(quoted(name) for name in attributes if field_of(name) in allowed),
        )

    def attributes(self) -> dict[str, list[str]]:
        """Return the attribute columns of each category that has a table."""
        latest = self.categories.latest()
        return latest.properties["attributes"] if latest else {}

    def next_batch(self) -> int:
        """Return a batch number higher than any committed to an output, including by a partially failed load."""
        outputs = (
            self.categories,
            self.ratings,
            self.unknown_categories,
            self.unreadable_lines,
        )
        return max(output.last_batch() for output in outputs) + 1

    def _widened(self, layout: CategoryLayout) -> dict[str, list[str]]:
        """Merge the layout's attributes with the stored ones, so columns from earlier loads are retained."""
        stored = self.attributes()
        return stored | {
            category: sorted({*columns, *stored.get(category, ())})
            for category, columns in layout.attributes.items()
        }


def cleanse_files(
    spark: SparkSession,
    input_location: str,
    metadata_location: str,
    output_location: str,
    batch_no: int | None = None,
    fill_popular: bool = True,
) -> Catalog:
    """Load JSON lines from a file, folder or glob, using the category layout from a metadata file or folder.

    A delivery with a `batch_no` is loaded at most once. One without is assigned the next batch number.
    """
    catalog = Catalog(spark, output_location)
    layout = CategoryLayout.from_files(read_objects(spark, metadata_location))
    if not layout.attributes:
        # Otherwise the load would drop every record and still mark the batch as loaded.
        raise ValueError(f"{metadata_location} describes no category")
    if batch_no is None:
        batch_no = catalog.next_batch()
    lines = read_lines(spark, input_location, batch_no)
    catalog.load_lines(lines, layout, LoadId.of_batch(batch_no), fill_popular)
    if unknown_count := catalog.unknown_categories.read().count():
        log.warning(
            "the metadata lacks %d categories, see %s",
            unknown_count,
            catalog.unknown_categories.folder.location,
        )
    return catalog
