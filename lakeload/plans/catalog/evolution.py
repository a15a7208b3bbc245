"""Schema evolution for a product table: new fields in a delivery are added as columns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeload.functions.json_spelling import quote_raw_values
from lakeload.operators.shape import MAX_DELIVERED_COLUMNS, field_of
from lakeload.operators.upsert import latest_wins
from lakeload.plans.products import map_extra_columns, get_version_order
from lakeload.runtime import cached, run_together
from lakeload.schemas import EVOLVED_PRODUCT_FIELDS, PRODUCT_SCHEMA, struct
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.json_files import (
    validate_lines,
    to_envelopes,
    read_lines,
    get_unreadable_records,
)
from lakeload.sources.landing import iter_batches

DECLARED_FIELDS = StructType([*PRODUCT_SCHEMA, *EVOLVED_PRODUCT_FIELDS])

# The upsert needs these columns, whether or not a delivery populates them.
_REQUIRED_COLUMNS = ("id", "ProcessedTimestamp")


class EvolvingProducts:
    """The `products` table under a location: the latest record per id, with a column for every field seen so far.

    Fields in `declared` use their declared types, and lines with a type mismatch are quarantined in
    `unreadable_lines`. Other fields are stored as strings, so an upstream type change cannot break a load.
    """

    def __init__(
        self, spark: SparkSession, location: str, declared: StructType = DECLARED_FIELDS
    ):
        self.table = VersionedTable(spark, f"{location}/products")
        self.unreadable_lines = VersionedTable(spark, f"{location}/unreadable_lines")
        self._declared = declared

    def load(self, lines: DataFrame, load: LoadId | None = None) -> list[str]:
        """Upsert raw JSON lines as a new version and return the columns that it added."""
        return self._load_checked(self._checked(lines), load)

    def load_batches(self, lines: DataFrame) -> dict[int, list[str]]:
        """Load each `batch_no` in ascending order, and return the columns that each added."""
        batches = iter_batches(lines, self._checked(lines))
        return {
            batch_no: self._load_checked(batch, LoadId.of_batch(batch_no))
            for batch_no, batch in batches
        }

    def _checked(self, lines: DataFrame) -> DataFrame:
        """Validate lines, adding typed `products` and `as_texts` string maps that include undeclared fields."""
        quoted_json = quote_raw_values(
            F.col("body"),
            struct(products=ArrayType(self._declared)),
            unknown_as_text=True,
        )
        string_maps = F.from_json(
            quoted_json, "products array<map<string,string>>"
        ).products
        return validate_lines(lines.withColumn("as_texts", string_maps), self._declared)

    def _load_checked(self, validated: DataFrame, load: LoadId | None) -> list[str]:
        """Load validated lines. Each output records `load`, so a retry skips writes that are already committed."""
        write_quarantine = partial(
            self.unreadable_lines.append,
            get_unreadable_records(validated).drop("as_texts"),
            load,
        )
        latest = self.table.latest()
        if latest and latest.holds(load):
            write_quarantine()
            return []
        existing_columns = latest.properties["fields"] if latest else []
        with cached(validated):
            products = _extract_records_with_id(validated)
            # Run this alone to populate the cache: a concurrent job would parse the same lines on other executors.
            added_columns = self._new_fields(products, existing_columns)
            fields = [*existing_columns, *added_columns]
            delivered = self._as_columns(products, fields)
            merge = partial(
                self.table.merge,
                delivered,
                _upsert_by_id,
                load,
                keys=["id"],
                fields=fields,
                added_columns=added_columns,
            )
            run_together(validated.sparkSession, write_quarantine, merge)
        return added_columns

    def _new_fields(
        self, products: DataFrame, existing_columns: list[str]
    ) -> list[str]:
        """Return the columns to add for newly populated fields: declared ones first, then the rest by frequency."""
        declared = self._declared.names
        field_counts = (
            products.selectExpr("explode(texts) AS (name, text)")
            .filter("text IS NOT NULL")
            .groupBy("name")
            .count()
        )
        # One field over this limit is enough for `map_extra_columns` to reject the delivery.
        max_fields = len(declared) + MAX_DELIVERED_COLUMNS
        seen = [
            row.name
            for row in field_counts.orderBy(F.desc("count"), "name").take(
                max_fields + 1
            )
        ]
        typed = [name for name in declared if name in seen or name in _REQUIRED_COLUMNS]
        untyped = map_extra_columns(
            (name for name in seen if name not in declared),
            [*declared, *existing_columns],
        )
        return [
            name for name in [*typed, *untyped.values()] if name not in existing_columns
        ]

    def _as_columns(self, products: DataFrame, columns: list[str]) -> DataFrame:
        sources = {
            name: "typed" if name in self._declared.names else "texts"
            for name in columns
        }
        values = (
            F.col(source)[field_of(name)].alias(name)
            for name, source in sources.items()
        )
        return products.select(*values, *get_version_order(products))


def evolve_from_files(
    spark: SparkSession, input_location: str, output_location: str, batch_no: int
) -> list[str]:
    """Upsert delivered JSON lines with schema evolution, once per `batch_no`, and return the new columns."""
    lines = read_lines(spark, input_location, batch_no)
    return EvolvingProducts(spark, output_location).load(
        lines, LoadId.of_batch(batch_no)
    )


def _extract_records_with_id(validated: DataFrame) -> DataFrame:
    """Return each product with a non-null id as a `typed` struct and a `texts` string map of all its fields."""
    envelopes = to_envelopes(validated).withColumnsRenamed(
        {"products": "typed", "as_texts": "texts"}
    )
    order_columns = get_version_order(envelopes)
    exploded = envelopes.selectExpr(
        *order_columns, "posexplode(arrays_zip(typed, texts)) AS (pos, product)"
    )
    return exploded.selectExpr(*order_columns, "pos", "product.*").filter(
        "typed.id IS NOT NULL"
    )


def _upsert_by_id(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    return latest_wins(stored, delivered, ["id"], get_version_order(stored, delivered))
