"""A two-table load that can resume after a failure at any point and applies each batch exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.shape import empty_frame
from lakeload.operators.upsert import union_by_name
from lakeload.plans.catalog.cleanse import upsert_products
from lakeload.plans.products import select_catalog_columns, valid_records
from lakeload.plans.ratings.extract import ratings
from lakeload.schemas import CATALOG_COLUMNS, INT, LONG, struct
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.landing import iter_batches


class ResumableLoad:
    """Appends each batch to `ratings` and then upserts it into `products`.

    Both tables record their loaded batches in the same file that commits the rows. A batch is
    complete once committed to `products`; one committed only to `ratings` resumes at the upsert.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.ratings = VersionedTable(spark, f"{location}/ratings")
        self.products = VersionedTable(spark, f"{location}/products")

    def run(self, envelopes: DataFrame) -> list[int]:
        """Process all incomplete batches in order and return their batch numbers."""
        completed = []
        for batch_no, batch in iter_batches(envelopes):
            if not self.products.holds(LoadId.of_batch(batch_no)):
                self.append_ratings(batch_no, batch)
                self.upsert_products(batch_no, batch)
                completed.append(batch_no)
        return completed

    def append_ratings(self, batch_no: int, batch: DataFrame) -> None:
        self.ratings.append(
            ratings(batch, "batch_no", valid_only=True), LoadId.of_batch(batch_no)
        )

    def upsert_products(self, batch_no: int, batch: DataFrame) -> None:
        delivered = select_catalog_columns(
            valid_records(batch, CATALOG_COLUMNS).dropna(subset="category")
        )
        self.products.merge(
            delivered, upsert_products, LoadId.of_batch(batch_no), batch_no=batch_no
        )

    def audit(self) -> DataFrame:
        """Return each completed batch's `rating_rows` and its version's `table_rows`, counted from the data files."""
        version_counts = [
            self.products.read(version.number).agg(
                F.lit(version.properties["batch_no"]).alias("batch_no"),
                F.count("*").alias("table_rows"),
            )
            for version in self.products.history()
        ]
        stored_ratings = self.ratings.read_or_empty(struct(batch_no=INT))
        return (
            union_by_name(
                empty_frame(self.spark, struct(batch_no=INT, table_rows=LONG)),
                *version_counts,
            )
            .join(
                stored_ratings.groupBy("batch_no").agg(
                    F.count("*").alias("rating_rows")
                ),
                "batch_no",
                "left",
            )
            .select(
                "batch_no",
                F.coalesce("rating_rows", F.lit(0)).alias("rating_rows"),
                "table_rows",
            )
        )
