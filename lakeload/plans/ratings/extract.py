"""Ratings extract: one CSV row per review, with its product id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators.joins import anti_join
from lakeload.operators.shape import unnest
from lakeload.plans.products import records, valid_records
from lakeload.runtime import materialize
from lakeload.schemas import REVIEW_FIELDS
from lakeload.sinks.formats import CSV
from lakeload.sinks.table import Version, VersionedTable

RATING_COLUMNS = ("id", *REVIEW_FIELDS)


def get_ratings_table(spark: SparkSession, location: str) -> VersionedTable:
    """Return the ratings table at `location`, stored as CSV with a header. Any text round-trips unchanged."""
    return VersionedTable(spark, location, CSV)


def ratings(
    envelopes: DataFrame, *envelope_columns: str, valid_only: bool = False
) -> DataFrame:
    """Explode records into one row per review. Records without reviews get a placeholder with null review fields."""
    products_df = (valid_records if valid_only else records)(
        envelopes, ["id", "reviews"]
    )
    reviews_df = unnest(
        products_df, "reviews", REVIEW_FIELDS, position="review_pos", keep_empty=True
    )
    return reviews_df.select(*RATING_COLUMNS, *envelope_columns)


def is_review() -> Column:
    """Return a predicate that is false for the placeholder rows produced by `ratings`."""
    return F.coalesce(*REVIEW_FIELDS).isNotNull()


def reviews(envelopes: DataFrame, valid_only: bool = False) -> DataFrame:
    """Return reviews with a non-null product id, excluding placeholders and keeping duplicates."""
    return ratings(envelopes, valid_only=valid_only).filter(
        F.col("id").isNotNull() & is_review()
    )


def stars() -> Column:
    """Parse a review's `rating`, returning null unless it is a plain decimal (e.g. 4 or 4.5) from 1 to 5."""
    rating_text = F.trim("rating")
    rating_value = F.when(
        rating_text.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), rating_text.try_cast("double")
    )
    return F.when(rating_value.between(1, 5), rating_value)


def compact_ratings(ratings_df: DataFrame, target: VersionedTable) -> Version:
    """Overwrite `target` with deduplicated ratings, each with its occurrence count and first and last `batch_no`.

    Every version of a product repeats its earlier reviews, so an appended extract is mostly duplicates.
    Placeholder rows are kept only for products with no reviews.
    """
    # Checkpoint instead of caching: a cache keeps every shuffle partition, however small, and each becomes a file.
    deduplicated_df = materialize(
        ratings_df.dropna(subset="id")
        .groupBy(*RATING_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("batch_no").alias("first_batch"),
            F.max("batch_no").alias("last_batch"),
        )
    )
    reviews_df = deduplicated_df.filter(is_review())
    unreviewed_df = anti_join(deduplicated_df.filter(~is_review()), reviews_df, ["id"])
    return target.overwrite(reviews_df.unionByName(unreviewed_df))
