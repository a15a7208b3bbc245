"""Per-product review aggregates and rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.ranking import top_n_per_group
from lakeload.plans.products import get_current_products, get_latest_versions, records
from lakeload.plans.ratings.extract import reviews, stars


def count_reviews(envelopes: DataFrame) -> DataFrame:
    """Deduplicate reviews and compute `reviews`, `rated_reviews` and `mean_stars` per reviewed product id."""
    return (
        reviews(envelopes)
        .distinct()
        .select("id", stars().alias("stars"))
        .groupBy("id")
        .agg(
            F.count("*").alias("reviews"),
            F.count("stars").alias("rated_reviews"),
            F.avg("stars").alias("mean_stars"),
        )
    )


def summarize_reviews(envelopes: DataFrame) -> DataFrame:
    """Return review counts and mean rating per product id, with the listed rating from its latest record."""
    latest_df = get_latest_versions(
        records(envelopes, ["id", "ProcessedTimestamp", "rating"]).dropna(subset="id"),
        ["id"],
    )
    return (
        latest_df.join(count_reviews(envelopes), "id", "left")
        .select(
            "id",
            "reviews",
            "rated_reviews",
            "mean_stars",
            F.col("rating").alias("listed_rating"),
        )
        .fillna(0, ["reviews", "rated_reviews"])
    )


def get_best_reviewed_products(
    envelopes: DataFrame, top_n: int = 10, min_rated_reviews: int = 3
) -> DataFrame:
    """Return the `top_n` current products per category by mean rating.

    Means are rounded to six decimals for ranking, so floating-point summation order does not affect the result.
    """
    review_stats_df = count_reviews(envelopes).filter(
        F.col("rated_reviews") >= min_rated_reviews
    )
    candidates_df = get_current_products(envelopes, ["title"]).join(
        review_stats_df, "id"
    )
    rank_order = [F.round("mean_stars", 6).desc(), F.desc("rated_reviews"), F.asc("id")]
    return top_n_per_group(
        candidates_df, ["category"], rank_order, top_n, "place"
    ).select("category", "place", "id", "title", "rated_reviews", "mean_stars")
