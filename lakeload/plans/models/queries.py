"""Entry points that train and apply the models on the data in a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans.metadata import CategoryLayout
from lakeload.plans.models.next_picks import predict_next_products
from lakeload.plans.models.recommendations import recommend
from lakeload.plans.models.repairs import (
    estimate_prices,
    estimate_stars,
    suggest_categories,
)
from lakeload.plans.products import get_keyed_records, get_latest_versions
from lakeload.plans.ratings.extract import reviews, stars
from lakeload.sources.landing import read_landing_table


def category_suggestion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for each product, so that products dropped by cleansing can be repaired."""
    layout = CategoryLayout.from_files(
        read_landing_table(spark, data_dir, "category_metadata")
    )
    return suggest_categories(
        read_landing_table(spark, data_dir, "product_feed"), layout
    )


def review_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a star rating for each review, including those with a missing or unparseable rating."""
    return estimate_stars(read_landing_table(spark, data_dir, "product_feed"))


def missing_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for each current product, including those with a missing or non-positive price."""
    return estimate_prices(read_landing_table(spark, data_dir, "product_feed"))


def reviewer_recommendations(
    spark: SparkSession, data_dir: str, per_reviewer: int = 5
) -> DataFrame:
    """Recommend to each reviewer the highest-scoring current products that they have not reviewed."""
    feed_df = read_landing_table(spark, data_dir, "product_feed")
    ratings_df = (
        reviews(feed_df).distinct().select("name", "id", stars().alias("stars"))
    )
    return recommend(
        ratings_df,
        get_latest_versions(get_keyed_records(feed_df, ["title"]), ["id"]),
        per_reviewer,
    )


def signed_in_recommendations(
    spark: SparkSession, data_dir: str, per_reviewer: int = 5
) -> DataFrame:
    """Recommend unrated products to each signed-in reviewer based on their preferred categories and brands."""
    return predict_next_products(
        read_landing_table(spark, data_dir, "reviewer_ratings"), per_reviewer
    )
