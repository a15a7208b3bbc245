"""Next-product prediction for signed-in reviewers, based on their rating history.

A product's baseline popularity is its share of all stars given. For each reviewer, that share is multiplied by
their lift for the product's category or brand, whichever is higher. Lift is the reviewer's share of stars in
that segment relative to the global share. The score is the log of the result, which makes it additive, so
`recommend_unseen_products` finds the exact top k without scoring all products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.text import has_text
from lakeload.operators.joins import lookup_join
from lakeload.operators.latest import latest_per_key
from lakeload.plans.models.recommendations import SCORE_TYPE, recommend_unseen_products
from lakeload.runtime import materialize, tune_shuffle_partitions

# Smoothing prior: each reviewer gets this many extra stars, allocated according to the global distribution.
RATING_SMOOTHING_STARS = 30

_SEGMENTS_PER_PRODUCT = 3


def predict_next_products(
    submissions_df: DataFrame, per_reviewer: int = 5
) -> DataFrame:
    """Return the most likely unrated products for each `reviewer_id`, ranked by `place` starting at 1.

    Only the latest submission per reviewer and product is used, and stars outside 1 to 5 default to 3. Each product
    takes its most frequent category and brand pair; products without a category are not recommended.
    """
    valid_df = submissions_df.withColumn("id", F.trim("product_id")).filter(
        has_text(F.col("id"))
    )
    latest_df = latest_per_key(
        valid_df.dropna(subset="reviewer_id"),
        ["reviewer_id", "id"],
        ["rated_at", "rating_id"],
    )
    ratings_df = latest_df.selectExpr(
        "reviewer_id AS name", "id", "IF(stars BETWEEN 1 AND 5, stars, 3) AS stars"
    )
    with tune_shuffle_partitions(
        submissions_df.sparkSession, _SEGMENTS_PER_PRODUCT * submissions_df.count()
    ):
        seen_df = materialize(ratings_df)
        products_df = materialize(_products(valid_df, seen_df))
        product_segments_df = products_df.withColumn("shelf", _product_segments())
        reviewer_segments_df = materialize(
            _get_preferred_segments(
                lookup_join(seen_df, products_df, ["id"]), product_segments_df
            )
        )

    scored_df = product_segments_df.withColumn(
        "quality", F.log("share").cast(SCORE_TYPE)
    ).drop("share")
    recommendations_df = recommend_unseen_products(
        scored_df, reviewer_segments_df, seen_df, per_reviewer
    )
    return recommendations_df.withColumnsRenamed(
        {"name": "reviewer_id", "id": "product_id"}
    )


def _product_segments() -> Column:
    """Explode a product into its segments: its category, its brand and the null segment for the whole catalog."""
    return F.explode(
        F.expr(
            "array_distinct(array(NULL, 'category=' || category, 'brand=' || brand))"
        )
    )


def _products(submissions_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the eligible products with their `share` of total stars, using add-one smoothing."""
    attribute_counts_df = (
        submissions_df.dropna(subset="category")
        .groupBy("id", "category", "brand")
        .count()
    )
    products_df = latest_per_key(
        attribute_counts_df, ["id"], ["count", "category", "brand"]
    ).drop("count")
    star_totals_df = materialize(
        lookup_join(
            products_df,
            seen_df.groupBy("id").agg(F.sum("stars").alias("stars")),
            ["id"],
        )
    )
    smoothed_stars = F.zeroifnull("stars") + 1
    return star_totals_df.withColumn(
        "share", smoothed_stars / star_totals_df.agg(F.sum(smoothed_stars)).scalar()
    ).drop("stars")


def _get_preferred_segments(
    ratings_df: DataFrame, product_segments_df: DataFrame
) -> DataFrame:
    """Return each reviewer's null segment (`shelf`) and segments with a positive `bonus`, with their `seen` counts."""
    by_segment = ratings_df.withColumn("shelf", _product_segments()).groupBy(
        "name", "shelf"
    )
    segment_totals_df = materialize(
        by_segment.agg(F.count("*").alias("seen"), F.sum("stars").alias("stars"))
    )
    reviewer_totals_df = segment_totals_df.filter("shelf IS NULL").select(
        "name", F.col("stars").alias("all_stars")
    )
    segment_shares_df = product_segments_df.groupBy("shelf").agg(
        F.sum("share").alias("share")
    )
    lift = (F.col("stars") / F.col("share") + RATING_SMOOTHING_STARS) / (
        F.col("all_stars") + RATING_SMOOTHING_STARS
    )
    joined_df = lookup_join(
        lookup_join(segment_totals_df, reviewer_totals_df, ["name"]),
        segment_shares_df,
        ["shelf"],
        "inner",
    )
    log_lift = F.log(lift).cast(SCORE_TYPE).alias("bonus")
    return joined_df.select("name", "shelf", "seen", log_lift).filter(
        "shelf IS NULL OR bonus > 0"
    )
