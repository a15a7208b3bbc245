"""Top-k product recommendations without scoring every reviewer-product pair.

A predicted rating is the sum of three smoothed means:

    quality    the product's mean rating across all reviewers
    leniency   the reviewer's bias across all their ratings
    taste      the reviewer's affinity for the product's category, if they rate it above their baseline

Products within a category therefore rank the same for every reviewer. A reviewer's top k unseen products
are among the first k + seen of a category with positive affinity, or the first k + seen of the whole
catalog. Scoring only these candidates gives the exact top k, at a cost proportional to the number of ratings.

The `shelf` column identifies a product segment, such as a category or the whole catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.operators.joins import lookup_join, anti_join
from lakeload.operators.ranking import top_n_per_group, number_rows
from lakeload.runtime import materialize, tune_shuffle_partitions

# Pseudo-count that shrinks each mean towards its prior, equivalent to this many extra ratings.
RATING_SMOOTHING = 5

# Scores are fixed-point so that ties are deterministic across runs and are broken by id.
SCORE_TYPE = "decimal(12,6)"
_RANKS_PER_ROW = 1024


def recommend(
    ratings_df: DataFrame, products_df: DataFrame, per_reviewer: int = 5
) -> DataFrame:
    """Return the top unreviewed products for each reviewer `name`, ranked by `place` starting at 1.

    `ratings_df` has `name`, `id` and `stars` (null for reviews without a rating). `products_df` has one row
    per eligible product, with `id`, `category` and `title`.
    """
    seen_df = materialize(
        ratings_df.dropna(subset=["name", "id"])
        .groupBy("name", "id")
        .agg(F.avg("stars").alias("stars"))
    )
    quality_df = materialize(compute_product_quality(seen_df, products_df))
    preferences_df = materialize(compute_reviewer_preferences(seen_df, quality_df))

    # Treat the whole catalog as an extra segment with a null key.
    product_segments_df = quality_df.withColumn(
        "shelf", F.explode(F.array_distinct(F.array("category", F.lit(None))))
    )
    reviewer_segments_df = preferences_df.filter(
        "shelf IS NULL OR taste > 0"
    ).withColumn("bonus", F.col("leniency") + F.col("taste"))
    return recommend_unseen_products(
        product_segments_df, reviewer_segments_df, seen_df, per_reviewer
    )


def recommend_unseen_products(
    product_segments_df: DataFrame,
    reviewer_segments_df: DataFrame,
    seen_df: DataFrame,
    per_reviewer: int,
) -> DataFrame:
    """Return each reviewer's top unseen products by `score`: product `quality` plus its highest segment `bonus`.

    `product_segments_df` has one row per product `id` and `shelf`; its extra columns are passed through.
    `reviewer_segments_df` has one row per `name` and `shelf`, with the number of products `seen` in that segment.
    `seen_df` lists those products by `name` and `id`.
    """
    product_columns = product_segments_df.drop("shelf", "quality").columns
    depths_df = reviewer_segments_df.select(
        "name", "shelf", "bonus", (F.col("seen") + per_reviewer).alias("depth")
    )
    (candidate_count,) = depths_df.agg(F.zeroifnull(F.sum("depth"))).first()
    with tune_shuffle_partitions(
        product_segments_df.sparkSession, candidate_count + product_segments_df.count()
    ):
        ranked_df = materialize(
            number_rows(
                product_segments_df, ["shelf"], [F.desc("quality"), F.asc("id")], "rank"
            )
        )
        candidate_ranks_df = _explode_ranks(
            _select_candidate_segments(depths_df, ranked_df), F.col("depth")
        )
        candidates_df = lookup_join(
            candidate_ranks_df, ranked_df, ["shelf", "rank"], "inner"
        ).filter(_can_reach_score_threshold("quality"))
        scored_df = (
            anti_join(candidates_df, seen_df, ["name", "id"])
            .groupBy("name", *product_columns)
            .agg(F.max(F.col("quality") + F.col("bonus")).alias("score"))
        )
        top_k_df = top_n_per_group(
            scored_df, ["name"], [F.desc("score"), F.asc("id")], per_reviewer, "place"
        )
        return materialize(
            top_k_df.select(
                "name", "place", *product_columns, F.col("score").cast("double")
            )
        )


def compute_product_quality(seen_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Compute each product's smoothed mean rating as `quality`; unrated products get the global mean."""
    global_mean = F.coalesce(seen_df.agg(F.avg("stars")).scalar(), F.lit(3.0))
    totals_df = seen_df.groupBy("id").agg(
        F.sum("stars").alias("total"), F.count("stars").alias("rated")
    )
    quality = (F.col("total") + RATING_SMOOTHING * global_mean) / (
        F.col("rated") + RATING_SMOOTHING
    )
    return (
        products_df.join(totals_df, "id", "left")
        .fillna(0, ["total", "rated"])
        .select("id", "category", "title", quality.cast(SCORE_TYPE).alias("quality"))
    )


def compute_reviewer_preferences(
    seen_df: DataFrame, quality_df: DataFrame
) -> DataFrame:
    """Compute the `seen` count, category affinity (`taste`) and reviewer bias (`leniency`) per `name` and `shelf`."""
    residual = F.col("stars") - F.col("quality")
    category_stats_df = (
        lookup_join(seen_df, quality_df.select("id", "category", "quality"), ["id"])
        .groupBy("name", F.col("category").alias("shelf"))
        .agg(
            F.count("quality").alias("seen"),
            F.count(residual).alias("rated"),
            F.coalesce(F.sum(residual), F.lit(0.0)).alias("surplus"),
        )
    )
    reviewer_bias = F.sum("surplus") / (F.sum("rated") + RATING_SMOOTHING)
    reviewer_stats_df = category_stats_df.groupBy("name").agg(
        F.sum("seen").alias("seen"), reviewer_bias.cast(SCORE_TYPE).alias("leniency")
    )
    affinity = (F.col("surplus") - F.col("rated") * F.col("leniency")) / (
        F.col("rated") + RATING_SMOOTHING
    )
    return (
        category_stats_df.dropna(subset="shelf")
        .join(reviewer_stats_df.drop("seen"), "name")
        .select(
            "name",
            "shelf",
            "seen",
            "leniency",
            F.greatest(affinity, F.lit(0)).cast(SCORE_TYPE).alias("taste"),
        )
        .unionByName(
            reviewer_stats_df.withColumn("taste", F.lit(0).cast(SCORE_TYPE)),
            allowMissingColumns=True,
        )
    )


def _select_candidate_segments(depths_df: DataFrame, ranked_df: DataFrame) -> DataFrame:
    """Prune segments that cannot contribute to a reviewer's top k, and add `floor`, a lower bound on the top-k scores.

    The first `depth` products of a segment include at least k unseen ones, so the score at that rank is a lower
    bound. The highest bound across a reviewer's segments is used. Segments shorter than `depth` provide no bound.
    """
    top_quality_df = ranked_df.filter("rank = 1").select(
        "shelf", F.col("quality").alias("top_quality")
    )
    quality_bounds_df = lookup_join(
        ranked_df.select("shelf", F.col("rank").alias("depth"), "quality"),
        top_quality_df,
        ["shelf"],
    )
    score_threshold = F.max(F.col("quality") + F.col("bonus")).over(
        Window.partitionBy("name")
    )
    thresholds_df = lookup_join(
        depths_df, quality_bounds_df, ["shelf", "depth"]
    ).withColumn("floor", score_threshold)
    return thresholds_df.filter(_can_reach_score_threshold("top_quality")).drop(
        "quality", "top_quality"
    )


def _can_reach_score_threshold(quality_column: str) -> Column:
    """Return false only if `quality_column` plus `bonus` is known to be below `floor`. Ties are broken later by id."""
    return F.coalesce(
        F.col(quality_column) + F.col("bonus") >= F.col("floor"), F.lit(True)
    )


def _explode_ranks(df: DataFrame, depth: Column) -> DataFrame:
    """Explode each row into one per `rank` from 1 to `depth`, repartitioning large ranges in chunks to avoid skew."""
    first_rank = F.col("first_rank")
    chunks_df = df.withColumn(
        "first_rank", F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_ROW)))
    )
    return chunks_df.repartition("name", "shelf", "first_rank").withColumn(
        "rank",
        F.explode(
            F.sequence(first_rank, F.least(first_rank + _RANKS_PER_ROW - 1, depth))
        ),
    )
