"""Tests for model accuracy on holdout data and behaviour on edge-case rows. Names are synthetic."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from lakeload.plans.models import queries
from lakeload.plans.models.next_picks import predict_next_products
from lakeload.plans.models.recommendations import recommend_unseen_products, recommend
from lakeload.plans.models.text_features import with_linear_estimate
from lakeload.plans.products import get_keyed_records, get_latest_versions
from lakeload.plans.ratings.extract import reviews, stars
from lakeload.plans.shared_sql import (
    METADATA_CTE,
    LATEST_FIRST_ORDER,
    RECORDS_CTE,
    REVIEWS_CTE,
)
from lakeload.sources.landing import read_landing_table
from tests.compare import assert_matches_sql, assert_same_rows
from tests.support import create_df

MODEL_ROWS_SQL = {
    queries.missing_price_model: f"""
        WITH {RECORDS_CTE}
        SELECT category, id, price, coalesce(price > 0 AND id[-1] IN ('3', '7'), false) AS held_out
        FROM current_products""",
    queries.review_rating_model: f"""
        WITH {RECORDS_CTE}, {REVIEWS_CTE}
        SELECT *, stars IS NOT NULL AND id[-1] IN ('3', '7') AS held_out FROM distinct_reviews""",
    queries.category_suggestion_model: f"""
        WITH {RECORDS_CTE}, {METADATA_CTE}
        SELECT id, IF(isCategoryValid, known.category, NULL) AS label,
               label IS NOT NULL AND id[-1] IN ('3', '7') AS held_out
        FROM records LEFT JOIN known ON known.category = records.category
        WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER}) = 1""",
}


def root_mean_square(errors):
    return math.sqrt(mean(error**2 for error in errors))


def split(rows):
    return [row for row in rows if not row.held_out], [
        row for row in rows if row.held_out
    ]


def test_category_model_beats_majority_class_baseline(spark, tables):
    training, held_out = split(
        queries.category_suggestion_model(spark, f"{tables}/sf0.1").dropna().collect()
    )
    ((majority_label, _),) = Counter(row.label for row in training).most_common(1)
    accuracy = mean(row.suggested_category == row.label for row in held_out)
    assert accuracy >= mean(row.label == majority_label for row in held_out) + 0.4


def test_rating_model_beats_mean_baseline(spark, tables):
    predictions_df = queries.review_rating_model(spark, f"{tables}/sf0.01")
    training, held_out = split(predictions_df.dropna(subset="stars").collect())
    mean_rating = mean(row.stars for row in training)
    rmse = root_mean_square(row.predicted_stars - row.stars for row in held_out)
    assert rmse <= 0.8 * root_mean_square(mean_rating - row.stars for row in held_out)


def test_price_model_beats_category_median_baseline(spark, tables):
    training, held_out = split(
        queries.missing_price_model(spark, f"{tables}/sf0.1")
        .filter("price > 0")
        .collect()
    )
    prices_by_category = defaultdict(list)
    for row in training:
        prices_by_category[row.category].append(row.price)
    medians = {
        category: median(prices) for category, prices in prices_by_category.items()
    }
    model_error = median(
        abs(math.log(row.predicted_price / row.price)) for row in held_out
    )
    baseline_error = median(
        abs(math.log(medians[row.category] / row.price))
        for row in held_out
        if row.category in medians
    )
    assert model_error <= 0.9 * baseline_error


def test_category_model_predicts_known_labels_for_edge_case_products(
    spark, odd_landing
):
    rows = queries.category_suggestion_model(spark, odd_landing).collect()
    training_labels = {row.label for row in rows if not row.held_out} - {None}
    assert len(rows) == len({row.id for row in rows})
    assert all(
        row.suggested_category in training_labels and 0 <= row.confidence <= 1
        for row in rows
    )


def test_edge_case_review_predictions_are_in_range_and_depend_only_on_text(
    spark, odd_landing
):
    rows = queries.review_rating_model(spark, odd_landing).collect()
    predictions = {(row.content, row.title): row.predicted_stars for row in rows}
    assert all(
        1 <= row.predicted_stars == predictions[row.content, row.title] <= 5
        for row in rows
    )


def test_price_model_predicts_positive_prices_for_edge_case_products(
    spark, odd_landing
):
    assert all(
        0 < row.predicted_price < math.inf
        for row in queries.missing_price_model(spark, odd_landing).collect()
    )


@pytest.mark.parametrize(
    ("examples", "expected"),
    [
        ([], None),
        ([([], 2.0), ([], 4.0)], 3.0),
        ([(["a"], 2.0)], 2.0),
        ([(["a"], 2.0), (["a"], 4.0)], 3.0),
    ],
    ids=["none", "no words", "one", "equal words"],
)
def test_uninformative_features_predict_the_label_mean(spark, examples, expected):
    input_df = create_df(
        spark, [*examples, (["unseen"], None)], "tokens array<string>, known double"
    )
    estimates = {
        row.estimate for row in with_linear_estimate(input_df, F.col("known")).collect()
    }
    assert list(estimates) == [pytest.approx(expected)]


@pytest.mark.parametrize("query", MODEL_ROWS_SQL, ids=lambda query: query.__name__)
def test_model_rows_labels_and_holdout_flags_match_reference_sql(
    spark, odd_landing, query
):
    result_df = query(spark, odd_landing).drop(
        "predicted_price", "predicted_stars", "suggested_category", "confidence"
    )
    assert_matches_sql(result_df, MODEL_ROWS_SQL[query], odd_landing)


def test_linear_estimate_distinguishes_high_cardinality_tokens(spark):
    brand = F.col("id") % 3_000
    input_df = spark.range(18_000).select(
        F.array(F.format_string("brand=%d", brand)).alias("tokens"),
        brand.alias("known"),
    )
    predictions_df = with_linear_estimate(input_df, F.col("known").cast("double"))
    distinct_count, correlation = predictions_df.agg(
        F.count_distinct("estimate"), F.corr("estimate", "known")
    ).first()
    assert distinct_count > 2_950 and correlation > 0.99


def test_scores_correlate_with_holdout_ratings_better_than_popularity_baseline(
    spark, tables
):
    feed_df = read_landing_table(spark, f"{tables}/sf0.01", "product_feed")
    ratings_df = (
        reviews(feed_df)
        .distinct()
        .select("name", "id", stars().alias("stars"))
        .dropna()
    )
    is_held_out = F.pmod(F.hash("name", "id"), F.lit(5)) == 0
    training_df = ratings_df.filter(~is_held_out)
    products_df = get_latest_versions(get_keyed_records(feed_df, ["title"]), ["id"])
    scores_df = recommend(training_df, products_df, per_reviewer=products_df.count())
    eval_df = (
        ratings_df.filter(is_held_out)
        .join(scores_df, ["name", "id"])
        .join(training_df.groupBy("id").count(), "id", "left")
    )
    score_corr, popularity_corr = eval_df.agg(
        F.corr("score", "stars"), F.corr(F.zeroifnull("count"), "stars")
    ).first()
    assert score_corr > abs(popularity_corr) + 0.2


def test_signed_in_recommendations_get_twice_the_hits_of_popularity_baseline(
    spark, tables
):
    ratings_df = read_landing_table(
        spark, f"{tables}/sf0.1", "reviewer_ratings"
    ).withColumn("product_id", F.trim("product_id"))
    key_cols = ["reviewer_id", "product_id"]
    is_held_out = F.pmod(F.hash(*key_cols), F.lit(5)) == 0
    training, held_out = (
        set(ratings_df.filter(condition).select(key_cols).dropna().collect())
        for condition in (~is_held_out, is_held_out)
    )
    recommended = set(
        predict_next_products(ratings_df.filter(~is_held_out))
        .select(key_cols)
        .collect()
    )

    popular_products = [
        product
        for product, _ in Counter(
            product for _, product in training if product
        ).most_common(50)
    ]
    baseline = {
        (reviewer, product)
        for reviewer in dict(training)
        for product in [
            product
            for product in popular_products
            if (reviewer, product) not in training
        ][:5]
    }
    assert len(recommended & held_out) >= 2 * len(baseline & held_out) > 0
    assert len({product for _, product in recommended}) > 500


class SyntheticRatings:
    """Synthetic ratings built from product quality plus a bonus for each reviewer's preferred category."""

    def __init__(self, spark):
        rng = random.Random(1)
        quality = {f"p{index}": rng.uniform(2, 3.5) for index in range(60)}
        category = {product: "abc"[index % 3] for index, product in enumerate(quality)}
        ratings = [
            (
                f"person {index}",
                product,
                quality[product] + 1.5 * (category[product] == "abc"[index % 3]),
            )
            for index in range(40)
            for product in rng.sample(sorted(quality), 40)
        ]
        self.held_out = ratings[::5]
        self.known = sorted(set(ratings) - set(self.held_out))
        self.known += [("has seen all", product, None) for product in quality] + [
            ("new", "withdrawn", 5.0)
        ]
        self._rated = create_df(
            spark, self.known, "name string, id string, stars double"
        )
        self._products = create_df(
            spark, category.items(), "id string, category string, title string"
        )

    def recommend(self, places):
        return recommend(self._rated, self._products, places).collect()


def test_recommend_returns_top_n_and_scores_predict_holdout_ratings(spark):
    dataset = SyntheticRatings(spark)
    all_recommendations = dataset.recommend(places=60)
    scores = {(row.name, row.id): row.score for row in all_recommendations}
    assert len(scores) == 42 * 60 - (len(dataset.known) - 1)
    assert not any((name, product) in scores for name, product, _ in dataset.known)
    assert_same_rows(
        dataset.recommend(places=3),
        [row for row in all_recommendations if row.place <= 3],
    )

    mean_rating = mean(rating for _, _, rating in dataset.held_out)
    rmse = root_mean_square(
        scores[name, product] - rating for name, product, rating in dataset.held_out
    )
    assert rmse <= 0.6 * root_mean_square(
        mean_rating - rating for _, _, rating in dataset.held_out
    )


@pytest.mark.parametrize("places", [1, 4])
def test_top_unseen_products_are_exact_with_ties_and_small_candidate_pools(
    spark, places
):
    rng = random.Random(2)
    quality = {f"p{index}": rng.randrange(6) for index in range(40)}
    pools = {None: set(quality)} | {
        f"shelf {size}": set(rng.sample(sorted(quality), size)) for size in range(1, 16)
    }
    seen = {name: set(rng.sample(sorted(quality), name % 41)) for name in range(120)}
    bonuses = {
        name: {pool: rng.randrange(5) for pool in [None, *rng.sample(list(pools), 4)]}
        for name in seen
    }

    expected = []
    for name, bonus_by_pool in bonuses.items():
        scores = {
            product: quality[product]
            + max(
                bonus for pool, bonus in bonus_by_pool.items() if product in pools[pool]
            )
            for product in sorted(quality.keys() - seen[name])
        }
        top_products = sorted(scores, key=scores.get, reverse=True)[:places]
        expected += [
            (name, rank, product, scores[product])
            for rank, product in enumerate(top_products, 1)
        ]

    candidate_rows = [
        (product, pool, quality[product]) for pool in pools for product in pools[pool]
    ]
    reviewer_pool_rows = [
        (name, pool, len(seen[name] & pools[pool]), bonus)
        for name, bonus_by_pool in bonuses.items()
        for pool, bonus in bonus_by_pool.items()
    ]
    result_df = recommend_unseen_products(
        create_df(spark, candidate_rows, "id string, shelf string, quality long"),
        create_df(
            spark, reviewer_pool_rows, "name long, shelf string, seen long, bonus long"
        ),
        create_df(
            spark,
            [(name, product) for name in seen for product in seen[name]],
            "name long, id string",
        ),
        places,
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_product_without_category_is_recommended_only_once(spark):
    ratings_df = create_df(
        spark, [("someone", "p0", 4.0)], "name string, id string, stars double"
    )
    products_df = create_df(
        spark,
        [(f"p{index}",) for index in range(8)],
        "id string, category string, title string",
    )
    assert sorted(
        row.id for row in recommend(ratings_df, products_df, 3).collect()
    ) == ["p1", "p2", "p3"]


def test_every_reviewer_in_edge_case_feed_gets_unseen_products(spark, odd_landing):
    seen = {
        (row.name, row.id)
        for row in reviews(
            read_landing_table(spark, odd_landing, "product_feed")
        ).collect()
    }
    rows = queries.reviewer_recommendations(spark, odd_landing).collect()
    assert Counter(row.name for row in rows) == {
        name: 5 for name, _ in seen if name is not None
    }
    assert not seen & {(row.name, row.id) for row in rows}


def test_signed_in_reviewers_with_edge_case_ratings_get_unrated_products(
    spark, odd_landing
):
    ratings = read_landing_table(spark, odd_landing, "reviewer_ratings").collect()
    rated = {
        (row.reviewer_id, row.product_id.strip()) for row in ratings if row.product_id
    }
    rows = queries.signed_in_recommendations(spark, odd_landing).collect()
    assert Counter(row.reviewer_id for row in rows) == {
        reviewer: 5 for reviewer, _ in rated if reviewer is not None
    }
    assert not rated & {(row.reviewer_id, row.product_id) for row in rows}
