"""Compare sketch estimates with exact results, including on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from lakeload.plans.feed import queries
from lakeload.plans.feed.sketches import (
    QUANTILES,
    estimate_distinct_counts,
    find_hot_keys,
    estimate_price_quantiles,
)
from lakeload.plans.shared_sql import RECORDS_CTE
from tests.compare import run_sql

LARGE_ROW_COUNT = 200_000

EXACT_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT category, batch_no, count(*), count(DISTINCT id),
       len(list_distinct(flatten(list(list_transform(coalesce(reviews, []), lambda review: review.name)))))
FROM records WHERE category IS NOT NULL GROUP BY GROUPING SETS ((category, batch_no), (category))
"""

SORTED_PRICES_SQL = f"""
WITH {RECORDS_CTE}
SELECT category, batch_no, list(price ORDER BY price) FROM records
WHERE isCategoryValid AND category IS NOT NULL AND price IS NOT NULL GROUP BY ALL
"""

KEY_COUNTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT source, id, count(*), sum(count(*)) OVER (PARTITION BY source)
FROM (SELECT 'product' AS source, id FROM records UNION ALL SELECT 'customer', customer_id FROM customer_drops)
WHERE id IS NOT NULL GROUP BY source, id
"""


@pytest.fixture(params=["sample_landing", "odd_landing"])
def landing(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_feed(spark):
    """Return `LARGE_ROW_COUNT` products in one category, priced from 0 up, with half as many distinct reviewers."""
    review_sql = "named_struct('name', string(id div 2))"
    fields_sql = f"'category', 'a', 'id', string(id), 'isCategoryValid', true, 'price', id, 'reviews', array({review_sql})"
    return spark.range(LARGE_ROW_COUNT).selectExpr(
        "1 AS batch_no", f"array(named_struct({fields_sql})) AS products"
    )


def index_by_key(rows):
    return {tuple(row[:2]): row[2:] for row in rows}


def test_distinct_count_estimates_are_within_tolerance(spark, landing):
    exact = index_by_key(run_sql(EXACT_COUNTS_SQL, landing)[1])
    estimated = index_by_key(queries.feed_distinct_estimates(spark, landing).collect())
    assert estimated.keys() == exact.keys()
    for key, (record_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == record_count
        for estimate, count in zip(estimated[key][1:], distinct_counts):
            assert abs(estimate - count) <= (max(2, 0.05 * count) if count else 0)


def test_quantiles_are_observed_prices_within_rank_tolerance(spark, landing):
    exact = index_by_key(run_sql(SORTED_PRICES_SQL, landing)[1])
    estimated = queries.category_price_quantiles(spark, landing).collect()
    assert index_by_key(estimated).keys() == exact.keys()
    for row in estimated:
        (prices,) = exact[row.category, row.batch_no]
        assert (row.prices, row.min_price, row.max_price) == (
            len(prices),
            prices[0],
            prices[-1],
        )
        tolerance = 0.01 * len(prices) + 1
        for name, probability in QUANTILES.items():
            min_rank = bisect_left(prices, row[name]) + 1
            max_rank = bisect_right(prices, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(prices)
                <= max_rank + tolerance
            )


def test_hot_upsert_keys_match_exact_counts_within_tolerance(spark, landing):
    exact = index_by_key(run_sql(KEY_COUNTS_SQL, landing)[1])
    hot_keys = index_by_key(queries.hot_upsert_keys(spark, landing).collect())
    assert hot_keys.keys() >= {
        key for key, (count, total) in exact.items() if count >= 0.01 * total
    }
    for key, (estimate, total_rows) in hot_keys.items():
        count, total = exact[key]
        assert (
            total_rows == total
            and count >= 0.005 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_estimates_stay_within_tolerance_beyond_sketch_capacity(large_feed):
    for row in estimate_distinct_counts(large_feed).collect():
        assert (row.approx_products, row.approx_reviewers) == pytest.approx(
            (LARGE_ROW_COUNT, LARGE_ROW_COUNT / 2), rel=0.05
        )
    quantiles = estimate_price_quantiles(large_feed).first()
    for name, probability in QUANTILES.items():
        assert quantiles[name] == pytest.approx(
            probability * LARGE_ROW_COUNT, abs=0.01 * LARGE_ROW_COUNT
        )


def test_hot_keys_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    id_col = F.col("id")
    key_col = (
        F.when(id_col % 100 == 0, "hot")
        .when(id_col % 250 == 1, "warm")
        .otherwise(id_col.cast("string"))
    )
    assert find_hot_keys(
        spark.range(LARGE_ROW_COUNT).select(key_col.alias("key")), "key"
    ).collect() == [
        (
            "hot",
            pytest.approx(LARGE_ROW_COUNT / 100, abs=0.005 * LARGE_ROW_COUNT),
            LARGE_ROW_COUNT,
        )
    ]
