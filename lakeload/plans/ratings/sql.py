"""DuckDB reference SQL for the ratings queries."""

from lakeload.plans.shared_sql import (
    LINES_CTE,
    LATEST_FIRST_ORDER,
    RECORDS_CTE,
    REVIEWS_CTE,
    explode_reviews_sql,
)

VALID_RATINGS = f"WITH {RECORDS_CTE}, {REVIEWS_CTE} SELECT id, content, name, rating, title FROM ratings WHERE isCategoryValid"

APPENDED_RATINGS = f"WITH {LINES_CTE} SELECT id, content, name, rating, title FROM ({explode_reviews_sql('line_records')})"

COMPACTED_RATINGS = f"""
WITH {RECORDS_CTE}, {REVIEWS_CTE}
SELECT id, content, name, rating, title,
       count(*) AS copies, min(batch_no) AS first_batch, max(batch_no) AS last_batch
FROM ratings
WHERE id IS NOT NULL
  AND (coalesce(content, name, rating, title) IS NOT NULL OR id NOT IN (SELECT id FROM distinct_reviews))
GROUP BY ALL
"""

_REVIEW_COUNTS_CTE = """
counts AS (
    SELECT id, count(*) AS reviews, count(stars) AS rated_reviews, avg(stars) AS mean_stars
    FROM distinct_reviews GROUP BY id
)"""

REVIEW_SUMMARY = f"""
WITH {RECORDS_CTE}, {REVIEWS_CTE}, {_REVIEW_COUNTS_CTE}
SELECT id, coalesce(counts.reviews, 0) AS reviews, coalesce(rated_reviews, 0) AS rated_reviews, mean_stars,
       rating AS listed_rating
FROM records LEFT JOIN counts USING (id)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST_ORDER}) = 1
"""

BEST_REVIEWED = f"""
WITH {RECORDS_CTE}, {REVIEWS_CTE}, {_REVIEW_COUNTS_CTE}
SELECT category,
       row_number() OVER (PARTITION BY category
                          ORDER BY round(mean_stars, 6) DESC, rated_reviews DESC, id)::INT AS place,
       id, title, rated_reviews, mean_stars
FROM current_products JOIN counts USING (id)
WHERE rated_reviews >= 3
QUALIFY place <= 10
"""
