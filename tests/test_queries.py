"""Compare each query with its reference SQL on sample, edge-case and empty landing tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lakeload.cli import discover_queries
from lakeload.plans.catalog import queries as catalog
from lakeload.plans.catalog import sql as catalog_sql
from lakeload.plans.catalog import steps
from lakeload.plans.conversions import queries as conversions
from lakeload.plans.conversions import sql as conversions_sql
from lakeload.plans.customers import queries as customers
from lakeload.plans.customers import sql as customers_sql
from lakeload.plans.feed import queries as feed
from lakeload.plans.feed import sql as feed_sql
from lakeload.plans.models import queries as models
from lakeload.plans.ratings import queries as ratings
from lakeload.plans.ratings import sql as ratings_sql
from lakeload.plans.reports import queries as reports
from lakeload.plans.reports import sql as reports_sql
from lakeload.streaming import queries as streaming
from lakeload.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql
from tests.support import get_physical_plan, written_plans

REFERENCE_SQL = {
    catalog.catalog_cleanse_upsert: catalog_sql.CLEANSED_CATALOG,
    catalog.published_split_outputs: catalog_sql.PUBLISHED_COUNTS,
    conversions.table_exports_rerun: conversions_sql.VERIFIED_EXPORTS,
    conversions.depot_stock_ledger: conversions_sql.STOCK_LEDGER,
    catalog.catalog_first_load: catalog_sql.CATALOG_FROM_LINES,
    catalog.catalog_cleanse_pinned_metadata: catalog_sql.CATALOG_BY_NEWEST_METADATA,
    catalog.metadata_column_map: catalog_sql.COLUMN_MAP,
    catalog.category_split: catalog_sql.SPLIT_FOLDERS,
    catalog.category_incremental_merge: catalog_sql.MERGED_FOLDERS,
    catalog.catalog_replace_upsert: catalog_sql.REPLACED_PRODUCTS,
    catalog.catalog_new_products: catalog_sql.NEW_PRODUCTS,
    catalog.catalog_partial_update: catalog_sql.PATCHED_PRODUCTS,
    catalog.catalog_resume_after_stop: catalog_sql.COMMITTED_COUNTS,
    catalog.catalog_schema_evolution: catalog_sql.SCHEMA_EVOLVED_PRODUCTS,
    steps.explode_products: catalog_sql.ALL_RECORDS,
    steps.valid_only: catalog_sql.VALID_RECORDS,
    steps.explode_outer_reviews: catalog_sql.ALL_RATINGS,
    steps.filter_category: catalog_sql.PHONE_RECORDS,
    steps.category_fanout: catalog_sql.CONFORMED_RECORDS,
    steps.newest_versions: catalog_sql.LATEST_RECORDS,
    steps.feed_change_set: catalog_sql.CHANGE_SET,
    steps.union_evolved_schema: catalog_sql.COMBINED_PRODUCTS,
    ratings.ratings_export: ratings_sql.VALID_RATINGS,
    ratings.ratings_append: ratings_sql.APPENDED_RATINGS,
    ratings.ratings_compaction: ratings_sql.COMPACTED_RATINGS,
    ratings.product_review_summary: ratings_sql.REVIEW_SUMMARY,
    ratings.category_top_products: ratings_sql.BEST_REVIEWED,
    feed.product_line_validation: feed_sql.LINE_STATUSES,
    feed.product_schema_inference: feed_sql.INFERRED_FIELDS,
    feed.feed_quarantine: feed_sql.INVALID_RECORDS,
    feed.feed_reconciliation: feed_sql.RECONCILIATION,
    feed.category_inventory: feed_sql.CATEGORY_SIZES,
    feed.attribute_coverage: feed_sql.ATTRIBUTE_FILL_RATES,
    feed.metadata_change_impact: feed_sql.METADATA_CHANGES,
    feed.product_freshness: feed_sql.FRESHNESS,
    feed.late_product_records: feed_sql.LATE_RECORDS,
    feed.timestamp_tie_conflicts: feed_sql.TIE_CONFLICTS,
    feed.catalog_merge_metrics: feed_sql.MERGE_METRICS,
    feed.catalog_outer_diff: feed_sql.CATALOG_DIFF,
    feed.product_document_validation: feed_sql.DOCUMENT_STATUSES,
    reports.catalog_preview: reports_sql.PREVIEW,
    reports.catalog_nested_export: reports_sql.PAGES,
    reports.category_stock_rollup: reports_sql.STOCK_ROLLUP,
    reports.catalog_facet_counts: reports_sql.FACET_COUNTS,
    reports.price_outliers: reports_sql.PRICE_OUTLIERS,
    reports.product_specs_table: reports_sql.SPECS,
    reports.product_images_table: reports_sql.IMAGES,
    reports.product_price_history: reports_sql.PRICE_PERIODS,
    reports.catalog_as_of: reports_sql.CATALOG_AS_OF,
    reports.recategorised_products: reports_sql.STALE_CATEGORY_ROWS,
    reports.product_listing_clusters: reports_sql.LISTING_CLUSTERS,
    customers.customer_initial_load: customers_sql.FIRST_LOAD,
    customers.customer_incremental_load: customers_sql.UPSERTED_CUSTOMERS,
    customers.customer_load_and_archive: customers_sql.CUSTOMERS_FROM_FILES,
    customers.customer_load_rollback: customers_sql.CUSTOMERS_WITHOUT_THIRD_BATCH,
    customers.customer_table_versions: customers_sql.TABLE_VERSIONS,
    customers.customer_history: customers_sql.CUSTOMER_VERSIONS,
    customers.customer_change_feed: customers_sql.CUSTOMER_CHANGES,
    customers.customer_key_check: customers_sql.KEY_FLAGS,
    customers.customer_duplicate_keys: customers_sql.DUPLICATE_KEYS,
    customers.customer_delivery_overlap: customers_sql.DELIVERY_OVERLAP,
    customers.customer_typed_load: customers_sql.TYPED_CUSTOMERS,
    customers.customer_csv_type_inference: customers_sql.COLUMN_TYPES,
    customers.customer_file_audit: customers_sql.FILE_AUDIT,
    customers.customer_fuzzy_matches: customers_sql.SIMILAR_NAMES,
    customers.customer_identity_clusters: customers_sql.IDENTITY_CLUSTERS,
    conversions.flights_to_parquet: conversions_sql.ALL_FLIGHTS,
    conversions.flights_conversion_check: conversions_sql.FLIGHT_COLUMN_PROFILES,
    conversions.flights_month_backfill: conversions_sql.MONTHS_AFTER_RELOAD,
    conversions.music_export_by_album: conversions_sql.MUSIC_BY_ALBUM,
    conversions.music_flatten_one_level: conversions_sql.MUSIC_FLATTENED_ONE_LEVEL,
    conversions.flatten_to_json: conversions_sql.FLAT_DOCUMENTS,
    conversions.headerless_csv_append: conversions_sql.HEADERLESS_RECORDS,
    conversions.stock_movement_load: conversions_sql.TYPED_MOVEMENTS,
    streaming.stream_catalog_upsert: streaming_sql.CURRENT_CATALOG,
    streaming.stream_category_split: streaming_sql.ROUTED_PRODUCTS,
    streaming.stream_new_reviews: streaming_sql.DISTINCT_VALID_REVIEWS,
    streaming.stream_price_changes: streaming_sql.PRICE_EVENTS,
    streaming.stream_daily_feed_counts: streaming_sql.DAILY_COUNTS,
    streaming.stream_delivery_sessions: streaming_sql.UPLOAD_SESSIONS,
    streaming.stream_customer_key_monitor: streaming_sql.HOURLY_KEY_COUNTS,
    streaming.stream_customer_files: streaming_sql.STREAMED_CUSTOMERS,
}

# The edge-case lines have conflicting types for fields added later, which this SQL does not cover.
REFERENCE_SQL_FOR_CONSISTENT_TYPES = {
    catalog.category_split_all_fields: catalog_sql.FOLDERS_WITH_ALL_FIELDS
}

# These queries return estimates. Their accuracy is tested in `test_sketches` and `test_models`.
APPROXIMATE_QUERIES = [
    feed.feed_distinct_estimates,
    feed.category_price_quantiles,
    feed.hot_upsert_keys,
    models.category_suggestion_model,
    models.review_rating_model,
    models.missing_price_model,
    models.reviewer_recommendations,
    models.signed_in_recommendations,
]

IDEMPOTENT_LOADS = [
    catalog.catalog_cleanse_upsert,
    catalog.category_incremental_merge,
    ratings.ratings_export,
    ratings.ratings_append,
    customers.customer_load_rollback,
    conversions.headerless_csv_append,
    conversions.flights_month_backfill,
    conversions.flights_to_parquet,
    conversions.music_export_by_album,
]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def name_of(query):
    return query.__name__


@pytest.fixture(
    scope="module", params=["sample_landing", "odd_landing", "empty_landing"]
)
def comparisons(spark, request):
    """Yield a future per selected query that compares it with its reference SQL on one landing directory.

    Queries run concurrently because each is too small to use all cores. Teardown checks the plans of all their
    writes for unscalable operators.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_and_compare(query):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, REFERENCE_SQL[query], data_dir)
        return result_df

    selected_queries = (
        item.callspec.params["query"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    with written_plans() as plans:
        yield {
            query: pool.submit(run_and_compare, query)
            for query in dict.fromkeys(selected_queries)
        }
        pool.shutdown(cancel_futures=True)
    assert not [
        plan
        for plan in plans
        if any(operator in plan for operator in UNSCALABLE_OPERATORS)
    ]


def test_all_queries_are_covered():
    assert set(discover_queries().values()) == {
        *REFERENCE_SQL,
        *REFERENCE_SQL_FOR_CONSISTENT_TYPES,
        *APPROXIMATE_QUERIES,
    }


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=name_of)
def test_query_matches_reference_sql(comparisons, query):
    plan = get_physical_plan(comparisons[query].result())
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("landing", ["sample_landing", "empty_landing"])
@pytest.mark.parametrize("query", REFERENCE_SQL_FOR_CONSISTENT_TYPES, ids=name_of)
def test_query_matches_reference_sql_with_consistent_types(
    spark, request, query, landing
):
    data_dir = request.getfixturevalue(landing)
    assert_matches_sql(
        query(spark, data_dir), REFERENCE_SQL_FOR_CONSISTENT_TYPES[query], data_dir
    )


@pytest.mark.parametrize("query", IDEMPOTENT_LOADS, ids=name_of)
def test_load_is_idempotent(spark, odd_landing, tmp_path, query):
    query(spark, odd_landing, output=str(tmp_path))
    assert_matches_sql(
        query(spark, odd_landing, output=str(tmp_path)),
        REFERENCE_SQL[query],
        odd_landing,
    )


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES, ids=name_of)
def test_approximate_query_returns_no_rows_for_empty_input(spark, empty_landing, query):
    assert query(spark, empty_landing).collect() == []
