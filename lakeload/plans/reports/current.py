"""Current catalog reports: listings, stock rollups, facet counts and price outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.operators.joins import lookup_join
from lakeload.operators.ranking import top_n_per_group, lower_median, number_rows
from lakeload.plans.metadata import get_known_categories
from lakeload.plans.products import PRODUCT_KEY, get_current_products
from lakeload.runtime import materialize
from lakeload.schemas import ATTRIBUTE_COLUMNS

EXPORTED_FIELDS = ("id", "title", "price", "inStock", "ProcessedTimestamp")

# Enough precision to multiply any two 64-bit integers without overflow.
_MONEY_TYPE = "decimal(38,0)"


def preview_catalog(envelopes: DataFrame, limit: int = 20) -> DataFrame:
    """Return a deterministic preview of the first `limit` current products per category, ordered by id."""
    preview_df = top_n_per_group(
        get_current_products(envelopes, ["title", "price"]),
        ["category"],
        ["id"],
        limit,
        "row_no",
    )
    return preview_df.select(
        "category", "row_no", "id", "title", "price", "ProcessedTimestamp"
    )


def paginate_catalog(envelopes: DataFrame, page_size: int = 100) -> DataFrame:
    """Nest each category's current products into envelopes of up to `page_size` products, ordered by id."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    current_df = get_current_products(envelopes, EXPORTED_FIELDS).select(
        "category", *EXPORTED_FIELDS
    )
    return (
        number_rows(current_df, ["category"], ["id"], "row_no")
        .groupBy(
            "category", F.ceil(F.col("row_no") / page_size).cast("int").alias("page_no")
        )
        .agg(F.sort_array(F.collect_list(F.struct(*EXPORTED_FIELDS))).alias("products"))
    )


def build_stock_rollup(envelopes: DataFrame) -> DataFrame:
    """Roll up current product counts, units and stock value by brand, by category and in total."""
    is_in_stock = F.col("inStock") > 0
    has_price = F.col("price") > 0
    metrics = {
        "products": F.count("*"),
        "popular_products": F.count_if("popular"),
        "units": F.sum(F.when(is_in_stock, F.col("inStock")).otherwise(0)),
        "stock_value": F.sum(
            F.when(
                is_in_stock & has_price,
                F.col("price").cast(_MONEY_TYPE) * F.col("inStock"),
            ).otherwise(0)
        ),
    }
    brand_totals_df = (
        get_current_products(envelopes, ["Brand", "popular", "price", "inStock"])
        .groupBy("category", "Brand")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    level = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("Brand") == 1, "category")
        .otherwise("brand")
    )
    return (
        brand_totals_df.rollup("category", "Brand")
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in metrics))
        .select("level", "category", "Brand", *metrics)
    )


def compute_facet_counts(envelopes: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the product count and price range for each value of a category's declared attributes."""
    facets_df = get_known_categories(metadata).select(
        "category", F.explode("allowed").alias("attribute")
    )
    return (
        get_current_products(envelopes, ["price", *ATTRIBUTE_COLUMNS])
        .unpivot(["category", "price"], list(ATTRIBUTE_COLUMNS), "attribute", "value")
        .dropna(subset="value")
        .groupBy("category", "attribute", "value")
        .agg(
            F.count("*").alias("products"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .join(facets_df, ["category", "attribute"])
    )


def find_price_outliers(envelopes: DataFrame, factor: int = 10) -> DataFrame:
    """Find current prices that are non-positive, or more than `factor` times above or below the category median."""
    prices_df = materialize(
        get_current_products(envelopes, ["price"])
        .select(*PRODUCT_KEY, "price")
        .dropna()
    )
    medians_df = lower_median(
        prices_df.filter("price > 0"), ["category"], "price", "median_price"
    )
    price = F.col("price").cast(_MONEY_TYPE)
    median = F.col("median_price").cast(_MONEY_TYPE)
    too_high = price > median * factor
    too_low = price * factor < median
    reason = (
        F.when(price <= 0, "not_positive").when(too_high, "high").when(too_low, "low")
    )
    return (
        lookup_join(prices_df, medians_df, ["category"])
        .withColumn("reason", reason)
        .dropna(subset="reason")
    )
