"""Single-pass approximate batch statistics. Only fixed-size sketches are shuffled, never the records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.shape import unnest
from lakeload.plans.products import records, valid_records

# 2^15 HyperLogLog registers give a standard error of about 0.5%.
DISTINCT_SKETCH_BITS = 15

# A KLL sketch of this size has a rank error below 0.1% and stores 64-bit values without precision loss.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch of this size has a per-key count error below 0.03% of the total row count.
MAX_TRACKED_KEYS = 10_000


def estimate_distinct_counts(envelopes_df: DataFrame) -> DataFrame:
    """Count records and estimate distinct products and reviewers per category and batch.

    Rows with a null `batch_no` hold the category totals.
    """

    def build_hll_sketch(column: str) -> Column:
        # The sketch ignores empty strings, so hash the values to count them too.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)

    products_df = records(envelopes_df, ["category", "id", "reviews"]).dropna(
        subset="category"
    )
    batch_sketches_df = (
        unnest(products_df, "reviews", ["name"], position="review_pos", keep_empty=True)
        .groupBy("category", "batch_no")
        .agg(
            F.count_if(F.coalesce("review_pos", F.lit(0)) == 0).alias("records"),
            build_hll_sketch("id").alias("products"),
            build_hll_sketch("name").alias("reviewers"),
        )
    )
    return batch_sketches_df.groupingSets(
        [["category", "batch_no"], ["category"]], "category", "batch_no"
    ).agg(
        F.sum("records").alias("records"),
        F.hll_sketch_estimate(F.hll_union_agg("products")).alias("approx_products"),
        F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("approx_reviewers"),
    )


def estimate_price_quantiles(envelopes_df: DataFrame) -> DataFrame:
    """Return the exact count, min and max, and approximate quantiles, of valid prices per category and batch."""
    batch_sketches_df = (
        valid_records(envelopes_df, ["category", "price"])
        .dropna(subset=["category", "price"])
        .groupBy("category", "batch_no")
        .agg(
            F.count("*").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.kll_sketch_agg_bigint("price", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantile_columns = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(q))
        for name, q in QUANTILES.items()
    }
    return batch_sketches_df.withColumns(quantile_columns).drop("sketch")


def find_hot_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Find the `key` values that account for at least `share` of non-null keys, with approximate row counts.

    The threshold is 75% of `share`, which leaves a margin larger than the sketch's error. Every key
    at or above `share` is therefore reported, and no key below half of `share` is.
    """
    if not 0.002 <= share <= 1:
        raise ValueError("share must lie between 0.002 and 1")
    threshold = 0.75 * share
    top_keys = F.call_function(
        "approx_top_k", F.col(key), F.lit(int(2 / share)), F.lit(MAX_TRACKED_KEYS)
    )
    return (
        df.dropna(subset=key)
        .agg(top_keys.alias("commonest"), F.count("*").alias("total_rows"))
        .select(F.inline("commonest").alias("key_value", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
    )
