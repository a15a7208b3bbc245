"""Imputation models for values missing from the feed. Each result flags the rows excluded from training
as `held_out`, so they can be used to evaluate the model."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.plans.metadata import CategoryLayout
from lakeload.plans.models.text_features import (
    is_holdout,
    make_categorical_token,
    with_hashed_features,
    with_linear_estimate,
    tokenize,
)
from lakeload.plans.products import (
    PRODUCT_KEY,
    get_current_products,
    get_latest_versions,
    records,
)
from lakeload.plans.ratings.extract import RATING_COLUMNS, reviews, stars
from lakeload.runtime import materialize

# Natural log of the maximum price that fits in a 64-bit column.
_MAX_LOG_PRICE = 43.7


def suggest_categories(envelopes: DataFrame, layout: CategoryLayout) -> DataFrame:
    """Predict a category for each id using naive Bayes on the title, specs and price bucket of its latest record.

    The model is trained in a single pass on the records that pass cleansing.
    """
    fields = [
        "id",
        "ProcessedTimestamp",
        "category",
        "isCategoryValid",
        "title",
        "specs",
        "price",
    ]
    label = F.when(
        F.col("isCategoryValid") & layout.knows(F.col("category")), F.col("category")
    )
    products_df = materialize(
        get_latest_versions(
            records(envelopes, fields).dropna(subset="id"), ["id"]
        ).select(
            "id",
            label.alias("label"),
            (label.isNotNull() & is_holdout(F.col("id"))).alias("held_out"),
            F.concat(
                tokenize("title", "specs"),
                make_categorical_token("price", F.floor(F.log2("price"))),
            ).alias("tokens"),
        )
    )
    features_df = with_hashed_features(products_df)
    training_df = features_df.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    # Safe to collect: the number of labels is bounded by the categories in the layout.
    labels = sorted(
        row.label for row in training_df.select("label").distinct().collect()
    )
    suggestion, confidence = F.lit(None), F.lit(None)
    if labels:
        indexed_df = training_df.withColumn(
            "class", F.array_position(F.lit(labels), F.col("label")) - 1
        )
        features_df = (
            NaiveBayes(labelCol="class", smoothing=0.01)
            .fit(indexed_df)
            .transform(features_df)
        )
        suggestion = F.lit(labels)[F.col("prediction").cast("int")]
        confidence = F.array_max(vector_to_array(F.col("probability")))
    return features_df.select(
        "id",
        "label",
        "held_out",
        suggestion.cast("string").alias("suggested_category"),
        confidence.cast("double").alias("confidence"),
    )


def estimate_stars(envelopes: DataFrame) -> DataFrame:
    """Predict a star rating from the text of each distinct review, training on reviews that have a rating."""
    held_out = stars().isNotNull() & is_holdout(F.col("id"))
    derived_columns = {
        "stars": stars(),
        "held_out": held_out,
        "tokens": tokenize("title", "content"),
    }
    reviews_df = materialize(reviews(envelopes).distinct().withColumns(derived_columns))
    predictions_df = with_linear_estimate(
        reviews_df, F.when(~F.col("held_out"), F.col("stars"))
    )
    return predictions_df.select(
        *RATING_COLUMNS,
        "stars",
        "held_out",
        F.round(_clip("estimate", 1.0, 5.0), 4).alias("predicted_stars")
    )


def estimate_prices(envelopes: DataFrame) -> DataFrame:
    """Predict a price for each current product from its category, brand, title and specs.

    The model is fitted on log price, since brand and product type affect price multiplicatively.
    """
    has_valid_price = F.coalesce(F.col("price") > 0, F.lit(False))
    tokens = F.concat(
        make_categorical_token("category", F.col("category")),
        make_categorical_token("brand", F.col("Brand")),
        tokenize("title", "specs"),
    )
    products_df = materialize(
        get_current_products(envelopes, ["title", "specs", "Brand", "price"]).select(
            *PRODUCT_KEY,
            "price",
            (has_valid_price & is_holdout(F.col("id"))).alias("held_out"),
            tokens.alias("tokens")
        )
    )
    predictions_df = with_linear_estimate(
        products_df, F.when(has_valid_price & ~F.col("held_out"), F.log("price"))
    )
    predicted_price = F.round(F.exp(_clip("estimate", 0.0, _MAX_LOG_PRICE)), 2)
    return predictions_df.select(
        *PRODUCT_KEY, "price", "held_out", predicted_price.alias("predicted_price")
    )


def _clip(column_name: str, lower_bound: float, upper_bound: float) -> Column:
    """Clip a column to the given range. Unlike `least` and `greatest`, this preserves nulls."""
    value = F.col(column_name)
    return (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
