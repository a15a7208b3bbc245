"""Bag-of-words features and linear regression. Feature hashing keeps model size independent of the vocabulary."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every token is hashed to one of this many features, so there are no out-of-vocabulary tokens.
NUM_HASHED_FEATURES = 2**18

# Maximum number of passes over the training data for linear regression.
MAX_TRAINING_ITERATIONS = 40

# L2 regularization strength: shrinks each weight towards zero, equivalent to this many extra examples.
RIDGE_PSEUDO_COUNT = 3.0


def tokenize(*columns: str) -> Column:
    """Split the text columns into lowercase alphanumeric tokens. Null values produce no tokens."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *columns)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def make_categorical_token(name: str, value: Column) -> Column:
    """Encode a categorical value as an array of one `name=value` token, which cannot collide with a text token."""
    return F.array(F.concat_ws("", F.lit(f"{name}="), value))


def is_holdout(product_id: Column) -> Column:
    """Check whether a product is in the deterministic holdout set (about 20%) that all models exclude from training."""
    return product_id.endswith("3") | product_id.endswith("7")


def with_hashed_features(df: DataFrame) -> DataFrame:
    """Add a binary `features` vector by hashing `tokens`, so no vocabulary is needed."""
    return HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    ).transform(df)


def with_linear_estimate(df: DataFrame, target: Column) -> DataFrame:
    """Add an `estimate` of `target` from `tokens`, using ridge regression trained on rows with a non-null target.

    The estimate is null if there are no training rows.
    """
    training_df = df.select("tokens", target.alias("label")).dropna()
    training_count, min_label, max_label = training_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return df.withColumn("estimate", F.lit(min_label).cast("double"))
    regression = LinearRegression(
        predictionCol="estimate",
        solver="l-bfgs",
        maxIter=MAX_TRAINING_ITERATIONS,
        standardization=False,
        regParam=RIDGE_PSEUDO_COUNT / training_count,
    )
    return (
        regression.fit(with_hashed_features(training_df))
        .transform(with_hashed_features(df))
        .drop("features")
    )
