"""Tests for strict parsing of numbers and timestamps."""

from datetime import datetime

from pyspark.sql import functions as F

from lakeload.functions.text import parse_timestamp, parse_integer
from lakeload.plans.ratings.extract import stars
from tests.support import create_df


def evaluate_on_texts(spark, texts, expr, column_name="text"):
    return dict(
        create_df(spark, zip(texts), f"{column_name} string")
        .select(column_name, expr)
        .collect()
    )


def test_parse_integer_accepts_only_well_formed_in_range_values(spark):
    expected = {"007": 7, "+8": 8, "-2147483648": -(2**31)}
    expected |= dict.fromkeys([None, "", "7.0", " 7", "7\n", "1e3", "٤", "2147483648"])
    assert (
        evaluate_on_texts(spark, expected, parse_integer(F.col("text"), "int"))
        == expected
    )


def test_parse_timestamp_requires_valid_date_and_exact_format(spark):
    expected = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    # This time falls in a daylight saving gap in the session time zone.
    expected["2025-03-09 02:30:00"] = datetime(2025, 3, 9, 2, 30)
    expected |= dict.fromkeys(
        [
            None,
            "2025-02-29 00:00:00",
            "2025-02-03",
            "2025-02-03T10:00:00",
            "2025-2-3 1:00:00",
        ]
    )
    assert (
        evaluate_on_texts(spark, expected, parse_timestamp(F.col("text"))) == expected
    )


def test_stars_accepts_only_numeric_ratings_from_one_to_five(spark):
    expected = {"1": 1.0, " 4.5 ": 4.5, "5.0": 5.0} | dict.fromkeys(
        [None, "", "0", "10", "3 stars", "4."]
    )
    assert evaluate_on_texts(spark, expected, stars(), "rating") == expected
