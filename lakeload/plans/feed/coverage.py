"""Measure how well the category metadata covers the product feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.operators.ranking import number_rows
from lakeload.plans.metadata import (
    parse_declarations,
    get_known_categories,
    flag_known_categories,
)
from lakeload.plans.products import records, valid_records
from lakeload.runtime import materialize
from lakeload.schemas import ATTRIBUTE_COLUMNS, PRODUCT_SCHEMA


def summarize_categories(envelopes_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Count records, valid records and distinct ids for every category in the feed or the metadata."""
    category_counts_df = (
        records(envelopes_df, ["category", "id", "isCategoryValid"])
        .groupBy("category")
        .agg(
            F.count("*").alias("records"),
            F.count_if("isCategoryValid").alias("valid_records"),
            F.count_distinct("id").alias("products"),
        )
    )
    count_columns = ["records", "valid_records", "products"]
    return (
        flag_known_categories(category_counts_df, metadata_df, "full")
        .select("category", "is_known", *count_columns)
        .fillna(0, count_columns)
    )


def compute_attribute_fill_rates(
    envelopes_df: DataFrame, metadata_df: DataFrame
) -> DataFrame:
    """Return each attribute's fill rate among valid records, and whether it is allowed, per known category."""
    non_null_counts_df = (
        valid_records(envelopes_df, ["category", *ATTRIBUTE_COLUMNS])
        .groupBy("category")
        .agg(
            F.count("*").alias("records"),
            *(F.count(name).alias(name) for name in ATTRIBUTE_COLUMNS),
        )
    )
    return (
        get_known_categories(metadata_df)
        .join(non_null_counts_df, "category", "left")
        .fillna(0)
        .unpivot(
            ["category", "allowed", "records"],
            list(ATTRIBUTE_COLUMNS),
            "attribute",
            "filled",
        )
        .select(
            "category",
            "attribute",
            F.array_contains("allowed", F.col("attribute")).alias("is_allowed"),
            "records",
            "filled",
            F.try_divide("filled", "records").alias("fill_rate"),
        )
    )


def detect_metadata_changes(metadata_df: DataFrame) -> DataFrame:
    """Return the (category, attribute) pairs `added` or `removed` in each file relative to the previous file."""
    files_df = number_rows(
        metadata_df.select("file_name"), [], ["file_name"], "file_no"
    )
    declarations_df = (
        parse_declarations(metadata_df)
        .dropna(subset="attribute")
        .distinct()
        .join(files_df, "file_name")
    )

    def build_delta(file_no: Column, sign: int) -> Column:
        return F.struct(file_no.alias("file_no"), F.lit(sign).alias("sign"))

    # Each pair emits +1 for its own file and -1 for the next, so pairs present in consecutive files sum to zero.
    deltas = F.array(
        build_delta(F.col("file_no"), 1), build_delta(F.col("file_no") + 1, -1)
    )
    return (
        declarations_df.select("category", "attribute", F.inline(deltas))
        .groupBy("file_no", "category", "attribute")
        .agg(
            F.when(F.sum("sign") > 0, "added")
            .when(F.sum("sign") < 0, "removed")
            .alias("change")
        )
        .filter("change IS NOT NULL AND file_no > 1")
        .join(files_df, "file_no")
        .drop("file_no")
    )


def compute_change_impact(envelopes_df: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Return each metadata change with the number of valid `products` that have a non-null value for its attribute.

    A metadata file may list any product field as an attribute. Fields that no change references are pruned.
    """
    changes_df = materialize(detect_metadata_changes(metadata_df))
    attribute_rows = (
        changes_df.select("attribute")
        .filter(F.col("attribute").isin(PRODUCT_SCHEMA.names))
        .distinct()
        .collect()
    )
    fields = sorted({"id", *(row.attribute for row in attribute_rows)})
    non_null_counts_df = (
        valid_records(envelopes_df, ["category", *fields])
        .dropna(subset="id")
        .groupBy("category", "id")
        .agg(
            *(
                F.bool_or(F.col(name).isNotNull()).alias(f"has_{name}")
                for name in fields
            )
        )
        .groupBy("category")
        .agg(
            F.map_from_arrays(
                F.lit(fields), F.array(*(F.count_if(f"has_{name}") for name in fields))
            ).alias("counts")
        )
    )
    product_count = F.coalesce(F.try_element_at("counts", "attribute"), F.lit(0))
    return changes_df.join(non_null_counts_df, "category", "left").select(
        "file_name", "category", "attribute", "change", product_count.alias("products")
    )
