"""Feed validation: detect unreadable lines and invalid records, and reconcile record counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from lakeload.functions.json_text import (
    mark_strings,
    parse_members,
    parse_object,
    unmark_string,
    json_type_name,
)
from lakeload.functions.text import has_text, matching_check_names
from lakeload.plans.metadata import CategoryLayout, flag_known_categories
from lakeload.plans.products import parse_processed_timestamp, records
from lakeload.runtime import materialize
from lakeload.schemas import STRING
from lakeload.sinks.table import VersionedTable
from lakeload.sources.json_files import get_unreadable_records


def quarantine_unreadable(
    checked_df: DataFrame, keys: list[str], quarantine_table: VersionedTable
) -> DataFrame:
    """Overwrite `quarantine_table` with the unreadable lines or documents, parsing each input only once.

    Returns the `keys`, status and number of parsed `records` for every input row.
    """
    record_count = F.coalesce(F.array_size("products"), F.lit(0))
    status_df = materialize(
        checked_df.select(*keys, "status", record_count.alias("records"), "body")
    )
    quarantine_table.overwrite(get_unreadable_records(status_df).drop("records"))
    return status_df.drop("body")


def infer_product_fields(lines_df: DataFrame) -> DataFrame:
    """Infer the type of each non-null product field per batch, and flag fields seen for the first time.

    Scans every line instead of sampling, so even a single value of a different type is detected.
    """
    marked_envelope_schema = StructType().add(" products", ArrayType(STRING))
    products = parse_object(mark_strings(F.col("body")), marked_envelope_schema)[
        " products"
    ]
    field_values_df = (
        lines_df.select("batch_no", F.explode(products).alias("product"))
        .select(
            "batch_no",
            F.explode(parse_members(F.col("product"))).alias("field", "value"),
        )
        .dropna(subset="value")
    )
    observed_types = F.col("kinds")
    common_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(F.sort_array(observed_types) == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        field_values_df.groupBy(
            "batch_no", "field", json_type_name(F.col("value")).alias("kind")
        )
        .count()
        .groupBy("batch_no", unmark_string(F.col("field")).alias("field"))
        .agg(F.collect_list("kind").alias("kinds"), F.sum("count").alias("records"))
        .select(
            "batch_no",
            "field",
            common_type.alias("inferred_type"),
            "records",
            (
                F.col("batch_no") == F.min("batch_no").over(Window.partitionBy("field"))
            ).alias("is_new"),
        )
    )


def find_invalid_records(envelopes: DataFrame, layout: CategoryLayout) -> DataFrame:
    """Return the full records that cleansing would drop or that lack a usable id or timestamp, with all `reasons`."""
    reasons = matching_check_names(
        {
            "not_valid": ~F.col("isCategoryValid").eqNullSafe(True),
            "unknown_category": ~layout.knows(F.col("category")),
            "no_id": ~has_text(F.col("id")),
            "bad_timestamp": parse_processed_timestamp().isNull(),
        }
    )
    return records(envelopes).withColumn("reasons", reasons).dropna(subset="reasons")


def reconcile_record_counts(envelopes: DataFrame, metadata_df: DataFrame) -> DataFrame:
    """Count each batch's records by outcome: invalid, unknown category, superseded within the batch, or passed."""
    position = F.col("pos")
    is_valid = F.col("valid")
    is_known = F.col("is_known")
    key_counts_df = (
        records(envelopes, ["isCategoryValid", "category", "id"], keep_empty=True)
        .withColumn("valid", F.col("isCategoryValid").eqNullSafe(True))
        .groupBy(
            "batch_no",
            "valid",
            F.when(is_valid, F.col("category")).alias("category"),
            F.when(is_valid, F.col("id")),
        )
        .agg(
            F.count_if(position == 0).alias("filled_envelopes"),
            F.count_if(position.isNull()).alias("empty_envelopes"),
            F.count(position).alias("records"),
        )
    )
    category_counts_df = key_counts_df.groupBy("batch_no", "valid", "category").agg(
        *(
            F.sum(name).alias(name)
            for name in ("filled_envelopes", "empty_envelopes", "records")
        ),
        F.count("*").alias("keys"),
    )
    outcome_counts = {
        "invalid": F.when(~is_valid, F.col("records")),
        "unknown_category": F.when(is_valid & ~is_known, F.col("records")),
        "superseded": F.when(is_valid & is_known, F.col("records") - F.col("keys")),
        "passed": F.when(is_valid & is_known, F.col("keys")),
    }
    return (
        flag_known_categories(category_counts_df, metadata_df)
        .groupBy("batch_no")
        .agg(
            F.sum(F.col("filled_envelopes") + F.col("empty_envelopes")).alias(
                "envelopes"
            ),
            F.sum("empty_envelopes").alias("empty_envelopes"),
            F.sum("records").alias("records"),
            *(
                F.sum(count.otherwise(0)).alias(name)
                for name, count in outcome_counts.items()
            ),
        )
    )
