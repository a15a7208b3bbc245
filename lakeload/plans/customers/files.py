"""File-level checks on customer CSV files before loading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.functions.text import is_decimal_number
from lakeload.operators.joins import lookup_join
from lakeload.plans.customers.load import parse_customer_records
from lakeload.runtime import materialize
from lakeload.schemas import CUSTOMER_COLUMNS

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
WIDENING_TYPES = ["int", "bigint", "double", "string"]


def infer_column_types(
    files_df: DataFrame, dialect: CsvDialect = COMMA_SEPARATED
) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and column. Files without records are omitted."""
    column_profiles = []
    for name in CUSTOMER_COLUMNS:
        value = F.col(name)
        # Failed casts are slow, so only cast values known to be integers, and only to bigint.
        bigint_value = value.try_cast("bigint")
        type_index = (
            F.when(~is_decimal_number(value), 3)
            .when(value.contains("."), 2)
            .when(bigint_value.between(-(2**31), 2**31 - 1), 0)
            .when(bigint_value.isNotNull(), 1)
            .when(value.isNotNull(), 2)
        )
        inferred_type = F.coalesce(
            F.get(F.lit(WIDENING_TYPES), F.max(type_index)), F.lit("string")
        )
        column_profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                inferred_type.alias("inferred_type"),
                F.count(value).alias("filled"),
            )
        )
    file_profiles_df = (
        parse_customer_records(files_df, dialect)
        .groupBy("file_id")
        .agg(F.array(*column_profiles).alias("columns"))
    )
    return file_profiles_df.select("file_id", F.inline("columns"))


def audit_files(
    files_df: DataFrame, dialect: CsvDialect = COMMA_SEPARATED
) -> DataFrame:
    """Validate each file's header, count records with too few or too many fields, and flag duplicate files.

    Duplicates reference the earliest identical file in `copy_of`. They are detected by the SHA-256 digest
    of the whole body to avoid shuffling file contents.
    """
    expected_count = len(CUSTOMER_COLUMNS)
    lines = F.col("lines")
    field_counts = F.col("widths")
    header = F.transform(dialect.fields(F.get(lines, 0)), dialect.value)
    file_stats_df = files_df.select(
        "file_id",
        "batch_no",
        F.sha2("body", 256).alias("digest"),
        dialect.records(F.col("body")).alias("lines"),
    ).select(
        "file_id",
        "batch_no",
        "digest",
        header.eqNullSafe(F.lit(list(CUSTOMER_COLUMNS))).alias("header_ok"),
        F.transform(
            F.slice(lines, 2, F.size(lines)), lambda line: F.size(dialect.fields(line))
        ).alias("widths"),
    )
    audit_df = materialize(
        file_stats_df.withColumns(
            {
                "records": F.size(field_counts).cast("bigint"),
                "short_records": F.size(
                    F.filter(field_counts, lambda count: count < expected_count)
                ).cast("bigint"),
                "long_records": F.size(
                    F.filter(field_counts, lambda count: count > expected_count)
                ).cast("bigint"),
            }
        ).drop("widths")
    )
    originals_df = audit_df.groupBy("digest").agg(
        F.min(F.struct("batch_no", "file_id")).file_id.alias("original")
    )
    return (
        lookup_join(audit_df, originals_df, ["digest"], "inner")
        .withColumn("copy_of", F.nullif("original", "file_id"))
        .drop("batch_no", "digest", "original")
    )
