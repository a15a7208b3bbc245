"""Data quality checks on incoming customer rows: keys, numeric fields and overlap with existing data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.functions.text import matching_check_names, parse_integer
from lakeload.runtime import run_together
from lakeload.schemas import CUSTOMER_COLUMNS, CUSTOMER_DETAIL_COLUMNS
from lakeload.sinks.table import VersionedTable
from lakeload.sources.csv_files import read_csv, read_typed_csv

STORED_VIEW = "customer_table"
DELIVERIES_VIEW = "customer_deliveries"

# The stored table is treated as a batch with a null `batch_no`, which sorts before all other batches.
_OVERLAP_SQL = f"""
WITH sightings AS (
    SELECT customer_id, batch_no, count(*) AS copies FROM {DELIVERIES_VIEW} GROUP BY customer_id, batch_no
    UNION ALL
    SELECT DISTINCT customer_id, NULL, 0 FROM {STORED_VIEW}
), classified AS (
    SELECT batch_no, copies,
           CASE WHEN customer_id IS NULL THEN 'null_id'
                WHEN first(batch_no) OVER in_order IS NULL THEN 'stored'
                WHEN first(batch_no) OVER in_order < batch_no THEN 'redelivered'
                ELSE 'new' END AS kind
    FROM sightings
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY batch_no NULLS FIRST)
)
SELECT batch_no,
       sum(copies) AS delivered_rows,
       sum(IF(kind = 'null_id', copies, 0)) AS null_id_rows,
       count_if(kind = 'stored') AS stored_ids,
       count_if(kind = 'redelivered') AS redelivered_ids,
       count_if(kind = 'new') AS new_ids
FROM classified
WHERE batch_no IS NOT NULL
GROUP BY batch_no
"""


def has_required_keys() -> Column:
    """Check that the customer ID and name are both non-null. Blanks and placeholders count as present."""
    return F.col("customer_id").isNotNull() & F.col("customer_name").isNotNull()


def flag_key_presence(customers_df: DataFrame) -> DataFrame:
    """Add the `isPkeyDataExist` flag without dropping rows that fail the check."""
    return customers_df.withColumn("isPkeyDataExist", has_required_keys())


def check_file_keys(
    spark: SparkSession,
    input_location: str,
    dialect: CsvDialect = COMMA_SEPARATED,
    infer_types: bool = False,
) -> DataFrame:
    """Read customer CSV files and flag whether each record has both key fields."""
    if infer_types:
        return flag_key_presence(read_typed_csv(spark, input_location, dialect=dialect))
    return flag_key_presence(
        read_csv(spark.read, input_location, CUSTOMER_COLUMNS, dialect=dialect)
    )


def find_duplicate_keys(deliveries_df: DataFrame) -> DataFrame:
    """Return the IDs duplicated within a batch, along with the columns that have conflicting values."""
    variants_df = deliveries_df.groupBy("batch_no", *CUSTOMER_COLUMNS).agg(
        F.count("*").alias("copies"), F.max("row_id").alias("row_id")
    )

    def has_conflicting_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return (
        variants_df.groupBy("batch_no", "customer_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            matching_check_names(
                {name: has_conflicting_values(name) for name in CUSTOMER_DETAIL_COLUMNS}
            ).alias("differing_columns"),
            F.max("row_id").alias("kept_row_id"),
        )
        .filter("copies > 1")
    )


def compute_delivery_overlap(
    stored_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Count the IDs in each batch that are already stored, appeared in an earlier batch, or are new.

    Both inputs remain registered as the temporary views `customer_table` and `customer_deliveries`.
    """
    stored_df.createOrReplaceTempView(STORED_VIEW)
    deliveries_df.createOrReplaceTempView(DELIVERIES_VIEW)
    return stored_df.sparkSession.sql(_OVERLAP_SQL)


def _parse_numeric_columns() -> dict[str, Column]:
    return {
        "customer_id": parse_integer(F.trim("customer_id"), "bigint"),
        "age": parse_integer(F.trim("age"), "int"),
    }


def with_reject_reason(deliveries_df: DataFrame) -> DataFrame:
    """Add `reject_reason` with the first failed check, or null for valid rows. Customer columns remain strings."""
    numeric_columns = _parse_numeric_columns()
    reason = (
        F.when(~has_required_keys(), "missing_key")
        .when(numeric_columns["customer_id"].isNull(), "bad_id")
        .when(F.col("age").isNotNull() & numeric_columns["age"].isNull(), "bad_age")
    )
    return deliveries_df.select(
        "row_id", *CUSTOMER_COLUMNS, reason.alias("reject_reason")
    )


def load_typed_customers(
    deliveries_df: DataFrame,
    accepted_table: VersionedTable,
    quarantine_table: VersionedTable,
) -> DataFrame:
    """Write valid, typed rows to `accepted_table` and rejected rows with their raw values to `quarantine_table`.

    Returns the union of both tables, with `customer_id` and `age` parsed as integers where possible.
    """
    validated_df = with_reject_reason(deliveries_df)
    is_rejected = F.col("reject_reason").isNotNull()
    run_together(
        deliveries_df.sparkSession,
        lambda: accepted_table.overwrite(
            validated_df.filter(~is_rejected)
            .withColumns(_parse_numeric_columns())
            .drop("reject_reason")
        ),
        lambda: quarantine_table.overwrite(validated_df.filter(is_rejected)),
    )
    return accepted_table.read().unionByName(
        quarantine_table.read().withColumns(_parse_numeric_columns()),
        allowMissingColumns=True,
    )
