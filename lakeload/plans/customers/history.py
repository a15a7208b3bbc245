"""SCD Type 2 history and change data capture (CDC) for the customer records that upserts overwrite."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from lakeload.functions.text import matching_check_names
from lakeload.operators.latest import latest_per_key
from lakeload.operators.upsert import union_by_name
from lakeload.schemas import CUSTOMER_DETAIL_COLUMNS
from lakeload.sinks.table import VersionedTable


def _load_order_window() -> WindowSpec:
    return Window.partitionBy("customer_id").orderBy(F.asc_nulls_first("batch_no"))


def _get_changed_states(stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return each customer's initial state and every subsequent change, with `changed_columns`.

    A state is the latest row per customer and batch, as a load would keep it; the stored state has a null
    `batch_no`. Deduplicating first limits each window partition to one row per batch, even for skewed keys.
    """
    combined_df = union_by_name(stored_df, deliveries_df).dropna(subset="customer_id")
    states_df = latest_per_key(
        combined_df, ["customer_id", "batch_no"], ["effective_date", "row_id"]
    )
    previous_state = F.col("before")
    changed_columns = matching_check_names(
        {
            name: ~F.col(name).eqNullSafe(previous_state[name])
            for name in CUSTOMER_DETAIL_COLUMNS
        }
    )
    return (
        states_df.withColumn(
            "before",
            F.lag(F.struct(*CUSTOMER_DETAIL_COLUMNS)).over(_load_order_window()),
        )
        .withColumn(
            "changed_columns", F.when(previous_state.isNotNull(), changed_columns)
        )
        .filter(previous_state.isNull() | F.col("changed_columns").isNotNull())
    )


def build_version_history(stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per customer version, valid from `from_batch` until `to_batch`."""
    next_batch = F.lead("batch_no").over(_load_order_window())
    return _get_changed_states(stored_df, deliveries_df).select(
        "customer_id",
        F.row_number().over(_load_order_window()).alias("version_no"),
        *CUSTOMER_DETAIL_COLUMNS,
        F.col("batch_no").alias("from_batch"),
        next_batch.alias("to_batch"),
        next_batch.isNull().alias("is_current"),
    )


def capture_changes(stored_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the inserts and updates in each batch, skipping customers that were resent unchanged."""
    change_type = F.when(F.col("changed_columns").isNull(), "insert").otherwise(
        "update"
    )
    return (
        _get_changed_states(stored_df, deliveries_df)
        .dropna(subset="batch_no")
        .select(
            "batch_no",
            "customer_id",
            change_type.alias("change"),
            "changed_columns",
            *CUSTOMER_DETAIL_COLUMNS,
        )
    )


class ChangeFeed:
    """A change data feed, partitioned by `batch_no`, for downstream consumers of the customer table."""

    def __init__(self, spark: SparkSession, location: str):
        self.table = VersionedTable(spark, location, partition_by="batch_no")

    def publish(self, changes_df: DataFrame) -> None:
        self.table.replace_partitions(_cast_batch_no(changes_df, "string"))

    def read(self, batch_no: int | None = None) -> DataFrame:
        """Read the changes for one batch, or for all batches if `batch_no` is None."""
        changes_df = (
            self.table.read()
            if batch_no is None
            else self.table.read_partition(str(batch_no))
        )
        return _cast_batch_no(changes_df, "int")


def _cast_batch_no(df: DataFrame, data_type: str) -> DataFrame:
    return df.withColumn("batch_no", F.col("batch_no").cast(data_type))
