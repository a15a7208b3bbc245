"""Streaming ingestion of customer CSV files."""

from pyspark.sql import DataFrame, SparkSession

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.plans.customers.load import DELIVERY_ORDER, CustomerTable
from lakeload.runtime import cached
from lakeload.schemas import CUSTOMER_COLUMNS
from lakeload.sinks.table import LoadId
from lakeload.sources.inbox import Archive, Inbox, with_positions
from lakeload.streaming.runner import run_stream


def ingest_customer_files(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    archive_location: str,
    stored: DataFrame | None = None,
    files_per_micro_batch: int | None = None,
    dialect: CsvDialect = COMMA_SEPARATED,
) -> CustomerTable:
    """Upsert unprocessed files into a table initialized from `stored`, archive them, and stop.

    The most recently sent record is kept, regardless of file arrival order. A micro-batch's files are
    archived only once Spark can no longer replay it: when the next one starts or the stream ends.
    Spark skips paths it has already seen, so a file that reuses a name is loaded after the stream ends.
    """
    inbox = Inbox(spark, input_location, CUSTOMER_COLUMNS, dialect)
    customer_table = CustomerTable(spark, table_location, DELIVERY_ORDER)
    archive = Archive(inbox, archive_location, customer_table.versions)
    if stored is not None:
        customer_table.adopt(stored, one_per_customer=True)

    def upsert_batch(batch_df: DataFrame, load_id: LoadId | None) -> None:
        if not customer_table.versions.holds(load_id):
            archive.settle()
            with cached(with_positions(batch_df)) as incoming_df:
                customer_table.append_upsert(
                    incoming_df,
                    load_id,
                    receipt=archive.write_receipt(incoming_df),
                    streamed=bool(load_id),
                )

    # Finish archiving any non-streaming load first: its files are not in the checkpoint and would be re-ingested.
    if not customer_table.properties().get("streamed"):
        archive.settle()
    run_stream(inbox.stream(files_per_micro_batch), upsert_batch, table_location)
    archive.settle()
    skipped_df = inbox.read()
    if not skipped_df.isEmpty():
        upsert_batch(skipped_df, None)
        archive.settle()
    archive.sweep()
    return customer_table
