"""Load customer batches: a full initial load followed by incremental upserts."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.functions.text import timestamp_ntz_literal, quoted, parse_integer
from lakeload.operators.latest import latest_per_key
from lakeload.operators.shape import conform_to_schema
from lakeload.operators.upsert import union_by_name
from lakeload.schemas import CUSTOMER_COLUMNS, INT, LONG, STRING, TIMESTAMP_NTZ, struct
from lakeload.sinks.table import LoadId, Version, VersionedTable, VersionNotFound
from lakeload.sources.csv_files import parse_csv
from lakeload.sources.inbox import FILE_COLUMNS, Archive, Inbox, with_positions
from lakeload.sources.landing import iter_batches

log = logging.getLogger(__name__)

TABLE_COLUMNS = (*CUSTOMER_COLUMNS, "effective_date")

# Stored rows include lineage columns. `position` is the row's position in its source file, or its `row_id`.
STORED_ROW_SCHEMA = struct(
    **dict.fromkeys(CUSTOMER_COLUMNS, STRING),
    effective_date=TIMESTAMP_NTZ,
    batch_no=INT,
    file_id=LONG,
    file_path=STRING,
    position=LONG,
)

# Deduplication orderings: keep a customer's last loaded row, or the last delivered row regardless of load order.
LOAD_ORDER = ("effective_date", "batch_no", "file_id", "file_path", "position")
DELIVERY_ORDER = ("batch_no", "file_id", "file_path", "effective_date", "position")

# Source-provided sequence number, for files that have such a column.
_RECORD_NO = "record_no"
_LINEAGE_COLUMNS = (_RECORD_NO, "batch_no", "file_id", "file_path", "position")

_EPOCH = datetime(1970, 1, 1)


def parse_customer_records(
    files_df: DataFrame, dialect: CsvDialect = COMMA_SEPARATED
) -> DataFrame:
    """Parse customer CSV files into records with every field as a string."""
    return parse_csv(files_df, CUSTOMER_COLUMNS, header=True, dialect=dialect)


class CustomerTable:
    """Customer table with one version per load. Each row carries the `effective_date` of its load.

    `effective_date` is a logical date, not wall-clock time: each load uses the midnight after the
    table's maximum date, so several loads on one day produce future dates. Each version stores its
    maximum day in its properties, so the next load does not need to scan the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        newest_by: Sequence[str] = LOAD_ORDER,
        schema: StructType = STORED_ROW_SCHEMA,
    ):
        self.versions = VersionedTable(spark, location)
        self._newest_by = newest_by
        self._row = schema

    def read(self, version_no: int | None = None) -> DataFrame:
        """Return the customer columns, any extra columns added from CSV headers, and `effective_date`."""
        df = (
            self.versions.read_or_empty(STORED_ROW_SCHEMA)
            if version_no is None
            else self.versions.read(version_no)
        )
        extra_columns = (
            quoted(name)
            for name in df.columns
            if name not in (*TABLE_COLUMNS, *_LINEAGE_COLUMNS)
        )
        return df.select(*CUSTOMER_COLUMNS, *extra_columns, "effective_date")

    def adopt(self, existing_df: DataFrame, one_per_customer: bool = False) -> Version:
        """Initialize the table from existing effective-dated rows, unless it already exists."""
        if latest := self.versions.latest():
            return latest
        df = self._stored_rows(existing_df)
        last_day = df.agg(F.unix_date(F.max("effective_date").cast("date"))).first()[0]
        if one_per_customer:
            df = self._deduplicated(df)
        return self.versions.overwrite(
            df, last_day=last_day, one_per_customer=one_per_customer
        )

    def load(
        self,
        batch_df: DataFrame,
        load_time: datetime | None = None,
        load: LoadId | None = None,
        **properties: Any,
    ) -> Version | None:
        """Run a full load if the table does not exist yet; otherwise upsert the batch.

        A full load keeps all rows, including duplicates, and sets `effective_date` to `load_time`
        (default: now). An empty batch is a no-op and returns None.
        """
        if batch_df.isEmpty():
            return None
        if self.versions.latest():
            return self.upsert(batch_df, load_time, load, **properties)
        epoch_day, dated_df = self._dated(batch_df, None, load_time)
        return self.versions.overwrite(dated_df, load, last_day=epoch_day, **properties)

    def upsert(
        self,
        batch_df: DataFrame,
        load_time: datetime | None = None,
        load: LoadId | None = None,
        **properties: Any,
    ) -> Version:
        """Upsert a batch, keeping one row per `customer_id`. Incoming rows overwrite all columns, even with nulls."""
        current_properties = self.properties()
        epoch_day, dated_df = self._dated(
            batch_df, current_properties.get("last_day"), load_time
        )
        # The first upsert also removes duplicates left by the full load, so it affects every row.
        merge_keys = (
            ["customer_id"] if current_properties.get("one_per_customer") else []
        )
        properties.update(last_day=epoch_day, one_per_customer=True)
        return self.versions.merge(
            dated_df, self._deduplicated, load, merge_keys, **properties
        )

    def append_upsert(
        self, batch_df: DataFrame, load: LoadId | None, **properties: Any
    ) -> None:
        """Upsert by writing only the batch, for frequent small loads. `effective_date` is always at midnight."""
        epoch_day, dated_df = self._dated(
            batch_df,
            self.properties().get("last_day"),
            datetime.combine(date.today(), time()),
        )
        properties.update(last_day=epoch_day, one_per_customer=True)
        self.versions.upsert(
            dated_df, ["customer_id"], self._newest_by, load, **properties
        )
        self.versions.tidy()

    def load_batches(self, batches_df: DataFrame) -> None:
        """Load batches in ascending `batch_no` order, skipping those already loaded or rolled back."""
        for batch_no, batch_df in iter_batches(batches_df):
            current_properties = self.properties()
            load_fn = self.upsert if current_properties else self.load
            batches = [*current_properties.get("batches", []), batch_no]
            load_fn(
                batch_df,
                load=LoadId.of_batch(batch_no),
                batch_no=batch_no,
                batches=batches,
            )

    def withdraw(self, batch_no: int, batches_df: DataFrame) -> Version | None:
        """Roll back a batch by committing a version without it. Return None if the batch is not in the table.

        Restores the last version before the batch and replays the later batches from `batches_df`.
        Their effective dates are known in advance, so all of them are replayed in a single
        shuffle.
        """
        history = self.versions.history()
        loaded_batches = history[-1].properties.get("batches", []) if history else []
        if batch_no not in loaded_batches:
            return None
        remaining_batches = [number for number in loaded_batches if number != batch_no]
        base_version = _find_last_version_before(history, remaining_batches)
        epoch_day = base_version.properties["last_day"]
        replay_dfs = []
        for number in remaining_batches[
            len(base_version.properties.get("batches", [])) :
        ]:
            epoch_day, dated_df = self._dated(
                batches_df.filter(F.col("batch_no") == number), epoch_day
            )
            replay_dfs.append(dated_df)
        restored_df = self.versions.read(base_version.number)
        result_df = (
            self._deduplicated(restored_df, *replay_dfs) if replay_dfs else restored_df
        )
        return self.versions.overwrite(
            result_df, last_day=epoch_day, batches=remaining_batches, withdrawn=batch_no
        )

    def describe_versions(self) -> DataFrame:
        """Return each readable version's batch number, plus row counts and maximum date computed from its files."""
        summary_dfs = []
        for version in self.versions.history():
            date_counts_df = (
                self.versions.read(version.number).groupBy("effective_date").count()
            )
            summary_dfs.append(
                date_counts_df.agg(
                    F.lit(version.number).alias("version_no"),
                    F.lit(version.properties.get("batch_no"))
                    .cast("int")
                    .alias("batch_no"),
                    F.coalesce(F.sum("count"), F.lit(0)).alias("table_rows"),
                    F.max("effective_date").alias("max_effective_date"),
                    F.coalesce(F.max_by("count", "effective_date"), F.lit(0)).alias(
                        "rows_at_max"
                    ),
                )
            )
        return union_by_name(*summary_dfs)

    def properties(self) -> dict[str, Any]:
        """Return the properties of the latest version."""
        latest = self.versions.latest()
        return latest.properties if latest else {}

    def _deduplicated(self, *dfs: DataFrame) -> DataFrame:
        return latest_per_key(union_by_name(*dfs), ["customer_id"], self._newest_by)

    def _stored_rows(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(
            (
                df
                if "position" in df.columns
                else df.withColumnRenamed("row_id", "position")
            ),
            self._row,
        )

    def _dated(
        self,
        batch_df: DataFrame,
        last_day: int | None,
        load_time: datetime | None = None,
    ) -> tuple[int, DataFrame]:
        """Return the next load's epoch day and effective-dated rows, starting at `load_time` if `last_day` is None."""
        if last_day is None:
            start_time = load_time or datetime.now()
            epoch_day = (start_time - _EPOCH).days
            effective_date = timestamp_ntz_literal(start_time)
        else:
            epoch_day = last_day + 1
            effective_date = F.date_from_unix_date(F.lit(last_day + 1))
        return epoch_day, self._stored_rows(
            batch_df.withColumn("effective_date", effective_date)
        )


def load_and_archive(
    spark: SparkSession,
    input_location: str,
    table_location: str,
    archive_location: str,
    load_time: datetime | None = None,
    dialect: CsvDialect = COMMA_SEPARATED,
    by_header: bool = False,
    numbered_by: str = "row_id",
) -> Version | None:
    """Load the CSV files in the input directory and archive them after the load commits.

    By default, fields map to the customer columns by position and header mismatches are logged. With
    `by_header`, each file is read using its own header and extra columns are added to the table schema.
    Deduplication within a load then keeps each customer's record with the highest `numbered_by` value.

    A failed load leaves its files in place. If the previous run stopped between committing and
    archiving, its files are archived first so they are not loaded twice.
    """
    inbox = Inbox(spark, input_location, CUSTOMER_COLUMNS, dialect)
    table = CustomerTable(spark, table_location)
    archive = Archive(inbox, archive_location, table.versions)
    archive.settle()
    if by_header:
        records_df, schema = _read_by_header(
            inbox, table.versions.columns(), numbered_by
        )
        table = CustomerTable(
            spark, table_location, ("effective_date", *_LINEAGE_COLUMNS), schema
        )
    else:
        records_df = inbox.read()
        mismatch_count, example_path = (
            inbox.unexpected_headers().agg(F.count("*"), F.min("file_path")).first()
        )
        if mismatch_count:
            log.warning(
                "%d files were read by position although their header differs, such as %s",
                mismatch_count,
                example_path,
            )
    version = table.load(
        with_positions(records_df), load_time, receipt=archive.write_receipt(records_df)
    )
    archive.settle()
    archive.sweep()
    return version


def _read_by_header(
    inbox: Inbox, existing_columns: Sequence[str], numbered_by: str
) -> tuple[DataFrame, StructType]:
    """Read the inbox by header and return its records with a table schema extended to cover all their columns."""
    records_df = inbox.read_by_header(
        [*CUSTOMER_COLUMNS, *existing_columns],
        reserved=["effective_date", *_LINEAGE_COLUMNS],
    )
    extra_fields = {
        name: STRING
        for name in records_df.columns
        if name not in (*CUSTOMER_COLUMNS, *FILE_COLUMNS)
    }
    if numbered_by in records_df.columns:
        records_df = records_df.withColumn(
            _RECORD_NO, parse_integer(F.col(quoted(numbered_by)), "bigint")
        )
    return records_df, StructType(
        [*STORED_ROW_SCHEMA, *struct(**extra_fields, **{_RECORD_NO: LONG})]
    )


def _find_last_version_before(
    history: Sequence[Version], batches: list[int]
) -> Version:
    """Return the latest version whose loaded batches are a prefix of `batches`."""
    for version in reversed(history):
        loaded_batches = version.properties.get("batches", [])
        if loaded_batches == batches[: len(loaded_batches)]:
            return version
    raise VersionNotFound("no version from before that batch can still be read")
