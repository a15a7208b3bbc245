"""Ingest CSV files from an inbox folder and archive them once they are loaded."""

import uuid
from collections.abc import Collection, Sequence
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.functions.text import quoted
from lakeload.operators.upsert import union_by_name
from lakeload.runtime import stage_as_parquet
from lakeload.sinks.folder import Folder
from lakeload.sinks.table import VersionedTable
from lakeload.sources import file_tasks
from lakeload.sources.csv_files import read_csv, read_csv_by_header, read_headers
from lakeload.sources.landing import UNLIMITED_FILE_AGE_OPTIONS

# Source file metadata columns added to every inbox record.
FILE_COLUMNS = ("batch_no", "file_id", "file_path", "size", "modified")

_CSV_GLOB_OPTIONS = {"pathGlobFilter": "*.[cC][sS][vV]"}
_FILE_ENTRY_SCHEMA = "name string, size long, modified long"


def with_numbered_paths(files_df: DataFrame) -> DataFrame:
    """Add a `file_path` column of the form `batch-<batch_no>/<file_id>_<file_name>`, sanitizing the file name."""
    stem = F.regexp_replace(
        F.regexp_replace("file_name", r"\.csv\z", ""), "[^A-Za-z0-9_-]", "_"
    )
    return files_df.withColumn(
        "file_path",
        F.format_string("batch-%d/%d_%.100s.csv", "batch_no", "file_id", stem),
    )


def deliver(files_df: DataFrame, location: str) -> None:
    """Write each row's `body` to its relative `file_path` under `location`, e.g. for reprocessing."""
    folder = Folder(files_df.sparkSession, location)
    folder.create()
    files_df.select("file_path", "body").foreachPartition(
        partial(file_tasks.write_files, folder.location)
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List the relative `name`, `size` and `modified` time of each non-hidden file under a fully qualified location.

    Spark's built-in readers skip empty files, so executors traverse the folder breadth-first instead.
    """
    list_children = partial(file_tasks.list_children, location)
    level_dfs = []
    folders_df = spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
    while not level_dfs or not folders_df.isEmpty():
        level_dfs.append(
            stage_as_parquet(
                _repartition_across_cores(folders_df).mapInArrow(
                    list_children, _FILE_ENTRY_SCHEMA
                ),
                "listing",
            )
        )
        folders_df = level_dfs[-1].filter("size IS NULL").select("name")
    return union_by_name(*level_dfs).filter("size IS NOT NULL")


def with_positions(records_df: DataFrame) -> DataFrame:
    """Add a `position` that increases within each file. One task reads each file in order, including on retries."""
    return records_df.withColumn("position", F.monotonically_increasing_id())


class Inbox:
    """Recursive reader for a folder of `.csv` files with headers. Names starting with `_` or `.` are ignored.

    Each record includes its source file's `file_path`, `size` and `modified` time. `batch_no` and `file_id`
    are parsed from paths ending like `batch-3/17_accounts.csv`, and are null otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: Sequence[str],
        dialect: CsvDialect = COMMA_SEPARATED,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._columns = columns
        self._dialect = dialect

    def read(self) -> DataFrame:
        """Read the files currently in the inbox. The DataFrame does not pick up files that arrive later."""
        return self._records(self.spark.read)

    def read_by_header(
        self, existing_columns: Collection[str], reserved: Collection[str]
    ) -> DataFrame:
        """Like `read`, but derive the columns from the file headers; see `read_csv_by_header`."""
        reader = self.spark.read.options(**_CSV_GLOB_OPTIONS)
        reserved_columns = [*FILE_COLUMNS, *reserved]
        return _with_file_columns(
            read_csv_by_header(
                reader,
                self.folder.location,
                existing_columns,
                reserved_columns,
                self._dialect,
            )
        )

    def unexpected_headers(self) -> DataFrame:
        """Return the `file_path` and `names` of files whose header does not match the expected columns in order."""
        headers_df = read_headers(
            self.spark.read.options(**_CSV_GLOB_OPTIONS),
            self.folder.location,
            self._dialect,
        )
        return headers_df.filter(F.col("names") != F.lit(list(self._columns)))

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream records from files as they arrive, processing each path once regardless of file age."""
        reader = self.spark.readStream.options(**UNLIMITED_FILE_AGE_OPTIONS)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return self._records(reader)

    def _records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.options(**_CSV_GLOB_OPTIONS)
        return _with_file_columns(
            read_csv(reader, self.folder.location, self._columns, dialect=self._dialect)
        )


class Archive:
    """Moves inbox files to `location` only after they have been committed to `table`.

    Each load writes a receipt (a list of its source files) and references it in the version it commits.
    `settle` reads the committed receipt, so it can recover from a run that failed between commit and archival.
    """

    def __init__(self, inbox: Inbox, location: str, table: VersionedTable):
        self._spark = inbox.spark
        self._inbox = inbox.folder
        self._target = Folder(inbox.spark, location).location
        self._table = table
        if f"{self._target}/".startswith(self._inbox / ""):
            raise ValueError("the archive must lie outside the input folder")
        if urlsplit(self._target)[:2] != urlsplit(self._inbox.location)[:2]:
            raise ValueError(
                "the archive must be on the file system of the input folder"
            )

    def write_receipt(self, records_df: DataFrame) -> str:
        """Write the source file list to the table folder and return its path for the version's `receipt` property."""
        # Spark reports file paths as URIs with literal plus signs, which url_decode would turn into spaces.
        encoded_path = F.regexp_replace("file_path", r"\A[^/]*(//[^/]*)?", "")
        path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
        files_df = (
            records_df.select("file_path", "size", "modified")
            .distinct()
            .select(
                F.substr(path, F.lit(len(self._inbox.path.rstrip("/")) + 2)).alias(
                    "name"
                ),
                "size",
                "modified",
            )
        )
        receipt_path = f"_receipts/{uuid.uuid4().hex}"
        files_df.write.parquet(self._table.folder / receipt_path)
        return receipt_path

    def settle(self) -> None:
        """Archive the latest version's source files, unless they are already archived."""
        latest = self._table.latest()
        receipt_path = latest.properties.get("receipt") if latest else None
        if receipt_path and not self._table.folder.has(f"{receipt_path}.archived"):
            files_df = self._spark.read.schema(_FILE_ENTRY_SCHEMA).parquet(
                self._table.folder / receipt_path
            )
            _repartition_across_cores(files_df).foreachPartition(
                partial(file_tasks.move_files, self._inbox.location, self._target)
            )
            self._table.folder.publish_text(f"{receipt_path}.archived", "")

    def sweep(self) -> None:
        """Archive empty and header-only files, which never appear in a receipt."""
        remaining_files_df = list_files(self._spark, self._inbox.location).filter(
            F.lower("name").endswith(".csv")
        )
        move_empty_files = partial(
            file_tasks.move_files_without_records, self._inbox.location, self._target
        )
        _repartition_across_cores(remaining_files_df).foreachPartition(move_empty_files)


def _repartition_across_cores(entries_df: DataFrame) -> DataFrame:
    """Repartition entries across all cores. The rows are small, but each requires a file system call."""
    return entries_df.repartition(
        entries_df.sparkSession.sparkContext.defaultParallelism, "name"
    )


def _with_file_columns(records_df: DataFrame) -> DataFrame:
    path_suffix = F.substring_index("_metadata.file_path", "/", -2)
    return records_df.select(
        *(quoted(name) for name in records_df.columns if name != "_metadata"),
        _extract_number(path_suffix, r"\Abatch-(-?[0-9]+)/")
        .try_cast("int")
        .alias("batch_no"),
        _extract_number(path_suffix, "/(-?[0-9]+)_")
        .try_cast("bigint")
        .alias("file_id"),
        "_metadata.file_path",
        F.col("_metadata.file_size").alias("size"),
        F.unix_seconds("_metadata.file_modification_time").alias("modified"),
    )


def _extract_number(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
