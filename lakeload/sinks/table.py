"""Versioned output tables, where each commit publishes a complete, numbered snapshot.

    <table>/data/write_id=<random>/[<column>=<value>/]part-*    immutable data files written by Spark
    <table>/_versions/<number>.json                             manifest listing a version's folders
    <table>/_versions/<number>.first                            marks all earlier versions as expired

A load writes a new data folder, then commits it with a small manifest. Readers see no change until
the manifest exists, so a failed load leaves the previous version intact and no job overwrites the
files it is reading. A table supports a single writer; a concurrent writer fails on commit.

Streaming writes are append-only. A version with `keys` may store several rows per key; reads return the latest.
"""

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.text import quoted
from lakeload.operators.compare import row_differences
from lakeload.operators.latest import latest_per_key
from lakeload.operators.shape import empty_frame
from lakeload.operators.upsert import Combine, combine_affected
from lakeload.sinks import partitions
from lakeload.sinks.folder import Folder
from lakeload.sinks.formats import FORMATS, MAX_ROWS_PER_FILE, PARQUET, FileFormat

# Below this size, shuffling all existing rows is cheaper than identifying the ones a load affects.
LARGE_TABLE_BYTES = 2**30

# `tidy` triggers compaction when a version references more writes than this.
MAX_WRITES = 16

WRITE_ID = "write_id"
_BATCH_PARTITION_PREFIX = "batch_no="

# Metadata columns set by `amend`: the version that changed a row, and whether it was an insert or a delete.
_AMENDED_IN = "_amended_in"
_IS_PRESENT = "_is_present"


class VersionNotFound(LookupError):
    """Raised when the requested version was never committed or has expired."""


class LoadId(NamedTuple):
    """Idempotency key for a load. Loads that share a name must use increasing steps."""

    name: str
    step: int = 0

    @classmethod
    def of_batch(cls, batch_no: int | None) -> "LoadId | None":
        """Return the load ID for a batch, or None for an unnumbered batch, whose replays cannot be detected."""
        return None if batch_no is None else cls(f"{_BATCH_PARTITION_PREFIX}{batch_no}")


@dataclass(frozen=True)
class Version:
    """A version manifest. `loads` is cumulative across versions; `properties` applies only to this one."""

    number: int
    file_format: str
    partition_by: str | None
    schema: StructType
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)
    keys: list[str] = field(default_factory=list)
    newest_by: list[str] = field(default_factory=list)

    def holds(self, load: LoadId | None) -> bool:
        return (
            load is not None
            and load.name in self.loads
            and load.step <= self.loads[load.name]
        )

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()}, indent=1)

    @classmethod
    def from_json(cls, text: str) -> "Version":
        fields = json.loads(text)
        return cls(**{**fields, "schema": StructType.fromJson(fields["schema"])})


class VersionedTable:
    """A versioned table at `location`. Writes use the given format and partitioning; reads use the manifest's.

    Writes accept an optional `load` ID and are a no-op if that load is already committed.
    Extra keyword arguments are stored as the `properties` of the new version.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
        max_rows_per_file: int = MAX_ROWS_PER_FILE,
    ):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._format = file_format
        self._partition_by = partition_by
        self._max_rows_per_file = max_rows_per_file
        self._own_folders: set[str] = set()
        self._last_seen: int | None = None

    def version_numbers(self) -> list[int]:
        """Return the unexpired version numbers in ascending order."""
        entries = [name.partition(".") for name in self.folder.children("_versions")]
        version_files = [
            (int(number), kind) for number, _, kind in entries if number.isdecimal()
        ]
        min_version = max(
            (number for number, kind in version_files if kind == "first"), default=0
        )
        return sorted(
            number
            for number, kind in version_files
            if kind == "json" and number >= min_version
        )

    def version(self, number: int | None = None) -> Version:
        """Return the manifest of an unexpired version, defaulting to the latest."""
        numbers = [
            candidate
            for candidate in self.version_numbers()
            if number in (None, candidate)
        ]
        if not numbers:
            raise VersionNotFound(
                f"{self.folder.location} has no version {'yet' if number is None else number}"
            )
        return self._version_file(numbers[-1])

    def history(self) -> list[Version]:
        return [self._version_file(number) for number in self.version_numbers()]

    def latest(self) -> Version | None:
        """Return the latest version, or None if the table does not exist yet.

        Only the first call lists the versions, so a stream does not slow down as its history grows.
        """
        number = (
            max(self.version_numbers(), default=-1)
            if self._last_seen is None
            else self._last_seen
        )
        while self.folder.has(_version_file_path(number + 1)):
            number += 1
        self._last_seen = number
        return self._version_file(number) if number >= 0 else None

    def holds(self, load: LoadId | None) -> bool:
        """Return whether `load` has already been committed."""
        latest = self.latest()
        return latest is not None and latest.holds(load)

    def last_batch(self) -> int:
        """Return the highest committed batch number, or 0 if there is none."""
        latest = self.latest()
        batches = (
            [name for name in latest.loads if name.startswith(_BATCH_PARTITION_PREFIX)]
            if latest
            else []
        )
        return max(
            (int(name.removeprefix(_BATCH_PARTITION_PREFIX)) for name in batches),
            default=0,
        )

    def read(self, number: int | None = None) -> DataFrame:
        """Read a version, defaulting to the latest. The result is a snapshot, unaffected by later loads."""
        version = self.version(number)
        return _filter_active_rows(self._scan(version, version.folders))

    def read_or_empty(self, schema: StructType) -> DataFrame:
        """Read the latest version, or return an empty DataFrame with `schema` if the table does not exist yet."""
        base = self._base(schema)
        return _filter_active_rows(self._scan(base, base.folders))

    def read_partition(self, value: str | None) -> DataFrame:
        """Read the partition for `value` from the latest version, without listing other partitions."""
        version = self.version()
        partition_value_df = self.spark.range(1).select(
            F.lit(value).cast("string").alias(version.partition_by)
        )
        return self._scan(
            version, self._folders_touched_by(partition_value_df, version)
        )

    def columns(self) -> list[str]:
        """Return the latest version's column names, or an empty list if the table does not exist yet."""
        latest = self.latest()
        return latest.schema.names if latest else []

    def locations(self) -> list[str]:
        """Return the latest version's data folders, for readers that do not use this library."""
        return [self.folder / name for name in self.version().folders]

    def overwrite(
        self, rows: DataFrame, load: LoadId | None = None, **properties: Any
    ) -> Version:
        """Replace the table's contents with `rows` in a new version."""
        base = self._base(rows.schema)
        if base.holds(load):
            return base
        return self._publish(
            base, rows.schema, [], self.write_unpublished(rows), load, properties
        )

    def append(
        self, rows: DataFrame, load: LoadId | None = None, **properties: Any
    ) -> Version:
        """Append `rows` in a new version without rewriting existing files."""
        base = self._base(rows.schema)
        if base.holds(load):
            return base
        return self._publish(
            base,
            rows.schema,
            base.folders,
            self.write_unpublished(rows),
            load,
            properties,
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        newest_by: Sequence[str],
        load: LoadId | None = None,
        **properties: Any,
    ) -> Version:
        """Upsert with merge-on-read: deduplicate and append `rows`, leaving reads to resolve the latest row per key.

        Columns in `newest_by` that are missing from the table are ignored.
        """
        base = self._base(rows.schema)
        if base.holds(load):
            return base
        deduplicated_df = latest_per_key(
            rows, keys, [name for name in newest_by if name in rows.columns]
        )
        order_columns = [
            name
            for name in newest_by
            if name in rows.columns or name in base.schema.names
        ]
        keyed_base = replace(base, keys=list(keys), newest_by=order_columns)
        return self._publish(
            keyed_base,
            rows.schema,
            base.folders,
            self.write_unpublished(deduplicated_df),
            load,
            properties,
        )

    def amend(
        self, before_df: DataFrame, after_df: DataFrame, load: LoadId | None = None
    ) -> Version:
        """Replace `before_df` with `after_df`, writing only inserts and tombstones. Table rows must be distinct."""
        change_columns = {
            _AMENDED_IN: F.lit(self._base(after_df.schema).number + 1),
            _IS_PRESENT: F.col("surplus") > 0,
        }
        changes_df = (
            row_differences(after_df, before_df)
            .withColumns(change_columns)
            .drop("surplus")
        )
        return self.upsert(changes_df, after_df.columns, [_AMENDED_IN], load)

    def replace_partitions(
        self, rows: DataFrame, load: LoadId | None = None, **properties: Any
    ) -> Version:
        """Replace only the partitions present in `rows` (dynamic partition overwrite)."""
        if self._partition_by is None:
            raise ValueError(f"{self.folder.location} is not partitioned")
        base = self._base(rows.schema)
        if base.holds(load):
            return base
        new_folders = self.write_unpublished(rows)
        replaced_labels = set(map(partitions.label_of_folder, new_folders))
        retained_folders = [
            name
            for name in base.folders
            if partitions.label_of_folder(name) not in replaced_labels
        ]
        return self._publish(
            base, rows.schema, retained_folders, new_folders, load, properties
        )

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Combine,
        load: LoadId | None = None,
        keys: Sequence[str] = (),
        **properties: Any,
    ) -> Version:
        """Replace existing rows with `merge_fn(existing_df, incoming_df)`. A missing table is treated as empty.

        Only partitions present in `incoming_df` are read and rewritten. Pass `keys` only if `merge_fn`
        leaves rows with no matching incoming key unchanged; on large tables, those rows then skip
        the shuffle.
        """
        base = self._base(incoming_df.schema)
        if base.holds(load):
            return base
        affected_folders = self._folders_touched_by(incoming_df, base)
        existing_df = self._scan(base, affected_folders)
        if keys and sum(map(self.folder.size, affected_folders)) > LARGE_TABLE_BYTES:
            merged_df = combine_affected(existing_df, incoming_df, keys, merge_fn)
        else:
            merged_df = merge_fn(existing_df, incoming_df)
        retained_folders = _exclude_folders(base.folders, affected_folders)
        return self._publish(
            base,
            merged_df.schema,
            retained_folders,
            self.write_unpublished(merged_df),
            load,
            properties,
        )

    def write_unpublished(self, rows: DataFrame) -> list[str]:
        """Stage `rows` in a new, uncommitted folder. Return its partition paths, or its own path if unpartitioned."""
        write_folder = f"data/{WRITE_ID}={uuid.uuid4().hex}"
        self._format.write(
            rows,
            self.folder / write_folder,
            self._partition_by,
            self._max_rows_per_file,
        )
        new_folders = (
            self._partitions_in(write_folder) if self._partition_by else [write_folder]
        )
        self._own_folders.update(new_folders)
        return new_folders

    def restore(self, number: int) -> Version:
        """Recommit an earlier version without copying its files. Later loads no longer count as committed."""
        return self._commit(
            replace(self.version(number), number=self.version().number + 1)
        )

    def compact(self) -> Version:
        """Rewrite the table into fewer, larger files, dropping superseded rows."""
        base = self.version()
        return self._rewrite(base, base.folders)

    def tidy(self) -> None:
        """Compact recent writes once the write count exceeds `MAX_WRITES`, so a stream can append indefinitely.

        Compaction is size-tiered: an older write is included only if it is no larger than the newer ones combined.
        A row is rewritten about once each time the table doubles, and small appends don't rewrite a large table.
        """
        base = self.latest()
        folders_by_write: dict[str, list[str]] = {}
        for name in base.folders if base else ():
            folders_by_write.setdefault(name.split("/")[1], []).append(name)
        if len(folders_by_write) > MAX_WRITES:
            selected_folders, selected_bytes = [], 0
            for write_count, folders in enumerate(reversed(folders_by_write.values())):
                write_bytes = sum(map(self.folder.size, folders))
                if write_count >= MAX_WRITES // 2 and write_bytes > selected_bytes:
                    break
                selected_folders = folders + selected_folders
                selected_bytes = selected_bytes + write_bytes
            self._rewrite(base, selected_folders)

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest `keep` versions and clean up unreferenced folders.

        Only folders written by this instance are deleted. The locations of other orphaned folders,
        left by earlier runs or failed writes, are returned for storage-level cleanup.
        """
        if keep < 1:
            raise ValueError("the newest version cannot expire")
        version_numbers = self.version_numbers()
        if not version_numbers:
            return []
        if len(version_numbers) > keep:
            self.folder.publish_text(
                _version_file_path(version_numbers[-keep], "first"), ""
            )
        referenced_folders = {
            name
            for number in version_numbers[-keep:]
            for name in self._version_file(number).folders
        }
        for name in self._own_folders - referenced_folders:
            self.folder.remove(name)
        self._own_folders &= referenced_folders
        write_folders = [
            f"data/{child}"
            for child in self.folder.children("data")
            if child.startswith(WRITE_ID)
        ]
        existing_folders = sorted(
            name
            for folder in write_folders
            for name in self._partitions_in(folder) or [folder]
        )
        return [
            self.folder / name
            for name in existing_folders
            if name not in referenced_folders
        ]

    def _version_file(self, number: int) -> Version:
        return Version.from_json(self.folder.read_text(_version_file_path(number)))

    def _base(self, schema: StructType) -> Version:
        """Return the latest version, or an empty placeholder (version -1) with `schema` for a new table."""
        return self.latest() or Version(
            -1, self._format.name, self._partition_by, schema
        )

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_frame(self.spark, version.schema)
        df = FORMATS[version.file_format].read(
            self.spark,
            [self.folder / name for name in folders],
            StructType(list(version.schema)).add(WRITE_ID, "string"),
            version.partition_by,
            basePath=self.folder / "data",
        )
        df = df.drop(WRITE_ID)
        return (
            latest_per_key(df, version.keys, version.newest_by) if version.keys else df
        )

    def _rewrite(self, base: Version, folders: list[str]) -> Version:
        """Compact the given `folders` of `base` and commit the result as a new version."""
        retained_folders = _exclude_folders(base.folders, folders)
        df = self._scan(base, folders)
        if not retained_folders:
            df = _filter_active_rows(df)
            base = replace(base, schema=df.schema.toNullable(), keys=[], newest_by=[])
        partition_columns = (
            [F.col(quoted(base.partition_by))] if base.partition_by else []
        )
        target_table = VersionedTable(
            self.spark,
            self.folder.location,
            FORMATS[base.file_format],
            base.partition_by,
        )
        new_folders = target_table.write_unpublished(
            df.hint("rebalance", *partition_columns)
        )
        return self._commit(
            replace(
                base, number=base.number + 1, folders=retained_folders + new_folders
            )
        )

    def _folders_touched_by(self, rows: DataFrame, version: Version) -> list[str]:
        """Return the existing folders for the partitions in `rows`. Labels of new partitions are not collected."""
        if version.partition_by is None or not version.folders:
            return version.folders
        labels = {name: partitions.label_of_folder(name) for name in version.folders}
        partition_col = F.col(quoted(version.partition_by))
        label_col = F.col("label")
        incoming_labels_df = (
            rows.select(partition_col)
            .distinct()
            .select(partitions.label(partition_col).alias("label"))
        )
        affected_labels = {
            row.label
            for row in incoming_labels_df.filter(
                label_col.isNull() | label_col.isin(set(labels.values()))
            ).collect()
        }
        return [name for name in version.folders if labels[name] in affected_labels]

    def _partitions_in(self, name: str) -> list[str]:
        return sorted(
            f"{name}/{child}" for child in self.folder.children(name) if "=" in child
        )

    def _publish(
        self,
        base: Version,
        schema: StructType,
        kept: list[str],
        new_folders: list[str],
        load: LoadId | None,
        properties: Mapping[str, Any],
    ) -> Version:
        """Commit the next version, combining the folders retained from `base` (`kept`) with `new_folders`."""
        if kept and (base.file_format, base.partition_by) != (
            self._format.name,
            self._partition_by,
        ):
            raise ValueError(
                f"{self.folder.location} is stored in another format or partitioning"
            )
        version = Version(
            number=base.number + 1,
            file_format=self._format.name,
            partition_by=self._partition_by,
            schema=(_widened(base.schema, schema) if kept else schema).toNullable(),
            folders=kept + new_folders,
            loads={**base.loads, load.name: load.step} if load else base.loads,
            properties=dict(properties),
            keys=base.keys if kept else [],
            newest_by=base.newest_by if kept else [],
        )
        return self._commit(version)

    def _commit(self, version: Version) -> Version:
        self.folder.publish_text(_version_file_path(version.number), version.to_json())
        return version


def _exclude_folders(folders: Sequence[str], excluded: Sequence[str]) -> list[str]:
    excluded_set = set(excluded)
    return [name for name in folders if name not in excluded_set]


def _filter_active_rows(rows: DataFrame) -> DataFrame:
    """Filter out the tombstones written by `amend` and drop its metadata columns."""
    if _IS_PRESENT not in rows.columns:
        return rows
    return rows.filter(F.coalesce(_IS_PRESENT, F.lit(True))).drop(
        _AMENDED_IN, _IS_PRESENT
    )


def _version_file_path(number: int, kind: str = "json") -> str:
    return f"_versions/{number:010d}.{kind}"


def _widened(existing_schema: StructType, incoming_schema: StructType) -> StructType:
    """Merge schemas by appending new columns. Type changes are rejected so that existing files stay readable."""
    fields_by_name = {column.name.lower(): column for column in existing_schema}
    for column in incoming_schema:
        existing_column = fields_by_name.setdefault(column.name.lower(), column)
        if existing_column.simpleString() != column.simpleString():
            raise ValueError(
                f"{column.simpleString()} does not match the stored {existing_column.simpleString()}"
            )
    return StructType(list(fields_by_name.values()))
