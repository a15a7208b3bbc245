"""Expose a versioned table's latest snapshot under a stable view name, for readers that do not use this library."""

import hashlib
from collections import defaultdict
from urllib.parse import unquote

from lakeload.functions.text import quoted
from lakeload.sinks import partitions
from lakeload.sinks.formats import FORMATS
from lakeload.sinks.table import WRITE_ID, VersionedTable


def publish_view(table: VersionedTable, view_name: str) -> None:
    """Create or replace a view over the latest version of `table`. `view_name` may be database-qualified.

    The view filters an external table over all data files down to that version's folders. Replacing it is a single
    catalog operation, so readers see either the old or the new snapshot, and no files are moved or deleted.
    """
    version, spark = table.version(), table.spark
    if version.keys:
        raise ValueError(
            f"{table.folder.location} holds superseded rows; compact it before publishing a view"
        )
    file_format = FORMATS[version.file_format]
    partition_by = version.partition_by
    layout = f"{table.folder.location} {file_format.name} {partition_by} {version.schema.json()}"
    external_table = _quote_identifier(
        f"{view_name}_files_{hashlib.md5(layout.encode()).hexdigest()[:8]}"
    )
    partition_columns = [WRITE_ID, *([quoted(partition_by)] if partition_by else [])]
    options = ", ".join(
        f"{key} {_quote_literal(value)}"
        for key, value in file_format.read_options.items()
    )
    raw_value_ddl = (
        f"{partitions.RAW_PARTITION_VALUE_COLUMN} string, " if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({version.schema.toDDL()}, {raw_value_ddl}{WRITE_ID} string) "
        f"USING {file_format.source} {f'OPTIONS ({options})' if options else ''} "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_quote_literal(table.folder / 'data')}"
    )

    partition_specs = []
    labels_by_write = defaultdict(list)
    for folder in version.folders:
        values = [
            _quote_literal(unquote(part.partition("=")[2]))
            for part in folder.split("/")[1:]
        ]
        partition_specs.append(
            f"PARTITION ({', '.join(f'{key} = {value}' for key, value in zip(partition_columns, values))})"
        )
        labels_by_write[values[0]].append(values[-1])
    if partition_specs:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )

    label_expr = f"coalesce({partition_columns[-1]}, {_quote_literal(partitions.HIVE_DEFAULT_PARTITION)})"
    predicate = " OR ".join(
        f"{WRITE_ID} = {write_id} AND {label_expr} IN ({', '.join(labels)})"
        for write_id, labels in labels_by_write.items()
    )
    select_exprs = (
        (
            f"coalesce({partitions.RAW_PARTITION_VALUE_COLUMN}, {quoted(column)}) AS {quoted(column)}"
            if column == partition_by
            else quoted(column)
        )
        for column in version.schema.names
    )
    query = f"SELECT {', '.join(select_exprs)} FROM {external_table} WHERE {predicate or 'false'}"
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(view_name)} AS {query}")


def _quote_identifier(name: str) -> str:
    return ".".join(map(quoted, name.split(".")))


def _quote_literal(text: str) -> str:
    """Quote `text` as a SQL string literal. Dollar signs are escaped to prevent `${name}` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
