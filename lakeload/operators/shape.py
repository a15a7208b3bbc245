"""DataFrame reshaping: unnesting arrays, flattening structs and conforming to a schema."""

import hashlib
import logging
from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from lakeload.functions.text import quoted

log = logging.getLogger(__name__)

# Source data with more columns than this is treated as malformed.
MAX_DELIVERED_COLUMNS = 10_000

# Column names reserved for internal use by tables and operators.
_RESERVED_COLUMNS = (
    "write_id",
    "_partition_value",
    "_age",
    "_key_hash",
    "_corrupt_record",
    "",
)


def unnest(
    rows: DataFrame,
    array: str,
    fields: Sequence[str],
    position: str = "pos",
    keep_empty: bool = False,
) -> DataFrame:
    """Explode an array of structs into one row per element, with the other columns, its `position` and `fields`.

    A null element produces null fields. A null or empty array produces no rows, or one row of nulls
    if `keep_empty` is set. The selected fields are zipped before the explode, because Spark otherwise
    reads every field of the struct from Parquet as soon as two of them are used.
    """
    other_cols = [quoted(name) for name in rows.columns if name != array]
    field_paths = ", ".join(f"{quoted(array)}.{quoted(field)}" for field in fields)
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = rows.select(
        *other_cols,
        explode(F.expr(f"arrays_zip({field_paths})")).alias(position, "_element"),
    )
    return exploded.selectExpr(*other_cols, quoted(position), "_element.*")


def with_column_once(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown copies a projected expression into the filter. Spark cannot do this with the
    output of a generator, so the expression is wrapped in an explode.
    """
    return rows.select("*", F.explode(F.array(expression)).alias(name))


def flatten(rows: DataFrame, max_levels: int = 0, separator: str = ".") -> DataFrame:
    """Flatten struct fields into top-level columns named `<parent><separator><field>`.

    Flattens up to `max_levels` levels of nesting, or all levels if it is 0. Arrays and maps are left
    unchanged. Raises `ValueError` if the resulting column names collide.
    """
    if max_levels < 0:
        raise ValueError("max_levels must not be negative")

    def iter_leaves(
        name: str, value: Column, data_type: DataType, level: int
    ) -> Iterator[tuple[str, Column]]:
        if not isinstance(data_type, StructType) or 0 < max_levels == level:
            yield name, value
            return
        for field in data_type:
            yield from iter_leaves(
                name + separator + field.name,
                value[field.name],
                field.dataType,
                level + 1,
            )

    columns = [
        leaf
        for root in rows.schema
        for leaf in iter_leaves(root.name, rows[quoted(root.name)], root.dataType, 0)
    ]
    duplicate_names = [
        name
        for name, count in Counter(name.lower() for name, _ in columns).items()
        if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"flattening with {separator!r} gives several columns named {duplicate_names}"
        )
    return rows.select(*(value.alias(name) for name, value in columns))


def column_names(
    fields: Iterable[str], existing_cols: Collection[str], reserved: Collection[str]
) -> dict[str, str]:
    """Map each source field to its column name in a table that already has `existing_cols`.

    Field names are preserved, including special characters. Spark column names are case-insensitive, so a field
    that collides with another column or a `reserved` name gets an alias from `stand_in`, and a warning is logged.
    """
    reserved_names = {name.lower() for name in [*reserved, *_RESERVED_COLUMNS]}
    canonical_names = {name.lower(): name for name in existing_cols}
    columns = {}
    for name in fields:
        is_available = (
            name.lower() not in reserved_names
            and canonical_names.setdefault(name.lower(), name) == name
        )
        columns[name] = name if is_available else stand_in(name)
        if not is_available:
            log.warning(
                "the field %r clashes with another column and is stored as %r",
                name,
                columns[name],
            )
    if len(columns) > MAX_DELIVERED_COLUMNS:
        raise ValueError(
            f"the delivery has more than {MAX_DELIVERED_COLUMNS} different fields"
        )
    return columns


def stand_in(field: str) -> str:
    """Return a column alias for a conflicting field name. The alias is stable across loads."""
    return f"{field}~{hashlib.md5(field.encode()).hexdigest()[:6]}"


def field_of(column: str) -> str:
    """Return the source field name for a column, reversing any `stand_in` alias."""
    field = column.rpartition("~")[0]
    return field if stand_in(field) == column else column


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in its order and casing. Matching ignores case; missing columns are null."""
    source_cols = {name.lower(): quoted(name) for name in rows.columns}
    columns = [
        f"{source_cols.get(name.lower(), 'NULL')} AS {quoted(name)}"
        for name in schema.names
    ]
    return rows.selectExpr(*columns).to(schema.toNullable())


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    return conform_to_schema(spark.range(1).select(), schema).limit(0)
