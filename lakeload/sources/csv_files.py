"""Read CSV input from files or from strings in a `body` column.

Both use the same rules: lines end in CRLF or LF, empty lines are skipped, and fields are mapped by
position without trimming. Empty and missing fields become null, and extra fields are dropped.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lakeload.functions.csv_text import COMMA_SEPARATED, CsvDialect
from lakeload.functions.text import BYTE_ORDER_MARK
from lakeload.operators.joins import lookup_join
from lakeload.operators.shape import MAX_DELIVERED_COLUMNS, column_names
from lakeload.runtime import stage_as_parquet
from lakeload.schemas import STRING, struct


def parse_csv(
    files: DataFrame,
    columns: Sequence[str],
    header: bool = True,
    dialect: CsvDialect = COMMA_SEPARATED,
) -> DataFrame:
    """Explode `body` into one row per record: the file's other columns, its `position` and `columns` as strings."""
    passthrough_columns = [name for name in files.columns if name != "body"]
    records_df = files.select(
        *passthrough_columns,
        F.posexplode(dialect.records(F.col("body"))).alias("position", "_record"),
    )
    if header:
        records_df = records_df.filter("position > 0")
    fields_df = records_df.select(
        *passthrough_columns,
        "position",
        dialect.fields(F.col("_record")).alias("_fields"),
    )
    values = (
        dialect.value(F.get("_fields", index)).alias(name)
        for index, name in enumerate(columns)
    )
    return fields_df.select(*passthrough_columns, "position", *values)


def read_csv(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    columns: Sequence[str],
    header: bool = True,
    dialect: CsvDialect = COMMA_SEPARATED,
) -> DataFrame:
    """Recursively read the CSV files under `location` as string columns. Files may be of any size.

    `reader` is `spark.read` or `spark.readStream`.
    """
    records_df = _read_values(reader, location, len(columns), header, dialect)
    return records_df.select(
        *(F.get("_values", index).alias(name) for index, name in enumerate(columns))
    )


def read_headers(
    reader: DataFrameReader, location: str, dialect: CsvDialect = COMMA_SEPARATED
) -> DataFrame:
    """Return the `file_path` and header `names` of each non-empty file.

    Empty names and repeats of an earlier name are suffixed with their zero-based position.
    """

    def disambiguate_name(name: Column, index: Column) -> Column:
        is_first = F.array_position("names", name) == index + 1
        return F.when(is_first, name).otherwise(
            F.concat(F.coalesce(name, F.lit("_c")), index.cast("string"))
        )

    records_df = _read_values(reader, location, 1, False, dialect).select(
        "_metadata.file_path",
        "_values",
        F.monotonically_increasing_id().alias("position"),
    )
    names = F.transform(
        F.min_by("_values", "position"), lambda name: F.rtrim(name, F.lit("\r"))
    )
    return (
        records_df.groupBy("file_path")
        .agg(names.alias("names"))
        .withColumn("names", F.transform("names", disambiguate_name))
    )


def read_csv_by_header(
    reader: DataFrameReader,
    location: str,
    existing_columns: Collection[str] = (),
    reserved: Collection[str] = (),
    dialect: CsvDialect = COMMA_SEPARATED,
) -> DataFrame:
    """Read the CSV files under `location`, using the union of their headers as string columns.

    Fields are mapped by each file's own header, and missing columns are null. `existing_columns` and `reserved`
    are passed to `column_names`. The `_metadata` column describes each record's source file.
    """
    headers_df = stage_as_parquet(read_headers(reader, location, dialect), "headers")
    positions_by_name = headers_df.select(
        F.posexplode("names").alias("place", "name")
    ).groupBy("name")
    header_fields = (
        positions_by_name.agg(F.max("place").alias("place"))
        .orderBy("place", "name")
        .take(MAX_DELIVERED_COLUMNS + 1)
    )
    column_mapping = column_names(
        (row.name for row in header_fields), existing_columns, [*reserved, "_metadata"]
    )
    records_df = _read_values(
        reader,
        location,
        header_fields[-1].place + 1 if header_fields else 1,
        True,
        dialect,
    )
    records_df = records_df.select(
        "_values", F.col("_metadata").alias("file"), "_metadata.file_path"
    )
    values = (
        F.get("_values", F.array_position("names", name).cast("int") - 1).alias(column)
        for name, column in column_mapping.items()
    )
    joined_df = lookup_join(
        records_df, headers_df, ["file_path"], "inner", measured=True
    )
    return joined_df.select(*values, F.col("file").alias("_metadata"))


def read_typed_csv(
    spark: SparkSession,
    location: str,
    schema: StructType | None = None,
    dialect: CsvDialect = COMMA_SEPARATED,
) -> DataFrame:
    """Read CSV files with a header into typed columns, inferring the schema if none is given."""
    return spark.read.options(**_build_csv_options(dialect)).csv(
        location, schema, header=True, inferSchema=schema is None
    )


def _build_csv_options(dialect: CsvDialect) -> dict[str, str]:
    return {
        "sep": dialect.separator,
        "quote": dialect.quote,
        "escape": dialect.quote,
        "charToEscapeQuoteEscaping": dialect.quote,
        "multiLine": "true",
        "recursiveFileLookup": "true",
        # The default buffer of a million characters is allocated for every file, regardless of its size.
        "inputBufferSize": str(2**16),
    }


def _read_values(
    reader: DataFrameReader | DataStreamReader,
    location: str,
    num_columns: int,
    header: bool,
    dialect: CsvDialect,
) -> DataFrame:
    """Read each record into a `_values` array whose first `num_columns` elements match `parse_csv` exactly.

    Spark rewrites quoted line breaks when it auto-detects line endings, so the separator is fixed to LF and
    CR-only lines are skipped as comments. A trailing CR in a record's last value is then ambiguous: it may or
    may not have been quoted. Spark exposes the raw text of records with too few fields in the corrupt record
    column, so the schema declares one extra field and the values are parsed from that raw text.
    """
    field_names = [f"field{index}" for index in range(num_columns + 1)]
    reader = reader.schema(
        struct(**dict.fromkeys([*field_names, "record"], STRING))
    ).options(**_build_csv_options(dialect))
    df = reader.options(
        header=header, lineSep="\n", comment="\r", columnNameOfCorruptRecord="record"
    ).csv(location)
    if not header:
        # Spark parses a file containing only a byte order mark (BOM) as a record with a single NUL.
        is_bom_sized = F.col("_metadata.file_size") == len(BYTE_ORDER_MARK.encode())
        df = df.filter(~(is_bom_sized & F.col(field_names[0]).eqNullSafe("\0")))
    reparsed_values = F.transform(dialect.fields(F.col("record")), dialect.value)
    return df.select(
        F.coalesce(reparsed_values, F.array(*field_names)).alias("_values")
    )
