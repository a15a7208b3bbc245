"""Shared helpers for building test data and inspecting query plans and output files."""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as LocalDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeload.schemas import CUSTOMER_COLUMNS

# Small inputs would otherwise be coalesced into a single partition, which hides many bugs.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def create_df(spark: SparkSession, rows: Iterable[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from `rows` and a DDL schema string such as `id string, price long`."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def with_failing_column(df: DataFrame) -> DataFrame:
    """Replace the last column of `df` with an expression that fails during task execution."""
    last_field = df.schema[-1]
    return df.withColumn(
        last_field.name,
        F.when(F.rand() >= 0, F.raise_error("lost disk")).cast(last_field.dataType),
    )


def stop(*arguments: object, **options: object) -> None:
    """Raise `InterruptedError` to simulate a job being interrupted at the patched step."""
    raise InterruptedError("stopped")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of `df`, or its final adaptive plan if an action has already run."""
    with settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ), redirect_stdout(StringIO()) as out:
        df.explain()
    return out.getvalue().partition("== Initial Plan ==")[0]


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written or checkpointed within the context."""
    plans = []
    original_write = LocalDataFrame.write.fget
    original_checkpoint = LocalDataFrame.checkpoint

    def record_plan(df: DataFrame) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            LocalDataFrame,
            "write",
            property(lambda df: original_write(record_plan(df))),
        )
        patch.setattr(
            LocalDataFrame,
            "checkpoint",
            lambda df: original_checkpoint(record_plan(df)),
        )
        yield plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def list_visible_files(directory: Path | str) -> list[str]:
    """Return the sorted relative paths of all non-hidden files under `directory`."""
    root = Path(str(directory).removeprefix("file:"))
    visible_files = (
        path
        for path in root.rglob("*")
        if path.is_file() and not path.name.startswith(("_", "."))
    )
    return sorted(str(path.relative_to(root)) for path in visible_files)


def product(
    id: str | None, category: str | None = "Phones", day: int = 1, **fields: object
) -> dict:
    """Build a valid product record processed on the given `day` of February 2025."""
    timestamp = f"2025-02-{day:02d} 00:00:00"
    return {
        "id": id,
        "category": category,
        "ProcessedTimestamp": timestamp,
        "isCategoryValid": True,
        **fields,
    }


def build_products_json_line(*products: dict) -> str:
    return json.dumps({"products": products}) + "\n"


def build_customer_csv(*records: str) -> str:
    return "\r\n".join([",".join(CUSTOMER_COLUMNS), *records, ""])
