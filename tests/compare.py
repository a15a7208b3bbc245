"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

import math
from collections import Counter
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame


def comparable(value: Any) -> Any:
    """Return a hashable form of a value, with floats rounded to nine significant digits and NaN equal to itself."""
    if isinstance(value, dict):
        return comparable(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(comparable, value))
    if isinstance(value, float):
        return ("float", "nan" if math.isnan(value) else f"{value:.9g}")
    return value


def to_multiset(rows: DataFrame | list) -> Counter:
    """Return the normalized rows as a multiset."""
    return Counter(
        map(comparable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the landing tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} rows too many, such as {sorted(extra, key=repr)[:3]!s:.1500}\n"
        f"{len(missing)} rows missing, such as {sorted(missing, key=repr)[:3]!s:.1500}"
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)
