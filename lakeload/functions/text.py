"""Strict parsers for raw input strings. Invalid values return null instead of raising."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that any dots and backticks in it are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def has_text(text: Column) -> Column:
    """Check whether `text` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse optionally signed ASCII digits as `int` or `bigint`, returning null on overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_decimal_number(text: Column) -> Column:
    """Check whether `text` consists of an optional sign, digits and an optional fractional part."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date and time in `yyyy-MM-dd HH:mm:ss` format as `timestamp_ntz`."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. Passing a datetime to `F.lit` would shift it by the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def matching_check_names(checks: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the checks that evaluate to true, in order, or null if none do."""
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in checks.items())
    )
    return F.when(names != "", names)
