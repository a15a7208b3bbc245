"""Parse CSV files landed as raw text into records and fields.

`from_csv` parses a single record and does not report its field count, and the CSV reader only accepts
files. All regex quantifiers below are possessive, so matching takes linear time and constant stack
space regardless of field length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.text import BYTE_ORDER_MARK

_LINE_END_PATTERN = r"\r?\n|\z"


def _literal(character: str) -> str:
    if len(character) != 1 or character in "\r\n":
        raise ValueError(
            f"expected one character other than a line break, got {character!r}"
        )
    return re.escape(character)


class CsvDialect:
    """CSV separator and quote settings. Lines end in CRLF or LF, and quotes are escaped by doubling."""

    def __init__(self, separator: str = ",", quote: str = '"'):
        self.separator = separator
        self.quote = quote
        self._separator = _literal(separator)
        quote_pattern = _literal(quote)
        quoted_field = rf"{quote_pattern}(?:[^{quote_pattern}]++|{quote_pattern}{quote_pattern})*+{quote_pattern}"
        self._field = rf"(?:{quoted_field})?+(?:[^{self._separator}\r\n]++|\r(?!\n))*+"
        # Fast path: most records contain no quotes and do not need field-by-field matching.
        unquoted_record = rf"[^{quote_pattern}\r\n]++(?={_LINE_END_PATTERN})"
        self._record = (
            rf"{unquoted_record}|{self._field}(?:{self._separator}{self._field})*+"
        )

    def records(self, text: Column) -> Column:
        """Split text into records in order, dropping line terminators, empty lines and the byte order mark."""
        return F.regexp_extract_all(
            text,
            F.lit(rf"(?!{_LINE_END_PATTERN}|\A{BYTE_ORDER_MARK})(?:{self._record})"),
            0,
        )

    def fields(self, record: Column) -> Column:
        """Split a record into raw fields, preserving quotes."""
        quote_aware_fields = F.regexp_extract_all(
            F.concat(F.lit(self.separator), record),
            F.lit(f"{self._separator}({self._field})"),
            1,
        )
        return F.when(record.contains(self.quote), quote_aware_fields).otherwise(
            F.split(record, self._separator)
        )

    def value(self, field: Column) -> Column:
        """Unquote and unescape a raw field without trimming it. Empty fields become null."""
        escaped_quote = self.quote * 2
        is_quoted = (
            field.startswith(self.quote)
            & field.endswith(self.quote)
            & (field != self.quote)
        )
        unquoted = F.replace(
            F.substring(field, 2, F.length(field) - 2),
            F.lit(escaped_quote),
            F.lit(self.quote),
        )
        return (
            F.when(field.isin("", escaped_quote), None)
            .when(is_quoted, unquoted)
            .otherwise(field)
        )


COMMA_SEPARATED = CsvDialect()
