"""Preserve the raw text of JSON values that are parsed as strings.

`from_json` re-serialises these values: `4.50` becomes `4.5` and arrays lose their whitespace. JSON strings are
unaffected, so other values are quoted before parsing. A regex prefilter selects the few documents that need
quoting, and only those are sent to the Python UDF.
"""

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

_PLAIN_ELEMENT_PATTERN = r'(?:"[^"\\\x{10000}-\x{10FFFF}]*+"|null)'
_PLAIN_NUMBER_PATTERN = r"(?:0|-?[1-9][0-9]*+|[0-9]{1,4}\.(?:[0-9]|[0-9][1-9]))[\s,}]"
_UNCHANGED_VALUE_PATTERN = rf'["tfn]|{_PLAIN_NUMBER_PATTERN}|\[(?:{_PLAIN_ELEMENT_PATTERN}(?:,{_PLAIN_ELEMENT_PATTERN})*+)?+\]'
_COLON_PATTERN = r"\s*+:\s*+"
_STRING_ARRAY_PATTERN = rf'{_COLON_PATTERN}\[(?:[\s,]++|null|"(?:[^"\\]++|\\.)*+")*+\]'
_SEPARATOR_PATTERN = re.compile(r"[ \t\r\n,:]*")


def quote_raw_values(
    text: Column,
    schema: StructType,
    any_case: bool = False,
    unknown_as_text: bool = False,
) -> Column:
    """Replace each value that `schema` reads as a string with a JSON string of its raw text.

    With `any_case`, top-level keys are also normalised to their case in `schema`. With `unknown_as_text`,
    fields missing from the schema are treated as strings. Malformed JSON remains malformed.
    """

    def rewrite_json(raw_json: str) -> str:
        parts, last_end = [], 0
        try:
            for start, end, replacement in _find_replacements(
                raw_json, schema, any_case, unknown_as_text
            ):
                parts += [
                    raw_json[last_end:start],
                    json.dumps(replacement, ensure_ascii=False),
                ]
                last_end = end
        except (ValueError, IndexError, RecursionError):
            return raw_json
        return "".join([*parts, raw_json[last_end:]])

    def rewrite_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [raw_json and rewrite_json(raw_json) for raw_json in batch.to_pylist()],
            pa.string(),
        )

    needs_quoting = text.rlike(
        _needs_quoting_pattern(schema, unknown_matter=any_case or unknown_as_text)
    )
    return F.coalesce(
        F.arrow_udf(rewrite_batch, "string")(F.when(needs_quoting, text)), text
    )


def _needs_quoting_pattern(schema: StructType, unknown_matter: bool) -> str:
    """Build a regex matching the closing quote of a key whose value could be re-serialised when read as a string."""
    fields = list(_fields(schema))

    def key_lookbehind(names: set[str]) -> str:
        return (
            "|".join(
                f'(?<="{name}")'
                for name in sorted(names)
                if name.isascii() and name.isalnum()
            )
            or "(?!)"
        )

    def names_exclusive_to(target_kind: str) -> set[str]:
        return {name for name, kind in fields if kind == target_kind} - {
            name for name, kind in fields if kind != target_kind
        }

    safe_patterns = [
        f"{_COLON_PATTERN}(?:{_UNCHANGED_VALUE_PATTERN})",
        key_lookbehind(names_exclusive_to("objects")),
        f"(?:{key_lookbehind(names_exclusive_to('texts'))}){_STRING_ARRAY_PATTERN}",
    ]
    if not unknown_matter:
        safe_patterns.append(
            f'(?<="[A-Za-z0-9]{{1,40}}")(?!{key_lookbehind({name for name, _ in fields})})'
        )
    return f'"(?={_COLON_PATTERN})(?!{"|".join(safe_patterns)})'


def _fields(schema: StructType) -> Iterator[tuple[str, str]]:
    """Recursively yield each field's name and kind: `objects` (structs), `texts` (string array) or `value` (other)."""
    for field in schema:
        element_type = field.dataType
        while isinstance(element_type, ArrayType):
            element_type = element_type.elementType
        if isinstance(element_type, StructType):
            yield field.name, "objects"
            yield from _fields(element_type)
        else:
            yield field.name, (
                "texts" if field.dataType == ArrayType(StringType()) else "value"
            )


def _find_replacements(
    raw_json: str, schema: StructType, any_case: bool, unknown_as_text: bool
) -> list[tuple[int, int, str]]:
    """Return (start, end, replacement) for each span of `raw_json` to rewrite as a JSON string, in order."""
    decode = json.JSONDecoder(
        parse_constant=_reject_constant, parse_int=len, parse_float=len
    ).raw_decode
    canonical_names = {name.lower(): name for name in schema.names} if any_case else {}
    default_type = StringType() if unknown_as_text else None
    replacements = []

    def skip_separators(position: int) -> int:
        return _SEPARATOR_PATTERN.match(raw_json, position).end()

    def walk(start: int, expected_type: DataType | None) -> int:
        is_object = isinstance(expected_type, StructType) and raw_json[start] == "{"
        if not (
            is_object or isinstance(expected_type, ArrayType) and raw_json[start] == "["
        ):
            _, end = decode(raw_json, start)
            if isinstance(expected_type, StringType) and raw_json[start] not in '"n':
                replacements.append((start, end, raw_json[start:end]))
            return end
        position = skip_separators(start + 1)
        while raw_json[position] not in "]}":
            if is_object:
                key, end = decode(raw_json, position)
                if expected_type is schema and str(key).lower() in canonical_names:
                    key = canonical_names[key.lower()]
                    replacements.append((position, end, key))
                position = skip_separators(
                    walk(
                        skip_separators(end),
                        (
                            expected_type[key].dataType
                            if key in expected_type.names
                            else default_type
                        ),
                    )
                )
            else:
                position = skip_separators(walk(position, expected_type.elementType))
        return position + 1

    walk(skip_separators(0), schema)
    return replacements


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
