"""Strict JSON parsing built on `from_json`, which is too permissive on its own."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from lakeload.functions.json_spelling import quote_raw_values
from lakeload.functions.text import parse_integer

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_ELEMENT_PATTERN = rf'(?:"{_STRING_BODY_PATTERN}"|null){_WHITESPACE_PATTERN}'
_STRING_ARRAY_PATTERN = rf"\A{_WHITESPACE_PATTERN}\[{_WHITESPACE_PATTERN}(?:{_ELEMENT_PATTERN}(?:,{_WHITESPACE_PATTERN}{_ELEMENT_PATTERN})*+)?+\]{_WHITESPACE_PATTERN}\z"

_PAIR = "lakeload_pair"
_SEAL = "lakeload_seal"
_ERROR = "lakeload_error"


def is_blank(text: Column) -> Column:
    """Check whether `text` is empty or contains only JSON whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def parse_object_verbatim(
    text: Column, schema: StructType, any_case: bool = False
) -> Column:
    """Parse like `parse_object`, but preserve the raw text of non-string values in string fields.

    With `any_case`, top-level keys are matched case-insensitively.
    """
    return parse_object(quote_raw_values(text, schema, any_case), schema)


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse `text` into a struct, returning null unless it is exactly one JSON object matching `schema`.

    Unknown fields are ignored, and non-string values in string fields are serialised as compact JSON.

    `from_json` stops after the first value and returns partial results on a type mismatch. To detect both,
    the text is parsed in a two-element array, followed by a sentinel derived from its hash. The sentinel is
    the second element only if the text was one complete value, and any mismatch sets the corrupt record field.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit(f'{{"{_PAIR}":['), text, F.lit(f',{{"{_SEAL}":'), sentinel, F.lit("}]}")
    )
    element_schema = StructType(list(schema.fields)).add(_SEAL, StringType())
    wrapper_schema = (
        StructType().add(_PAIR, ArrayType(element_schema)).add(_ERROR, StringType())
    )

    def validate_and_unwrap(result: Column) -> Column:
        pair = result["parsed"][_PAIR]
        error = result["parsed"][_ERROR]
        is_valid = (
            error.isNull()
            & (F.size(pair) == 2)
            & (F.get(pair, 1)[_SEAL] == result["seal"])
        )
        value = F.get(pair, 0)
        return F.when(
            is_valid & value.isNotNull(),
            F.struct(*(value[n].alias(n) for n in schema.names)),
        )

    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    parsed = F.from_json(
        wrapped_json,
        wrapper_schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _ERROR},
    )
    return F.transform(
        F.array(F.struct(parsed.alias("parsed"), sentinel.alias("seal"))),
        validate_and_unwrap,
    )[0]


def is_object(text: Column) -> Column:
    """Check whether `text` is exactly one JSON object."""
    return parse_object(text, StructType()).isNotNull()


def parse_string_array(text: Column) -> Column:
    """Parse `text` into an array, returning null unless it is exactly one JSON array of strings and nulls."""
    return F.when(
        text.rlike(_STRING_ARRAY_PATTERN),
        F.from_json(text, "array<string>", _STRICT_JSON_OPTIONS),
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON key and string value with a space as a type marker.

    When parsed as strings, the number 7 and the string "7" are indistinguishable. The marker separates them,
    so a document's structure can be distinguished from its string content. A simple replace is enough
    because whitespace after a closing quote is insignificant.
    """
    return F.replace(text, F.lit('"'), F.lit('" '))


def unmark_string(marked_string: Column) -> Column:
    """Remove the markers added by `mark_strings` from a key or string value."""
    return F.replace(F.substr(marked_string, F.lit(2)), F.lit('" '), F.lit('"'))


def parse_members(value: Column) -> Column:
    """Parse a marked JSON value into a string-to-string map, returning null if it is not an object."""
    return F.when(
        value.startswith("{"),
        F.from_json(value, "map<string,string>", _STRICT_JSON_OPTIONS),
    )


def json_type_name(value: Column) -> Column:
    """Infer the type name of a non-null marked JSON value."""
    return (
        F.when(value.startswith(" "), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(parse_integer(value, "bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
