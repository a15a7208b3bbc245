"""Tests for strict JSON parsing and the JSON file readers. Malformed input is synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from lakeload.functions.json_text import (
    mark_strings,
    parse_members,
    parse_string_array,
    unmark_string,
    json_type_name,
)
from lakeload.schemas import LONG, struct
from lakeload.sources.json_files import (
    validate_lines,
    read_documents,
    read_lines,
    get_unreadable_records,
)
from tests.compare import assert_same_rows
from tests.support import create_df, settings, write_file

EXPECTED_STATUS_BY_LINE = {
    " \t": "blank",
    "[]": "malformed",
    '{"products":[]} and more': "malformed",
    '{"products":[]}{"products":[]}': "malformed",
    '{"products":[{"id":"a"}': "malformed",
    "{'products':[]}": "malformed",
    '{"products":{}}': "mistyped",
    '{"products":[{"price":"7"}]}': "mistyped",
    '{"products":[{"price":7.0}]}': "mistyped",
    '{"products":[{"price":9223372036854775808}]}': "mistyped",
    '{"products":[{"id":"a"},{"reviews":[3]}]}': "mistyped",
    "{}": "no_products",
    '{"Products":[{}]}': "no_products",
    '{"products":[null]}': "ok",
    '{"products":[{"rating":4,"id":12,"unknown":{}}]}': "ok",
}


def test_validate_lines_assigns_status_and_preserves_corrupt_records(spark):
    validated_df = validate_lines(
        create_df(
            spark,
            zip(EXPECTED_STATUS_BY_LINE, EXPECTED_STATUS_BY_LINE),
            "line string, body string",
        )
    )
    assert (
        dict(validated_df.select("line", "status").collect()) == EXPECTED_STATUS_BY_LINE
    )
    expected = [
        (line, line, status)
        for line, status in EXPECTED_STATUS_BY_LINE.items()
        if status in ("malformed", "mistyped")
    ]
    assert_same_rows(get_unreadable_records(validated_df), expected)


JSON_LITERALS = [
    *(
        "12",
        "-0",
        "4.0",
        "4.50",
        "1e3",
        "0.0001",
        "123456789012345678901",
        "12345678901234567890.5",
        "true",
    ),
    *(
        '["a: é",null]',
        '[ "a 😀" ,\t2.50 ]',
        r'["\u00e9\/"]',
        '{"k": {"rating": 1.10}}',
        "[[], {}]",
    ),
]


def test_string_fields_preserve_non_string_values_verbatim(spark):
    template = '{"products":[{"rating":4.50,"specs":%s,"imgs":[%s],"reviews":[{"rating" : %s}]}]}'
    lines_df = create_df(
        spark,
        [(value, template % ((value,) * 3)) for value in JSON_LITERALS],
        "value string, body string",
    )
    for value, (record,) in (
        validate_lines(lines_df).select("value", "products").collect()
    ):
        assert (record.rating, record.specs, record.imgs, record.reviews[0].rating) == (
            4.5,
            value,
            [value],
            value,
        )


def test_from_json_does_not_reformat_short_decimals(spark):
    value = F.format_string("%d.%02d", F.expr("id div 100"), F.expr("id % 100"))
    decimals_df = spark.range(10**6).select(
        F.regexp_replace(value, r"(?<=\.[0-9])0\z", "").alias("value")
    )
    parsed_value = F.from_json(F.format_string('{"a":%s}', "value"), "a string")["a"]
    assert decimals_df.filter(parsed_value != F.col("value")).isEmpty()


@pytest.mark.parametrize(
    "broken", ["[1, ]", "[NaN ]", "01.50", "[1 2]", "{ 'a': 1}", "[ " * 3000]
)
def test_invalid_json_in_string_field_is_malformed(spark, broken):
    line = '{"products":[{"id":4.50,"specs":%s}]}' % broken
    assert (
        validate_lines(create_df(spark, [(line,)], "body string")).first().status
        == "malformed"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('["a", null]', ["a", None]),
        (" [ ] ", []),
        ('["a", 1]', None),
        ('["a"] b', None),
        ('"a"', None),
    ],
)
def test_parse_string_array_accepts_only_string_arrays(spark, text, expected):
    assert spark.range(1).select(parse_string_array(F.lit(text))).first()[0] == expected


def test_type_detection_does_not_coerce_strings(spark):
    values = {
        "": "7",
        'a" b': 7,
        " c": "{}",
        "d\\": {},
        "e": "true",
        "f": True,
        "g": [],
        "h": 7.0,
        "i": 2**63,
    }
    expected_types = [
        "string",
        "bigint",
        "string",
        "struct",
        "string",
        "boolean",
        "array",
        "double",
        "double",
    ]
    members_df = spark.range(1).select(
        F.explode(parse_members(mark_strings(F.lit(json.dumps(values)))))
    )
    assert members_df.select(
        unmark_string(F.col("key")), json_type_name(F.col("value"))
    ).collect() == list(zip(values, expected_types))


def test_line_order_is_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {index}" for index in range(300)]
    write_file(tmp_path / "a.json", "\n".join(lines[:100]))
    write_file(tmp_path / "b" / "c.json", "\n".join(lines[100:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = read_lines(spark, str(tmp_path)).collect()
    assert [
        row.body for row in sorted(rows, key=lambda row: (row.file_split, row.line_id))
    ] == lines


@pytest.mark.parametrize(
    "schema", [None, struct(a=struct(b=LONG))], ids=["inferred", "declared"]
)
def test_malformed_document_is_preserved_as_raw_text(spark, tmp_path, schema):
    write_file(
        tmp_path / "deep" / "er" / "sound.json",
        '{\r\n  "a": {\r\n    "b": 1\r\n  }\r\n}',
    )
    write_file(tmp_path / "cut.json", '{\n  "a": {')
    documents_df = read_documents(spark, str(tmp_path), schema)
    assert_same_rows(
        documents_df.select("a.b", "unreadable"), [(1, None), (None, '{\n  "a": {')]
    )


@pytest.mark.parametrize("schema", [None, struct(a=LONG)], ids=["inferred", "declared"])
def test_file_is_fully_parsed_or_reported_as_corrupt(spark, tmp_path, schema):
    write_file(tmp_path / "lines.json", '{"a": 1}\r\n{"a": 2}\n\n{\n  "a": 3\n}\n')
    write_file(tmp_path / "array.json", '[\n{"a": 4},\n{"a": 5}\n]')
    corrupt_documents = [
        '{"a": 6} {"a": 7}',
        '{"a": 8}\n{"a": ',
        '[{"a": 9}] [{"a": 10}]',
        "[11]",
    ]
    for index, text in enumerate(corrupt_documents):
        write_file(tmp_path / f"{index}.json", text)
    expected = [(a, None) for a in range(1, 6)] + [
        (None, text) for text in corrupt_documents
    ]
    assert_same_rows(read_documents(spark, str(tmp_path), schema), expected)
