"""Tests for parsing CSV strings and files, checked against Python's csv module. Malformed input is synthetic."""

import csv
import io

import pytest

from lakeload.functions.csv_text import CsvDialect
from lakeload.functions.text import BYTE_ORDER_MARK
from lakeload.sources.csv_files import (
    parse_csv,
    read_csv,
    read_csv_by_header,
    read_typed_csv,
)
from tests.compare import assert_same_rows
from tests.odd_landing import TEXTS, EdgeCaseRowGenerator
from tests.support import create_df, write_file

COLUMNS = ["a", "b", "c"]


@pytest.fixture(params=["texts", "files"])
def read(request, spark, tmp_path):
    """Return a reader that parses CSV from a string column or from files. Both must produce the same rows."""

    def read_from_strings(bodies, **options):
        return parse_csv(
            create_df(spark, zip(bodies), "body string"), COLUMNS, **options
        ).select(*COLUMNS)

    def read_from_files(bodies, **options):
        for index, body in enumerate(bodies):
            write_file(tmp_path / f"depth={index % 3}" / f"{index}.csv", body)
        return read_csv(spark.read, str(tmp_path), COLUMNS, **options)

    return read_from_strings if request.param == "texts" else read_from_files


def parse_expected_records(body):
    reader = csv.reader(io.StringIO(body.removeprefix(BYTE_ORDER_MARK), newline=""))
    return [
        tuple(value or None for value in [*fields, "", ""][:3])
        for fields in reader
        if fields
    ]


@pytest.mark.parametrize("header", [True, False])
def test_edge_cases_match_python_csv_reader(read, header):
    generator = EdgeCaseRowGenerator(seed=3)
    values = [*TEXTS, "nul\0byte", '"a', ' "a" ', 'a""', '"\n"', ',"']
    bodies = [
        generator.pick(["", "", "\r\n", BYTE_ORDER_MARK, BYTE_ORDER_MARK + "\r\n"])
        + generator.csv_body(
            [
                generator.random.choices(values, k=3)
                for _ in range(generator.random.randrange(5))
            ]
        )
        for _ in range(200)
    ]
    bodies.append(BYTE_ORDER_MARK)
    assert_same_rows(
        read(bodies, header=header),
        [row for body in bodies for row in parse_expected_records(body)[header:]],
    )


@pytest.mark.parametrize("separator", [";", "|", "\t", "^"])
def test_custom_separator_and_quote_character(read, separator):
    body = "1,'x,y','it''s'\r\n2,\"plain\",\r\n".replace(",", separator)
    expected = [("1", f"x{separator}y", "it's"), ("2", '"plain"', None)]
    assert_same_rows(
        read([body], header=False, dialect=CsvDialect(separator, "'")), expected
    )


def test_long_field_is_not_truncated(read):
    text = 'line with "quotes", and more\r\n' * 20_000
    body = '1,"' + text.replace('"', '""') + '",end'
    assert read([body], header=False).collect() == [("1", text, "end")]


def test_quote_inside_unquoted_field_is_literal(read):
    assert_same_rows(
        read(['1,5.9" screen,x\n2,b,y\n'], header=False),
        [("1", '5.9" screen', "x"), ("2", "b", "y")],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", ""])
def test_quoted_carriage_return_is_not_a_line_terminator(read, line_end):
    records = [
        '"x\r"',
        '2,"x\r"',
        '2,"x\r",',
        '2,,"x\r"',
        '2,,"x\r",',
        '2,"x\r",,,,,',
        '2,,"\r"',
        "2,,x",
        "2,,x,y",
    ]
    bodies = [record + line_end for record in records]
    assert_same_rows(
        read(bodies, header=False),
        [row for body in bodies for row in parse_expected_records(body)],
    )


def test_columns_are_mapped_by_header_per_file(spark, tmp_path):
    write_file(tmp_path / "a.csv", BYTE_ORDER_MARK + "id,name\r\n1,Ann\r\n2\r\n")
    write_file(
        tmp_path / "b.csv", 'name,"e.mail",id,,name\nBo,b@x,3,unnamed,again,surplus'
    )
    write_file(tmp_path / "c.csv", "")
    result_df = read_csv_by_header(spark.read, str(tmp_path)).select(
        "id", "name", "`e.mail`", "_c3", "name4"
    )
    expected = [
        ("1", "Ann", None, None, None),
        ("2", *[None] * 4),
        ("3", "Bo", "b@x", "unnamed", "again"),
    ]
    assert_same_rows(result_df, expected)


def test_multi_character_separator_is_rejected():
    with pytest.raises(ValueError, match="one character"):
        CsvDialect("||")


def test_typed_read_infers_schema_and_strips_crlf_from_last_column(spark, tmp_path):
    typed_df = read_typed_csv(
        spark, write_file(tmp_path / "a.csv", "id,name,age\r\n1,Ann,40\r\n2,,\r\n")
    )
    assert typed_df.dtypes == [("id", "int"), ("name", "string"), ("age", "int")]
    assert typed_df.collect() == [(1, "Ann", 40), (2, None, None)]
