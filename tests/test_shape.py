"""Tests for unnesting arrays, flattening structs and conforming to a schema."""

import pytest

from lakeload.operators.shape import conform_to_schema, flatten, unnest
from lakeload.schemas import LONG, STRING, struct
from tests.compare import assert_same_rows
from tests.support import create_df


@pytest.fixture
def arrays(spark):
    rows = [(1, [{"a": "x", "b": "y"}, None]), (2, []), (3, None)]
    return create_df(spark, rows, "id int, items array<struct<a: string, b: string>>")


@pytest.fixture
def nested(spark):
    rows = [(1, {"b": {"c": 2}, "list": [{"d": 3}]}), (2, None)]
    return create_df(
        spark, rows, "id int, a struct<b: struct<c: int>, list: array<struct<d: int>>>"
    )


def test_unnest_drops_null_and_empty_arrays(arrays):
    assert_same_rows(unnest(arrays, "items", ["b"]), [(1, 0, "y"), (1, 1, None)])


def test_unnest_with_keep_empty_retains_null_and_empty_arrays(arrays):
    expected = [(1, 0, "y"), (1, 1, None), (2, None, None), (3, None, None)]
    assert_same_rows(unnest(arrays, "items", ["b"], keep_empty=True), expected)


def test_flatten_expands_nested_structs_but_not_arrays(nested):
    flat_df = flatten(nested)
    assert flat_df.columns == ["id", "a.b.c", "a.list"]
    assert_same_rows(flat_df, [(1, 2, [(3,)]), (2, None, None)])


def test_flatten_level_by_level_matches_full_flatten(nested):
    one_level_df = flatten(nested, max_levels=1)
    assert one_level_df.columns == ["id", "a.b", "a.list"]
    assert_same_rows(flatten(one_level_df, max_levels=1), flatten(nested))


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten(create_df(spark, [], "A_B int, a struct<b: int>"), separator="_")


def test_conform_to_schema_ignores_case_and_order_and_adds_missing_columns(spark):
    source_df = create_df(spark, [(1, "x", 0)], "instock int, id string, other int")
    conformed_df = conform_to_schema(
        source_df, struct(id=STRING, inStock=LONG, For=STRING)
    )
    assert conformed_df.dtypes == [
        ("id", "string"),
        ("inStock", "bigint"),
        ("For", "string"),
    ]
    assert conformed_df.collect() == [("x", 1, None)]
