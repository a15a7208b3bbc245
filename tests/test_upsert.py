"""Tests for the upsert strategies that merge incoming rows into existing data."""

from functools import partial

import pytest

from lakeload.operators.latest import latest_per_key, rows_at_max
from lakeload.operators.upsert import (
    combine_affected,
    delivery_wins,
    merge_latest_non_null,
    latest_wins,
    union_by_name,
)
from tests.compare import assert_same_rows
from tests.support import create_df, get_physical_plan

SCHEMA = "id string, time int, value string"
EXISTING_ROWS = [
    ("kept", 1, "old"),
    ("newer", 1, "old"),
    ("older", 5, "old"),
    (None, 1, "old"),
]
INCOMING_ROWS = [
    ("newer", 2, None),
    ("older", 2, "new"),
    ("added", None, "new"),
    (None, 2, "new"),
]
UPSERTED_ROWS = [
    ("kept", 1, "old"),
    ("newer", 2, None),
    ("older", 5, "old"),
    ("added", None, "new"),
    (None, 2, "new"),
]

upsert = partial(latest_wins, keys=["id"], newest_by=["time"])


@pytest.fixture
def stored(spark):
    return create_df(spark, EXISTING_ROWS, SCHEMA)


@pytest.fixture
def delivered(spark):
    return create_df(spark, INCOMING_ROWS, SCHEMA)


def test_upsert_keeps_latest_version_and_treats_null_keys_as_equal(stored, delivered):
    assert_same_rows(upsert(stored, delivered), UPSERTED_ROWS)


def test_upsert_is_idempotent(stored, delivered):
    assert_same_rows(upsert(upsert(stored, delivered), delivered), UPSERTED_ROWS)


def test_delivery_wins_replaces_existing_rows_regardless_of_timestamp(
    stored, delivered
):
    assert_same_rows(
        delivery_wins(stored, delivered, ["id"]), [EXISTING_ROWS[0], *INCOMING_ROWS]
    )


def test_merge_latest_non_null_does_not_overwrite_values_with_null(stored, delivered):
    values_by_id = dict(
        merge_latest_non_null(stored, delivered, ["id"], ["time"], ["value"]).collect()
    )
    assert values_by_id == {
        "kept": "old",
        "newer": "old",
        "older": "old",
        "added": "new",
        None: "new",
    }


def test_latest_per_key_breaks_ties_and_rows_at_max_keeps_them(spark):
    versions_df = create_df(
        spark,
        [
            ("a", 2, "x"),
            ("a", 2, "y"),
            ("a", 2, "y"),
            ("a", None, "z"),
            ("b", None, "z"),
        ],
        SCHEMA,
    )
    assert_same_rows(
        latest_per_key(versions_df, ["id"], ["time", "value"]),
        [("a", 2, "y"), ("b", None, "z")],
    )
    assert_same_rows(
        rows_at_max(versions_df, ["id"], "time"),
        [("a", 2, "x"), ("a", 2, "y"), ("a", 2, "y")],
    )


def test_union_aligns_columns_by_name(spark):
    union_df = union_by_name(
        create_df(spark, [("a", "c")], "a string, c string"),
        create_df(spark, [("c", "b")], "C string, b string"),
    )
    assert union_df.columns == ["a", "c", "b"]
    assert_same_rows(union_df, [("a", "c", None), (None, "c", "b")])


def test_small_batch_does_not_shuffle_unaffected_rows(stored, delivered):
    merged_df = combine_affected(stored, delivered, ["id"], upsert)
    assert_same_rows(merged_df, UPSERTED_ROWS)
    assert "LeftAnti, BuildRight" in get_physical_plan(merged_df)


def test_large_batch_is_not_broadcast(stored, delivered):
    merged_df = combine_affected(
        stored, delivered, ["id"], upsert, max_keys=len(INCOMING_ROWS) - 1
    )
    assert_same_rows(merged_df, UPSERTED_ROWS)
    assert "Broadcast" not in get_physical_plan(merged_df)
