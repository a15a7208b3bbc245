"""Tests for versioned tables and their underlying file formats."""

from functools import partial
from pathlib import Path

import pytest

from lakeload.operators.upsert import latest_wins
from lakeload.sinks import table as table_module
from lakeload.sinks.formats import FORMATS, JSON
from lakeload.sinks.table import LoadId, VersionedTable, VersionNotFound
from tests.compare import assert_same_rows
from tests.odd_landing import FOLDER_NAMES, TEXTS
from tests.support import with_failing_column, list_visible_files, create_df


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, "key string, value int")


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"))


@pytest.fixture
def partitioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "year=2025"), JSON, partition_by="key")


@pytest.mark.parametrize("name", FORMATS)
def test_arbitrary_strings_round_trip_in_every_format(spark, tmp_path, name):
    texts = [*TEXTS, "\r", "nul\0byte", '"\0', "long " * 100_000]
    pairs = [(first, second) for first in texts for second in (None, "", first)]
    table = VersionedTable(spark, str(tmp_path), FORMATS[name])
    table.overwrite(create_df(spark, pairs, "first string, second string"))
    assert_same_rows(table.read(), pairs)


def test_arbitrary_strings_round_trip_as_partition_values(partitioned, rows):
    records = [
        (partition_value, index) for index, partition_value in enumerate(FOLDER_NAMES)
    ]
    partitioned.overwrite(rows(*records))
    assert len(partitioned.locations()) == len(records)
    assert_same_rows(partitioned.read(), records)
    for partition_value, index in records:
        assert partitioned.read_partition(partition_value).collect() == [
            (partition_value, index)
        ]


def test_missing_table_raises_on_read_but_not_on_read_or_empty(table, rows):
    assert table.latest() is None
    assert table.read_or_empty(rows().schema).collect() == []
    with pytest.raises(VersionNotFound):
        table.read()


def test_versions_remain_readable_during_and_after_overwrite(table, rows):
    table.overwrite(rows(("a", 0)))
    for _ in range(10):
        table.overwrite(table.read().selectExpr("key", "value + 1 AS value"))
    assert table.version_numbers() == list(range(11))
    assert (table.read().collect(), table.read(2).collect()) == (
        [("a", 10)],
        [("a", 2)],
    )


@pytest.mark.parametrize(
    "write",
    [
        VersionedTable.overwrite,
        VersionedTable.append,
        VersionedTable.replace_partitions,
    ],
)
def test_failed_write_preserves_latest_version(partitioned, rows, write):
    partitioned.overwrite(rows(("a", 1)))
    with pytest.raises(Exception, match="lost disk"):
        write(
            partitioned,
            with_failing_column(rows(("a", 2)).repartition(2)),
            LoadId("second"),
        )
    assert partitioned.read().collect() == [("a", 1)]
    assert not partitioned.holds(LoadId("second"))
    (orphaned_dir,) = partitioned.expire(keep=1)
    assert not partitioned.locations()[0].startswith(orphaned_dir)


def test_append_is_idempotent_per_load_id(table, rows):
    for load_id in [
        LoadId.of_batch(2),
        LoadId.of_batch(1),
        LoadId.of_batch(2),
        LoadId("stream", 5),
        LoadId("stream", 4),
    ]:
        table.append(rows((load_id.name, load_id.step)), load_id)
    assert_same_rows(
        table.read(), [("batch_no=2", 0), ("batch_no=1", 0), ("stream", 5)]
    )
    assert table.last_batch() == 2


def test_conflicting_concurrent_commit_is_rejected(spark, table, rows):
    def merge_with_concurrent_write(existing_df, incoming_df):
        VersionedTable(spark, table.folder.location).overwrite(rows(("first", 1)))
        return incoming_df

    with pytest.raises(FileExistsError):
        table.merge(rows(("second", 2)), merge_with_concurrent_write)
    assert table.read().collect() == [("first", 1)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, table, rows):
    table.append(rows(("a", 1)))
    table.append(create_df(spark, [(True, "b")], "extra boolean, key string"))
    assert_same_rows(table.read(), [("a", 1, None), ("b", None, True)])
    with pytest.raises(ValueError, match="does not match"):
        table.append(create_df(spark, [("text",)], "value string"))


@pytest.mark.parametrize("large_table_bytes", [0, 2**30], ids=["large", "small"])
def test_merge_rewrites_only_affected_partitions(
    spark, partitioned, monkeypatch, large_table_bytes
):
    monkeypatch.setattr(table_module, "LARGE_TABLE_BYTES", large_table_bytes)
    schema = "key string, id int, time int"
    keys = ["key", "id"]
    initial_version = partitioned.overwrite(
        create_df(spark, [("a", 1, 1), ("b/c", 1, 1), ("b/c", 2, 1)], schema)
    )
    upsert = partial(latest_wins, keys=keys, newest_by=["time"])
    merged_version = partitioned.merge(
        create_df(spark, [("b/c", 2, 2), ("d", 1, 1)], schema), upsert, keys=keys
    )
    assert_same_rows(
        partitioned.read(), [("a", 1, 1), ("b/c", 1, 1), ("b/c", 2, 2), ("d", 1, 1)]
    )
    assert [
        Path(folder).name
        for folder in merged_version.folders
        if folder in initial_version.folders
    ] == ["key=a"]


def test_replace_partitions_preserves_other_partitions(partitioned, rows):
    partitioned.overwrite(rows(("a", 1), ("b", 1), (None, 1)))
    partitioned.replace_partitions(rows(("b", 2), (None, 2)))
    assert_same_rows(partitioned.read(), [("a", 1), ("b", 2), (None, 2)])


def test_write_respects_max_rows_per_file(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), max_rows_per_file=10)
    table.overwrite(spark.range(35, numPartitions=1))
    assert len(list_visible_files(table.locations()[0])) == 4


def test_compact_preserves_rows_format_and_load_ids(spark, partitioned, rows):
    for batch_no in range(3):
        partitioned.append(rows(("a", batch_no)), LoadId.of_batch(batch_no))
    VersionedTable(spark, partitioned.folder.location).compact()
    (folder,) = partitioned.locations()
    assert [Path(name).suffix for name in list_visible_files(folder)] == [".json"]
    assert_same_rows(partitioned.read(), [("a", 0), ("a", 1), ("a", 2)])
    assert partitioned.holds(LoadId.of_batch(2))


def test_restore_rolls_back_later_loads(table, rows):
    for batch_no in range(2):
        table.append(rows(("a", batch_no)), LoadId.of_batch(batch_no))
    assert table.restore(0).number == 2
    assert table.read().collect() == [("a", 0)]
    assert not table.holds(LoadId.of_batch(1))


def test_expire_deletes_files_unreferenced_by_retained_versions(partitioned, rows):
    partitioned.overwrite(rows(("a", 1), ("b", 1)))
    partitioned.replace_partitions(rows(("b", 2)))
    assert partitioned.expire(keep=1) == []
    assert len(list_visible_files(partitioned.folder / "data")) == 2
    assert_same_rows(partitioned.read(), [("a", 1), ("b", 2)])
    with pytest.raises(VersionNotFound):
        partitioned.read(0)
    with pytest.raises(ValueError, match="newest"):
        partitioned.expire(keep=0)


def test_expire_lists_but_does_not_delete_data_from_previous_runs(spark, table, rows):
    table.overwrite(rows(("a", 1)))
    previous_locations = table.locations()
    reopened_table = VersionedTable(spark, table.folder.location)
    reopened_table.overwrite(rows(("a", 2)))
    assert reopened_table.expire(keep=1) == previous_locations
    assert list_visible_files(previous_locations[0])
