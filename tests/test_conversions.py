"""Tests for the files written by format conversions."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakeload.plans.conversions.exports import (
    ConversionMismatch,
    Export,
    validate_conversion,
    export_parquet,
    export_partitioned_json,
    flatten_files,
)
from lakeload.plans.conversions.headerless import append_csv_files
from lakeload.plans.conversions.monthly import MonthlyTable
from lakeload.sinks.formats import CSV, JSON
from lakeload.sinks.table import VersionedTable
from lakeload.sources.landing import read_landing_table
from tests.compare import assert_same_rows
from tests.support import with_failing_column, list_visible_files, create_df, write_file

SONGS = [("a", "1989"), ("b", "AC/DC"), ("c", ""), ("d", None)]


@pytest.fixture
def songs(spark):
    create_df(spark, SONGS, "song string, album string").createOrReplaceTempView(
        "songs"
    )
    return "songs"


def get_current_write_dir(spark, location):
    data_dir = Path(
        VersionedTable(spark, str(location)).locations()[0].removeprefix("file:")
    )
    return data_dir if data_dir.name.startswith("write_id=") else data_dir.parent


def test_parquet_export_writes_unpartitioned_snappy_files(spark, songs, tmp_path):
    export_parquet(spark, songs, str(tmp_path))
    target = get_current_write_dir(spark, tmp_path)
    assert_same_rows(pq.read_table(target, partitioning=None).to_pylist(), SONGS)
    assert all(
        name.endswith(".snappy.parquet") and "/" not in name
        for name in list_visible_files(target)
    )


def test_export_does_not_overwrite_existing_files(spark, songs, tmp_path):
    write_file(tmp_path / "precious.txt", "keep")
    export_parquet(spark, songs, str(tmp_path))
    before = {
        name: (tmp_path / name).read_bytes() for name in list_visible_files(tmp_path)
    }
    assert_same_rows(export_parquet(spark, songs, str(tmp_path)), SONGS)
    assert before["precious.txt"] == b"keep"
    assert {name: (tmp_path / name).read_bytes() for name in before} == before


@pytest.mark.parametrize(
    ("file_format", "partition_by"), [(JSON, "album"), (CSV, None)], ids=["json", "csv"]
)
def test_view_exposes_latest_published_export_to_other_sessions(
    spark, tmp_path, file_format, partition_by
):
    location = str(tmp_path / "it's here")
    view = f"songs_as_{file_format.name}"
    other_session = spark.newSession()
    albums = [
        "1989",
        "007",
        "AC/DC",
        "null",
        "a%20b",
        "it's ${x} \\",
        " Größe ",
        "",
        None,
    ]
    new_rows = [('a "long"\r\nsong,', album, 1) for album in albums]

    Export(
        create_df(spark, SONGS, "song string, album string"), file_format, partition_by
    ).run(location, view)
    new_export = Export(
        create_df(spark, new_rows, "song string, album string, `track no` int"),
        file_format,
        partition_by,
    )
    new_export.run_without_publishing(location)
    with pytest.raises(Exception, match="lost disk"):
        Export(with_failing_column(new_export.rows), file_format, partition_by).run(
            location, view
        )
    assert_same_rows(other_session.table(view), SONGS)

    new_export.run(location, view)
    assert_same_rows(other_session.table(view), new_rows)


def test_json_export_writes_one_uncompressed_file_per_partition(spark, songs, tmp_path):
    export_partitioned_json(spark, songs, str(tmp_path), "album")
    target = get_current_write_dir(spark, tmp_path)
    files = list_visible_files(target)
    partition_dirs = [Path(name).parent.name for name in files]
    assert partition_dirs == [
        "album=1989",
        "album=AC%2FDC",
        "album=__HIVE_DEFAULT_PARTITION__",
    ]
    assert json.loads((target / files[0]).read_text()) == {"song": "a"}


def test_nested_documents_are_flattened_and_compressed(spark, tmp_path):
    write_file(
        tmp_path / "in" / "deep" / "a.json",
        json.dumps({"a": {"b": {"c": 1}}, "list": [2]}, indent=2),
    )
    flattened_df = flatten_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [row.asDict() for row in flattened_df.collect()] == [
        {"a.b.c": 1, "list": [2]}
    ]
    assert all(
        name.endswith(".json.snappy")
        for name in list_visible_files(get_current_write_dir(spark, tmp_path / "out"))
    )


@pytest.mark.parametrize(
    "copy", [SONGS[1:], [*SONGS, SONGS[0]], [("a", "AC/DC"), ("b", "1989"), *SONGS[2:]]]
)
def test_validation_fails_on_missing_duplicated_or_changed_rows(spark, songs, copy):
    with pytest.raises(ConversionMismatch):
        validate_conversion(
            spark.table(songs), create_df(spark, copy, "song string, album string")
        )


def test_headerless_files_are_appended_once_per_batch(spark, tmp_path):
    write_file(tmp_path / "in" / "north" / "a.csv", 'p1,"x,y"\r\np2\r\n')
    for batch_no in (1, 2, 1):
        table = append_csv_files(
            spark, str(tmp_path / "in"), str(tmp_path / "table"), 2, batch_no
        )
    assert_same_rows(table.read(), [("p1", "x,y"), ("p2", None)] * 2)


def test_reload_month_leaves_other_partitions_unchanged(spark, odd_landing, tmp_path):
    flights_df = read_landing_table(spark, odd_landing, "flights")
    monthly = MonthlyTable(spark, str(tmp_path), "flight_date")
    loaded = monthly.load(flights_df)
    reloaded = monthly.reload_month(flights_df, "2025-01")
    assert [
        Path(name).name for name in loaded.folders if name not in reloaded.folders
    ] == ["month=2025-01"]
    for month in ("2025-01", "1999-12"):
        monthly.reload_month(flights_df, month)
    assert_same_rows(monthly.table.read(), monthly.table.read(reloaded.number))
