"""Tests for loading customer files from an inbox into a table and archiving them. Customer data is synthetic."""

from datetime import datetime

import pytest

from lakeload.operators.shape import stand_in
from lakeload.plans.customers.checks import (
    DELIVERIES_VIEW,
    STORED_VIEW,
    compute_delivery_overlap,
)
from lakeload.plans.customers.history import ChangeFeed
from lakeload.plans.customers.load import CustomerTable, load_and_archive
from lakeload.plans.customers.queries import customer_change_feed, customer_typed_load
from lakeload.sinks.table import VersionedTable
from lakeload.sources.file_tasks import move_files, move_files_without_records
from lakeload.sources.inbox import Archive, list_files
from lakeload.sources.landing import read_landing_table
from tests.compare import assert_same_rows
from tests.support import (
    build_customer_csv,
    list_visible_files,
    create_df,
    stop,
    write_file,
)

LOAD_TIME = datetime(2025, 3, 8, 12, 30)
NEXT_DAY = datetime(2025, 3, 9)
DAY_AFTER = datetime(2025, 3, 10)


class CustomerJobWorkspace:
    """An inbox, a customer table and an archive under one base directory."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.inbox, self.table, self.archive = (
            base_dir / name for name in ("in box+1", "table", "archive")
        )
        self.inbox.mkdir()

    def deliver(self, name, *records):
        write_file(self.inbox / name, build_customer_csv(*records))

    def run(self, load_time=LOAD_TIME):
        return load_and_archive(
            self.spark, str(self.inbox), str(self.table), str(self.archive), load_time
        )

    def rows(self):
        table = CustomerTable(self.spark, str(self.table))
        return (
            table.read()
            .select("customer_id", "customer_name", "effective_date")
            .collect()
        )


@pytest.fixture
def site(spark, tmp_path):
    return CustomerJobWorkspace(spark, tmp_path)


def test_initial_load_keeps_duplicates_and_next_load_deduplicates(site):
    site.deliver("a.csv", "1,Ann", "1,Anne", "2,Bo")
    site.run()
    assert_same_rows(
        site.rows(),
        [("1", "Ann", LOAD_TIME), ("1", "Anne", LOAD_TIME), ("2", "Bo", LOAD_TIME)],
    )

    site.deliver("north/50% + more #1.CSV", "2,Bob", "2,", ",Nobody")
    site.run()
    assert_same_rows(
        site.rows(),
        [("1", "Anne", LOAD_TIME), ("2", None, NEXT_DAY), (None, "Nobody", NEXT_DAY)],
    )
    assert list_visible_files(site.inbox) == []
    assert list_visible_files(site.archive) == ["a.csv", "north/50% + more #1.CSV"]


def test_load_time_defaults_to_now(site):
    site.deliver("a.csv", "1,Ann")
    before = datetime.now()
    site.run(load_time=None)
    assert before <= site.rows()[0].effective_date <= datetime.now()


def test_run_without_records_archives_files_and_leaves_table_unchanged(site):
    assert site.run() is None
    site.deliver("header.csv")
    write_file(site.inbox / "empty.csv", "")
    write_file(site.inbox / "notes.txt", "not a delivery")
    assert site.run() is None
    assert site.rows() == []
    assert (list_visible_files(site.inbox), list_visible_files(site.archive)) == (
        ["notes.txt"],
        ["empty.csv", "header.csv"],
    )


def test_failed_load_leaves_files_in_inbox(site, monkeypatch):
    site.deliver("a.csv", "1,Ann")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "_commit", stop)
        site.run()
    assert (site.rows(), list_visible_files(site.inbox)) == ([], ["a.csv"])
    site.run()
    assert site.rows() == [("1", "Ann", LOAD_TIME)]


def test_interruption_before_archiving_does_not_reload_files(site, monkeypatch):
    site.deliver("a.csv", "1,Ann")
    with monkeypatch.context() as patch:
        patch.setattr(Archive, "settle", lambda archive: None)
        site.run()
    assert list_visible_files(site.inbox) == ["a.csv"]

    site.deliver("b.csv", "2,Bo")
    site.run()
    assert_same_rows(site.rows(), [("1", "Ann", LOAD_TIME), ("2", "Bo", NEXT_DAY)])
    assert list_visible_files(site.archive) == ["a.csv", "b.csv"]


def test_reused_file_name_is_loaded_without_overwriting_archived_file(site):
    for name in ("Ann", "Anne"):
        site.deliver("a.csv", f"1,{name}")
        site.run()
    assert site.rows() == [("1", "Anne", NEXT_DAY)]
    assert len(list_visible_files(site.archive)) == 2


def test_move_files_is_idempotent_and_skips_redelivered_files(site):
    site.deliver("a.csv", "1,Ann")
    site.deliver("b.csv", "2,Bo")
    inbox = f"file:{site.inbox}"
    archive = f"file:{site.archive}"
    loaded_files = list_files(site.spark, inbox).collect()
    site.deliver("b.csv", "2,Bo, sent again")
    for _ in range(2):
        move_files(inbox, archive, loaded_files)
    assert (list_visible_files(site.inbox), list_visible_files(site.archive)) == (
        ["b.csv"],
        ["a.csv"],
    )


def test_list_files_includes_empty_and_nested_files_and_skips_hidden(site):
    for name in ("a.csv", "north/2025/empty.csv", "north/.draft.csv", "_old/b.csv"):
        write_file(site.inbox / name, "" if "empty" in name else "id")
    (site.inbox / "south").mkdir()
    files_df = list_files(site.spark, f"file:{site.inbox}").select("name", "size")
    assert_same_rows(files_df, [("a.csv", 2), ("north/2025/empty.csv", 0)])
    assert list_files(site.spark, f"file:{site.archive}").collect() == []


def test_archive_inside_inbox_is_rejected(site):
    site.archive = site.inbox / "done"
    with pytest.raises(ValueError, match="outside"):
        site.run()


def test_batches_can_be_rolled_back_sequentially(spark, tmp_path):
    stored_df = create_df(
        spark,
        [(1, "1", LOAD_TIME)],
        "row_id long, customer_id string, effective_date timestamp_ntz",
    )
    batch_rows = [(1, 1, "1", "first"), (2, 2, "1", "second"), (3, 3, "3", "third")]
    deliveries_df = create_df(
        spark,
        batch_rows,
        "row_id long, batch_no int, customer_id string, customer_name string",
    )
    customers = CustomerTable(spark, str(tmp_path))
    customers.adopt(stored_df)
    customers.load_batches(deliveries_df)

    def read_customers(version=None):
        return customers.read(version).select("customer_name", "effective_date")

    customers.withdraw(2, deliveries_df)
    assert_same_rows(read_customers(), [("first", NEXT_DAY), ("third", DAY_AFTER)])
    customers.withdraw(1, deliveries_df)
    assert customers.withdraw(1, deliveries_df) is None
    customers.load_batches(deliveries_df)
    assert_same_rows(read_customers(), [(None, LOAD_TIME), ("third", NEXT_DAY)])
    assert read_customers(version=2).collect() == [("second", DAY_AFTER)]


def test_changes_can_be_read_by_batch(spark, odd_landing, tmp_path):
    changes = (
        customer_change_feed(spark, odd_landing, str(tmp_path))
        .filter("batch_no = 3")
        .collect()
    )
    assert changes
    assert_same_rows(ChangeFeed(spark, str(tmp_path)).read(3), changes)


def test_quarantined_rows_preserve_raw_values(spark, odd_landing, tmp_path):
    customer_typed_load(spark, odd_landing, str(tmp_path))
    accepted_df, quarantine_df = (
        VersionedTable(spark, str(tmp_path / name)).read()
        for name in ("accepted", "quarantine")
    )
    deliveries_df = read_landing_table(spark, odd_landing, "customer_drops").drop(
        "batch_no", "arrived_at"
    )
    assert dict(accepted_df.dtypes)["customer_id"] == "bigint"
    assert_same_rows(
        quarantine_df.drop("reject_reason"),
        deliveries_df.join(accepted_df, "row_id", "left_anti"),
    )


def test_overlap_check_registers_inputs_as_sql_views(spark, odd_landing):
    stored_df, deliveries_df = (
        read_landing_table(spark, odd_landing, name)
        for name in ("stored_customers", "customer_drops")
    )
    compute_delivery_overlap(stored_df, deliveries_df)
    assert_same_rows(spark.sql(f"SELECT * FROM {STORED_VIEW}"), stored_df)
    assert_same_rows(spark.sql(f"SELECT * FROM {DELIVERIES_VIEW}"), deliveries_df)


def test_mismatched_header_is_logged_or_mapped_by_name(spark, tmp_path, caplog):
    def load_csv(name, body, **options):
        write_file(tmp_path / name / "inbox" / "a.csv", body)
        locations = [
            str(tmp_path / name / subdir) for subdir in ("inbox", "table", "archive")
        ]
        load_and_archive(spark, *locations, **options)
        return CustomerTable(spark, locations[1]).read()

    reordered_csv = (
        "customer_name,customer_id,position\r\nAnn,1,buyer\r\nBo,2,seller\r\n"
    )
    assert {
        row.customer_id for row in load_csv("positional", reordered_csv).collect()
    } == {"Ann", "Bo"}
    assert "1 files were read by position" in caplog.text

    load_csv("named", reordered_csv, by_header=True)
    customers_df = load_csv(
        "named", "row_id,customer_id,tier\n10,1,gold\n9,1,silver", by_header=True
    )
    result_df = customers_df.select(
        "customer_id", "customer_name", stand_in("position"), "tier"
    )
    assert_same_rows(
        result_df, [("1", None, None, "gold"), ("2", "Bo", "seller", None)]
    )


def test_file_without_records_is_archived_regardless_of_size(spark, tmp_path):
    inbox, archive = (f"file:{tmp_path / name}" for name in ("inbox", "archive"))
    write_file(
        tmp_path / "inbox/empty_lines.csv", build_customer_csv() + "\r\n" * 35_000
    )
    write_file(tmp_path / "inbox/long_header.csv", "name," * 30_000)
    write_file(
        tmp_path / "inbox/late_record.csv",
        build_customer_csv("\r\n" * 70_000 + "1,Ann"),
    )
    move_files_without_records(inbox, archive, list_files(spark, inbox).collect())
    assert (list_visible_files(inbox), list_visible_files(archive)) == (
        ["late_record.csv"],
        ["empty_lines.csv", "long_header.csv"],
    )
