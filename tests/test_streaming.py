"""Streams must produce the same result regardless of batching, input order, restarts or replays.

All customer data is synthetic.
"""

from datetime import datetime, time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakeload.schemas import LANDING_TABLE_SCHEMAS
from lakeload.sinks import table as versioned
from lakeload.sinks.table import LoadId, VersionedTable
from lakeload.sources.landing import read_landing_table, read_landing_stream
from lakeload.streaming import queries, sql
from lakeload.streaming.customers import ingest_customer_files
from lakeload.streaming.runner import run_stream
from tests.compare import assert_matches_sql, assert_same_rows
from tests.support import (
    build_customer_csv,
    list_visible_files,
    create_df,
    stop,
    write_file,
)

STREAM_CASES = {
    "catalog": (queries.stream_catalog_upsert, sql.CURRENT_CATALOG, "product_feed"),
    "split": (queries.stream_category_split, sql.ROUTED_PRODUCTS, "product_lines"),
    "reviews": (queries.stream_new_reviews, sql.DISTINCT_VALID_REVIEWS, "product_feed"),
    "prices": (queries.stream_price_changes, sql.PRICE_EVENTS, "product_feed"),
    "daily": (queries.stream_daily_feed_counts, sql.DAILY_COUNTS, "product_feed"),
    "sessions": (queries.stream_delivery_sessions, sql.UPLOAD_SESSIONS, "product_feed"),
    "keys": (
        queries.stream_customer_key_monitor,
        sql.HOURLY_KEY_COUNTS,
        "customer_drops",
    ),
}


def inject_commit_failure(patch, published):
    """Make every table fail on its next commit: just after committing if `published`, otherwise just before."""
    original_commit = VersionedTable._commit

    def failing_commit(table, version):
        if published:
            original_commit(table, version)
        raise InterruptedError("stopped")

    patch.setattr(VersionedTable, "_commit", failing_commit)


def split_into_three_chunks(arrow_table, in_batch_order):
    if in_batch_order:
        return [
            arrow_table.filter(pc.field("batch_no").isin(batch_numbers))
            for batch_numbers in ([-1], [1, 3], [5, 10])
        ]
    return [
        arrow_table.take(list(range(start, len(arrow_table), 3))) for start in range(3)
    ]


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_landing, tmp_path, monkeypatch, name
):
    query, reference_sql, source_table = STREAM_CASES[name]
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    (landing_dir / f"{source_table}.parquet").mkdir(parents=True)
    for static_file in ("stored_products.parquet", "stored_customers.parquet"):
        (landing_dir / static_file).write_bytes(
            Path(odd_landing, static_file).read_bytes()
        )

    chunks = split_into_three_chunks(
        pq.read_table(f"{odd_landing}/{source_table}.parquet"), in_batch_order=False
    )
    for index, chunk in enumerate(chunks):
        pq.write_table(
            chunk, landing_dir / f"{source_table}.parquet" / f"{index}.parquet"
        )
        if index > 0:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                inject_commit_failure(patch, published=index == 1)
                query(spark, str(landing_dir), output=output_dir)
        result_df = query(spark, str(landing_dir), output=output_dir)
    assert_matches_sql(result_df, reference_sql, odd_landing)


def test_stream_with_trigger_interval_picks_up_new_files(spark, odd_landing, tmp_path):
    first_chunk, second_chunk, _ = split_into_three_chunks(
        pq.read_table(f"{odd_landing}/customer_drops.parquet"), in_batch_order=True
    )
    source_dir = tmp_path / "customer_drops.parquet"
    processed_batches = []
    source_dir.mkdir()
    pq.write_table(first_chunk, source_dir / "0.parquet")

    def process_batch(batch_df, load_id):
        processed_batches.append((load_id.step, batch_df.count()))
        if load_id.step == 1:
            stop()
        pq.write_table(second_chunk, source_dir / "1.parquet")

    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(
            read_landing_stream(spark, str(tmp_path), "customer_drops"),
            process_batch,
            str(tmp_path),
            "100 milliseconds",
        )
    assert processed_batches == [(0, len(first_chunk)), (1, len(second_chunk))]


def test_malformed_lines_are_written_unchanged_to_dead_letter_table(
    spark, odd_landing, tmp_path
):
    queries.stream_category_split(spark, odd_landing, str(tmp_path))
    dead_letters = dict(
        VersionedTable(spark, str(tmp_path / "dead_letters"))
        .read()
        .select("line_id", "body")
        .collect()
    )
    source_lines = dict(
        read_landing_table(spark, odd_landing, "product_lines")
        .select("line_id", "body")
        .collect()
    )
    assert "upstream timed out" in dead_letters.values()
    assert dead_letters.items() <= source_lines.items()


@pytest.mark.parametrize("published", [False, True])
def test_customer_files_apply_in_send_order_and_are_archived_after_commit(
    spark, tmp_path, monkeypatch, published
):
    inbox_dir, table_dir, archive_dir = (
        tmp_path / name for name in ("inbox", "table", "archive")
    )
    existing_df = create_df(
        spark,
        [
            (1, "1", "stored", datetime(2025, 1, 1, 9)),
            (2, "9", "stored", datetime(2025, 1, 1, 9)),
        ],
        "row_id long, customer_id string, customer_name string, effective_date timestamp_ntz",
    )

    def run_ingestion():
        return ingest_customer_files(
            spark,
            str(inbox_dir),
            str(table_dir),
            str(archive_dir),
            existing_df,
            files_per_micro_batch=1,
        )

    write_file(
        inbox_dir / "batch-10/5_a.csv",
        build_customer_csv("1,sent last but one", "1,sent last"),
    )
    run_ingestion()
    write_file(
        inbox_dir / "batch-2/70_a.csv", build_customer_csv("1,sent first", "2,only")
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        inject_commit_failure(patch, published)
        run_ingestion()
    assert list_visible_files(inbox_dir) == ["batch-2/70_a.csv"]

    write_file(inbox_dir / "batch-2/71_a.csv", build_customer_csv())
    expected = [
        ("1", "sent last", datetime(2025, 1, 2)),
        ("2", "only", datetime(2025, 1, 3)),
        ("9", "stored", datetime(2025, 1, 1, 9)),
    ]
    assert_same_rows(
        run_ingestion().read().select("customer_id", "customer_name", "effective_date"),
        expected,
    )
    assert list_visible_files(inbox_dir) == []
    assert list_visible_files(archive_dir) == [
        "batch-10/5_a.csv",
        "batch-2/70_a.csv",
        "batch-2/71_a.csv",
    ]


@pytest.mark.parametrize(
    "stopped", [None, False, True], ids=["straight", "stopped before", "stopped after"]
)
def test_file_with_reused_name_is_loaded_and_archived(
    spark, tmp_path, monkeypatch, stopped
):
    inbox_dir, table_dir, archive_dir = (
        str(tmp_path / name) for name in ("inbox", "table", "archive")
    )
    write_file(
        tmp_path / "inbox/customers.csv", build_customer_csv("1,monday", "2,monday")
    )
    ingest_customer_files(spark, inbox_dir, table_dir, archive_dir)
    write_file(tmp_path / "inbox/customers.csv", build_customer_csv("1,tuesday"))
    if stopped is not None:
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            inject_commit_failure(patch, published=stopped)
            ingest_customer_files(spark, inbox_dir, table_dir, archive_dir)
    customer_table = ingest_customer_files(spark, inbox_dir, table_dir, archive_dir)
    assert dict(
        customer_table.read().select("customer_id", "customer_name").collect()
    ) == {"1": "tuesday", "2": "monday"}
    assert {row.effective_date.time() for row in customer_table.read().collect()} == {
        time()
    }
    assert (
        list_visible_files(inbox_dir),
        len(list_visible_files(archive_dir)),
        customer_table.versions.version_numbers(),
    ) == ([], 2, [0, 1])


def count_rows_on_disk(directory):
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).glob("**/data/**/part-*.parquet")
    )


@pytest.mark.parametrize("name", ["catalog", "prices", "sessions"])
def test_small_feed_batch_does_not_rewrite_large_table(
    spark, empty_landing, tmp_path, name
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    read_landing_table(spark, empty_landing, "stored_products").write.parquet(
        f"{landing_dir}/stored_products.parquet"
    )

    def ingest_batch(num_envelopes, batch_no):
        json_template = '[{"id": "p%d", "category": "Phones", "isCategoryValid": true, "price": %d}]'
        products_type = LANDING_TABLE_SCHEMAS["product_feed"]["products"].dataType
        products_col = F.from_json(
            F.format_string(json_template, "id", F.lit(batch_no)), products_type
        )
        columns = {
            "envelope_id": F.col("id"),
            "batch_no": F.lit(batch_no),
            "sender": F.col("id").cast("string"),
            "arrived_at": F.lit(f"2025-02-03 10:0{batch_no}").cast("timestamp_ntz"),
            "products": products_col,
        }
        spark.range(num_envelopes).withColumns(columns).write.mode("append").parquet(
            f"{landing_dir}/product_feed.parquet"
        )
        return STREAM_CASES[name][0](
            spark, str(landing_dir), output=output_dir
        ).count(), count_rows_on_disk(output_dir)

    (_, disk_rows_before), (result_count, disk_rows_after) = ingest_batch(
        100_000, batch_no=1
    ), ingest_batch(100, batch_no=2)
    assert result_count == (100 if name == "prices" else 100_000)
    assert 100 <= disk_rows_after - disk_rows_before <= 200


def test_small_customer_batch_writes_only_changed_rows(spark, tmp_path):
    existing_df = spark.range(100_000).selectExpr(
        "id row_id", "string(id) customer_id", "localtimestamp() effective_date"
    )
    write_file(
        tmp_path / "inbox/a.csv",
        build_customer_csv(*(f"{customer_id},new" for customer_id in range(100))),
    )
    customer_table = ingest_customer_files(
        spark,
        *(str(tmp_path / name) for name in ("inbox", "table", "archive")),
        existing_df,
    )
    assert dict(customer_table.read().groupBy("customer_name").count().collect()) == {
        None: 99_900,
        "new": 100,
    }
    assert count_rows_on_disk(tmp_path / "table") == 100_100


def test_small_upserts_keep_folder_count_bounded_and_versions_complete(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_WRITES", 4)
    table = VersionedTable(spark, str(tmp_path))
    (base_folder,) = table.overwrite(
        spark.range(50_000).withColumn("step", F.lit(0))
    ).folders
    for step in range(1, 11):
        table.upsert(
            spark.range(step).withColumn("step", F.lit(step)),
            ["id"],
            ["step"],
            LoadId("stream", step),
        )
        table.tidy()
        assert (
            base_folder in table.latest().folders and len(table.latest().folders) <= 4
        )
    for version in table.history():
        step = version.loads.get("stream", 0)
        assert table.read(version.number).agg(F.count("*"), F.sum("step")).first() == (
            50_000,
            step**2,
        )


def test_deleted_rows_stay_deleted_after_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.amend(spark.range(0), spark.range(4))
    table.amend(spark.range(2), spark.range(1, 2))
    assert table.compact().keys == []
    table.amend(spark.range(3, 4), spark.range(1))
    assert_same_rows(table.read(), spark.range(3))
