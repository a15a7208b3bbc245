"""End-to-end tests for the catalog load jobs. Products, reviews and malformed lines are synthetic."""

import json
import re
from pathlib import Path

import pytest

from lakeload.functions.text import BYTE_ORDER_MARK
from lakeload.operators import shape
from lakeload.plans.catalog import evolution
from lakeload.plans.catalog.cleanse import Catalog, cleanse_files
from lakeload.plans.catalog.evolution import EvolvingProducts, evolve_from_files
from lakeload.plans.catalog.folders import (
    CategoryFolders,
    merge_files,
    replace_from_files,
    split_files,
)
from lakeload.plans.catalog.queries import (
    catalog_cleanse_pinned_metadata,
    catalog_first_load,
    catalog_schema_evolution,
    category_split_all_fields,
)
from lakeload.plans.catalog.resumable import ResumableLoad
from lakeload.plans.catalog.sql import COMMITTED_COUNTS
from lakeload.plans.ratings.queries import ratings_append
from lakeload.runtime import run_together
from lakeload.schemas import FIXED_COLUMNS, PRODUCT_SCHEMA
from lakeload.sinks.table import VersionedTable
from lakeload.sources.landing import read_landing_table
from lakeload.streaming.queries import stream_category_split
from tests.compare import assert_matches_sql, assert_same_rows
from tests.support import (
    build_products_json_line,
    list_visible_files,
    create_df,
    product,
    stop,
    write_file,
)

METADATA = {
    "Phones": {"filters": {"Brand": [], "RAM": []}},
    "Home_Textiles": {"filters": {"Type": []}},
    "Home": {},
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def delivery(tmp_path):
    """Return a function that writes lines to a new input file and returns its path."""
    return lambda *lines: write_file(
        tmp_path / f"delivery-{len(list_visible_files(tmp_path))}.json", "".join(lines)
    )


@pytest.fixture
def cleanse(spark, tmp_path, output):
    metadata_path = write_file(
        tmp_path / "metadata" / "categories.json", json.dumps(METADATA, indent=2)
    )
    return lambda input_path, **options: cleanse_files(
        spark, input_path, metadata_path, output, **options
    )


def test_initial_load_writes_tables_ratings_and_reports(cleanse, delivery):
    lines = [
        build_products_json_line(
            product(
                "p1",
                Brand="Acme",
                Type="dropped",
                reviews=[{"content": "fine", "rating": 4}],
            )
        ),
        "not JSON\n",
        build_products_json_line(
            product("t1", "Home_Textiles", Type="Linen"),
            product("h1", "Home", popular=True),
        ),
        build_products_json_line(
            product("g1", "Garden"), product("p2", isCategoryValid=False)
        ),
    ]
    catalog = cleanse(delivery(*lines))

    phones_df = catalog.read_category("Phones")
    assert phones_df.columns == [*FIXED_COLUMNS, "Brand", "RAM"]
    assert phones_df.select("id", "Brand", "popular").collect() == [
        ("p1", "Acme", False)
    ]
    assert catalog.read_category("Home").select("id", "popular").collect() == [
        ("h1", True)
    ]
    assert_same_rows(
        catalog.read().select("id", "Type"),
        [("p1", None), ("t1", "Linen"), ("h1", None)],
    )
    assert catalog.unknown_categories.read().collect() == [("Garden", 1)]
    assert catalog.unreadable_lines.read().select("body", "status").collect() == [
        ("not JSON", "malformed")
    ]
    (ratings_dir,) = (
        Path(location.removeprefix("file:")) for location in catalog.ratings.locations()
    )
    csv_lines = (
        (ratings_dir / list_visible_files(ratings_dir)[0]).read_text().splitlines()
    )
    assert csv_lines == [
        "id,content,name,rating,title",
        "p1,fine,,4,",
        "t1,,,,",
        "h1,,,,",
        "g1,,,,",
    ]


def test_incremental_load_keeps_latest_records_and_overwrites_ratings(
    cleanse, delivery
):
    cleanse(
        delivery(
            build_products_json_line(
                *(
                    product(product_id, day=5, price=1)
                    for product_id in ["newer", "tied", "older", "moved"]
                )
            )
        )
    )
    changes = [
        product("newer", day=6, price=2),
        product("tied", day=5, price=2),
        product("older", day=4, price=2),
    ]
    catalog = cleanse(
        delivery(
            build_products_json_line(*changes, product("moved", "Home", day=6, price=2))
        )
    )
    expected = [("newer", 2), ("tied", 2), ("older", 1), ("moved", 1), ("moved", 2)]
    assert_same_rows(catalog.read().select("id", "price"), expected)
    assert catalog.ratings.read().count() == 4


def test_new_metadata_adds_attributes_only_to_matching_category(
    spark, cleanse, delivery, tmp_path, output
):
    cleanse(
        delivery(
            build_products_json_line(
                product("p1", Finish="not listed yet"), product("t1", "Home_Textiles")
            )
        )
    )
    attributes = dict.fromkeys(
        ["Finish", "finish", "brand", "pos", "reviews", "not a name"]
    )
    metadata_path = write_file(
        tmp_path / "newer.json",
        json.dumps({"Phones": {"filters": attributes}, "Home": {}}),
    )
    products = build_products_json_line(
        product("p2", Finish="matt"), product("h1", "Home", Finish="matt")
    )
    catalog = cleanse_files(spark, delivery(products), metadata_path, output)
    fields = list(map(shape.field_of, catalog.read_category("Phones").columns))
    assert fields == [
        *FIXED_COLUMNS,
        "Brand",
        "RAM",
        "Finish",
        "brand",
        "finish",
        "not a name",
        "pos",
    ]
    assert catalog.read_category("Home").columns == list(FIXED_COLUMNS)
    finish_by_id = dict(catalog.categories.read().select("id", "Finish").collect())
    assert finish_by_id == {"p1": None, "t1": None, "p2": "matt", "h1": None}


def test_metadata_supports_byte_order_mark_and_json_lines(
    spark, delivery, tmp_path, output
):
    metadata_path = write_file(
        tmp_path / "lines.json", BYTE_ORDER_MARK + '{"Phones": {}}\r\n{"Home": {}}\r\n'
    )
    catalog = cleanse_files(
        spark,
        delivery(build_products_json_line(product("p1"), product("h1", "Home"))),
        metadata_path,
        output,
    )
    assert_same_rows(catalog.read().select("id"), [("p1",), ("h1",)])


def test_malformed_metadata_fails_load_before_batch_is_committed(
    spark, cleanse, delivery, tmp_path, output
):
    input_path = delivery(build_products_json_line(product("p1")))
    with pytest.raises(ValueError, match="no category"):
        cleanse_files(
            spark,
            input_path,
            write_file(tmp_path / "cut.json", '{"Phones": {'),
            output,
            batch_no=1,
        )
    assert cleanse(input_path, batch_no=1).read().count() == 1


def test_glob_selects_files_and_last_path_wins_ties(cleanse, tmp_path):
    for name, price in {"week-1.json": 1, "week-2.json": 2, "year.json": 3}.items():
        write_file(
            tmp_path / "drops" / name,
            build_products_json_line(product("p1", price=price)),
        )
    assert cleanse(str(tmp_path / "drops" / "week-*")).read().select(
        "price"
    ).collect() == [(2,)]


def test_load_with_batch_number_is_idempotent(cleanse, delivery):
    input_path = delivery(build_products_json_line(product("p1")), "broken\n")
    cleanse(input_path, batch_no=7)
    catalog = cleanse(input_path, batch_no=7)
    assert catalog.categories.version_numbers() == [0]
    assert catalog.unreadable_lines.read().count() == 1


def test_corrupt_table_fails_load_instead_of_being_treated_as_missing(
    spark, cleanse, delivery, output
):
    (data_dir,) = cleanse(
        delivery(build_products_json_line(product("p1")))
    ).categories.locations()
    write_file(
        Path(data_dir.removeprefix("file:"), list_visible_files(data_dir)[0]),
        "made-up damage",
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        cleanse(delivery(build_products_json_line(product("p2"))))
    assert Catalog(spark, output).categories.version_numbers() == [0]


def test_pinning_unknown_metadata_file_raises(spark, odd_landing):
    with pytest.raises(ValueError, match="no metadata file"):
        catalog_cleanse_pinned_metadata(spark, odd_landing, "missing.json")


def test_second_split_overwrites_incoming_partitions_and_ratings(
    spark, delivery, output
):
    first_batch = build_products_json_line(
        product("p1"),
        product("a1", "Audio/Video"),
        product("x", None),
        product("y", ""),
    )
    assert split_files(spark, delivery(first_batch), output) == 2
    assert (
        split_files(
            spark,
            delivery(build_products_json_line(product("p2"), product("p2"))),
            output,
        )
        == 0
    )
    folders = CategoryFolders(spark, output)
    assert_same_rows(
        folders.categories.read().select("id"), [("a1",), ("p2",), ("p2",)]
    )
    assert folders.ratings.read().count() == 2


def test_split_scans_input_once_per_output(spark, odd_landing, output):
    feed_df = read_landing_table(spark, odd_landing, "product_feed")
    envelopes_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            envelopes_read.add(batch.num_rows)
            yield batch

    CategoryFolders(spark, output).split(feed_df.mapInArrow(count_rows, feed_df.schema))
    assert envelopes_read.value == 2 * feed_df.count()


def test_split_counts_null_and_duplicate_records_and_accepts_empty_batches(
    spark, output
):
    uncategorized = [None, product("x", None), product("x", None), product(None, "")]
    categorized = [product(None), product("p1", " "), product("p1", " ")]
    rows = [(1, uncategorized), (2, uncategorized + categorized), (3, []), (4, None)]
    feed_df = create_df(
        spark,
        rows,
        f"envelope_id long, products array<{PRODUCT_SCHEMA.simpleString()}>",
    ).repartition(3)
    folders = CategoryFolders(spark, output)
    batches = [
        feed_df,
        feed_df.filter("envelope_id = 1"),
        feed_df.filter("envelope_id > 2"),
        feed_df.limit(0),
    ]
    assert [folders.split(batch_df) for batch_df in batches] == [8, 4, 0, 0]
    assert_same_rows(
        folders.categories.read().select("id", "category"),
        [(None, "Phones"), ("p1", " "), ("p1", " ")],
    )


def test_interrupted_merge_resumes_idempotently(spark, delivery, output, monkeypatch):
    split_files(
        spark,
        delivery(build_products_json_line(product("p1"), product("h1", "Home"))),
        output,
    )
    increment_path = delivery(build_products_json_line(product("p1", day=2, price=5)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "merge", stop)
        merge_files(spark, increment_path, output, batch_no=1)
    folders = CategoryFolders(spark, output)
    assert_same_rows(
        folders.categories.read().select("id", "price"), [("p1", None), ("h1", None)]
    )

    for _ in range(2):
        merge_files(spark, increment_path, output, batch_no=1)
    assert_same_rows(
        folders.categories.read().select("id", "price"), [("p1", 5), ("h1", None)]
    )
    assert folders.ratings.read().count() == 3


def test_change_set_replaces_newer_stored_rows(spark, delivery, output):
    split_files(
        spark,
        delivery(
            build_products_json_line(
                product("p1", day=9, price=9), product("p2", price=2)
            )
        ),
        output,
    )
    changes_path = delivery(
        build_products_json_line(product("p1", day=1, price=1, imgs=["a.jpg"]))
    )
    for _ in range(2):
        replace_from_files(spark, changes_path, output)
    stored_df = CategoryFolders(spark, output).categories.read()
    assert_same_rows(
        stored_df.select("id", "price", "imgs"), [("p1", 1, ["a.jpg"]), ("p2", 2, None)]
    )


def test_extra_fields_are_preserved_when_later_loads_omit_them(spark, delivery, output):
    split_files(
        spark,
        delivery(build_products_json_line(product("p1", Months=24, Other=1))),
        output,
        extra_fields="Months int",
    )
    replace_from_files(spark, delivery(build_products_json_line(product("p2"))), output)
    merge_files(
        spark,
        delivery(build_products_json_line(product("p3", Months=6))),
        output,
        batch_no=1,
        extra_fields="Months int",
    )
    stored_df = CategoryFolders(spark, output).categories.read()
    assert dict(stored_df.select("id", "Months").collect()) == {
        "p1": 24,
        "p2": None,
        "p3": 6,
    }


def test_restart_skips_completed_batches(spark, odd_landing, output, monkeypatch):
    feed_df = read_landing_table(spark, odd_landing, "product_feed")
    assert ResumableLoad(spark, output).run(feed_df.filter("batch_no < 3")) == [-1, 1]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ResumableLoad, "upsert_products", stop)
        ResumableLoad(spark, output).run(feed_df)
    restarted_load = ResumableLoad(spark, output)
    assert restarted_load.run(feed_df) == [3, 5, 10]
    assert_matches_sql(restarted_load.audit(), COMMITTED_COUNTS, odd_landing)


def test_schema_evolution_adds_new_fields_from_each_batch(spark, delivery, output):
    evolve_from_files(
        spark, delivery(build_products_json_line(product("p1"))), output, 1
    )
    second_batch_path = delivery(
        build_products_json_line(
            product("p2", WarrantyMonths=24, Colour="red", **{"odd name": 1})
        )
    )
    assert evolve_from_files(spark, second_batch_path, output, 2) == [
        "WarrantyMonths",
        "Colour",
        "odd name",
    ]
    assert evolve_from_files(spark, second_batch_path, output, 2) == []
    evolved_df = (
        EvolvingProducts(spark, output)
        .table.read()
        .select("id", "WarrantyMonths", "Colour", "odd name")
    )
    assert sorted(evolved_df.collect()) == [
        ("p1", None, None, None),
        ("p2", 24, "red", "1"),
    ]


def test_quarantines_line_with_type_mismatch_in_new_field(spark, delivery, output):
    invalid_line = build_products_json_line(
        product("p1"), product("p2", WarrantyMonths="two years")
    )
    evolve_from_files(
        spark,
        delivery(invalid_line, build_products_json_line(product("p3"))),
        output,
        1,
    )
    products = EvolvingProducts(spark, output)
    assert products.table.read().select("id").collect() == [("p3",)]
    assert products.unreadable_lines.read().select("body").collect() == [
        (invalid_line.rstrip(),)
    ]


def test_batch_is_parsed_and_cached_before_concurrent_jobs_run(
    spark, delivery, output, monkeypatch
):
    def get_cached_rdd_ids():
        storage_statuses = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .master()
            .getStorageStatus()
        )
        return {
            rdd_id
            for status in storage_statuses
            for rdd_id in re.findall(r"rdd_\d+", status.rddBlocks().toString())
        }

    def run_together_spy(*args):
        new_cache_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return run_together(*args)

    initial_rdd_ids = get_cached_rdd_ids()
    new_cache_counts = []
    monkeypatch.setattr(evolution, "run_together", run_together_spy)
    evolve_from_files(
        spark, delivery(build_products_json_line(product("p1")), "broken\n"), output, 1
    )
    assert new_cache_counts == [1]


@pytest.mark.parametrize("stopped_write", ["append", "merge"])
def test_interrupted_schema_evolution_resumes_idempotently(
    spark, delivery, output, monkeypatch, stopped_write
):
    input_path = delivery(
        build_products_json_line(product("p1", Colour="red")), "broken\n"
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, stopped_write, stop)
        evolve_from_files(spark, input_path, output, 1)
    for _ in range(2):
        evolve_from_files(spark, input_path, output, 1)
    products = EvolvingProducts(spark, output)
    assert products.table.read().select("id", "Colour").collect() == [("p1", "red")]
    assert products.unreadable_lines.read().select("body").collect() == [("broken",)]
    assert (
        products.table.version_numbers()
        == products.unreadable_lines.version_numbers()
        == [0]
    )


def test_edge_case_batches_each_create_version_and_skip_null_ids(spark, output):
    duplicate_line = build_products_json_line(
        product("p1", price=1),
        None,
        product(None, Colour="red"),
        product("p1", price=2),
    )
    rows = [
        (1, 1, duplicate_line),
        (2, 1, duplicate_line),
        (3, 2, ""),
        (4, 2, None),
        (5, 2, "{}"),
        (6, 3, build_products_json_line({"id": ""})),
    ]
    products = EvolvingProducts(spark, output)
    added_fields = products.load_batches(
        create_df(spark, rows, "line_id long, batch_no int, body string")
    )
    assert added_fields == {
        1: ["category", "id", "ProcessedTimestamp", "price", "isCategoryValid"],
        2: [],
        3: [],
    }
    snapshots = [
        sorted(products.table.read(version).select("id", "price").collect())
        for version in range(3)
    ]
    assert snapshots == [[("p1", 2)], [("p1", 2)], [("", None), ("p1", 2)]]
    assert products.unreadable_lines.read().select("line_id").collect() == [(4,)]


def test_load_reports_and_adds_all_new_fields_or_fails_above_column_limit(
    spark, delivery, output, monkeypatch
):
    fields = {f"field-{number}": str(number) for number in range(510)}
    input_path = delivery(build_products_json_line(product("p1", **fields)))
    with monkeypatch.context() as patch, pytest.raises(
        ValueError, match="more than 509"
    ):
        patch.setattr(shape, "MAX_DELIVERED_COLUMNS", 509)
        evolve_from_files(spark, input_path, output, 1)
    assert set(evolve_from_files(spark, input_path, output, 1)) >= set(fields)
    assert (
        EvolvingProducts(spark, output).table.read().first().asDict().items()
        >= fields.items()
    )


def test_supports_arbitrary_attribute_names_and_logs_collisions(
    spark, delivery, output, tmp_path, caplog
):
    unique_names = ["5G", "Colour", "Größe", "Wi-Fi", "a.b `c`", "x" * 200]
    colliding_names = ["brand", "colour", "pos"]
    values = {name: f"value of {name}" for name in unique_names + colliding_names}
    metadata_path = write_file(
        tmp_path / "any.json", json.dumps({"Phones": {"filters": values}})
    )
    catalog = cleanse_files(
        spark,
        delivery(build_products_json_line(product("p1", **values))),
        metadata_path,
        output,
    )
    stored_attributes = (
        catalog.read_category("Phones").drop(*FIXED_COLUMNS).first().asDict()
    )
    assert {
        shape.field_of(name): value for name, value in stored_attributes.items()
    } == values
    assert set(stored_attributes) - set(unique_names) == set(
        map(shape.stand_in, colliding_names)
    )
    assert all(f"the field {name!r} clashes" in caplog.text for name in colliding_names)


def test_extra_fields_are_inferred_from_all_lines_or_logged_when_dropped(
    spark, delivery, output, caplog
):
    lines = [
        build_products_json_line(product(f"p{number}", Months=number))
        for number in range(1500)
    ]
    rare_product = product(
        "rare", Months=0.5, Pack={"kg": 2}, Mixed=1, **{"Wi-Fi": [True], "write_id": {}}
    )
    input_path = delivery(
        *lines,
        build_products_json_line(rare_product, product("mixed", Mixed="one")).replace(
            "products", "Products"
        ),
        "{}\n",
    )

    split_files(spark, input_path, output)
    assert "['Mixed', 'Months', 'Pack', 'Wi-Fi', 'write_id']" in caplog.text
    assert "2 lines hold no products" in caplog.text

    split_files(spark, input_path, output, all_fields=True, view="all_fields")
    stored_df = spark.newSession().table("all_fields_products")
    rare_df = stored_df.filter("id = 'rare'").select(
        "Months", "Pack.kg", "Mixed", "Wi-Fi", shape.stand_in("write_id")
    )
    assert (stored_df.count(), rare_df.first()) == (1502, (0.5, 2, "1", [True], "{}"))


def test_preserves_new_fields_with_conflicting_types(spark, odd_landing):
    rows = category_split_all_fields(spark, odd_landing).collect()
    assert {"Finish", "finish", "Pack", "WarrantyMonths"} <= {
        name for row in rows for name in row.further_fields
    }


def test_raw_values_are_preserved_verbatim_in_all_outputs(spark, tmp_path):
    raw_values = {
        "title": "1e3",
        "Genre": "123456789012345678901.5",
        "specs": '[ "a 😀", 4.50 ]',
    }
    json_members = (
        "".join(f'"{name}":{value},' for name, value in raw_values.items())
        + '"reviews":[{"rating":4.50}],'
    )
    line = build_products_json_line(product("p1")).replace(
        '"id"', json_members + '"id"'
    )
    lines_df = create_df(
        spark, [(1, 1, line)], "line_id long, batch_no int, body string"
    )
    lines_df.write.parquet(f"{tmp_path}/product_lines.parquet")
    metadata_df = create_df(
        spark,
        [("m", '{"Phones": {"filters": {"Genre": 1}}}')],
        "file_name string, body string",
    )
    metadata_df.write.parquet(f"{tmp_path}/category_metadata.parquet")
    for query in (catalog_first_load, catalog_schema_evolution, stream_category_split):
        row = query(spark, str(tmp_path)).first().asDict()
        assert "title" in row and all(
            row.get(name, value) == value for name, value in raw_values.items()
        )
    assert ratings_append(spark, str(tmp_path)).first().rating == "4.50"
