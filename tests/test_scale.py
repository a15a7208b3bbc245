"""Tests for the plan properties needed on large, skewed data, and for the location of temporary data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lakeload.operators.joins import lookup_join, anti_join
from lakeload.operators.latest import latest_per_key, max_per_key, rows_at_max
from lakeload.plans.catalog.queries import catalog_replace_upsert
from lakeload.plans.conversions.movements import deduplicate_files
from lakeload.plans.models.recommendations import recommend_unseen_products
from lakeload.plans.products import get_current_products
from lakeload.plans.ratings.extract import ratings
from lakeload.plans.ratings.queries import ratings_compaction
from lakeload.runtime import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_workspace,
    run_together,
    session_defaults,
    get_shared_dir,
)
from lakeload.sources.json_files import validate_lines
from lakeload.sources.landing import iter_batches, read_landing_table
from tests.support import (
    list_visible_files,
    get_physical_plan,
    settings,
    stop,
    written_plans,
)

# Spark's partition-splitting thresholds, scaled down for test-sized data.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k"
}

JOINS = {
    "lookup": lambda df: lookup_join(
        df, max_per_key(df, ["key"], "time").toDF("key", "latest"), ["key"]
    ),
    "ties": lambda df: rows_at_max(df, ["key"], "time"),
    "anti": lambda df: anti_join(df, df.filter("key > 50000"), ["key"]),
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share the same key and time."""
    df = spark.range(90_000, numPartitions=8)
    return df.selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "id % 3 AS time", "sha1(string(id)) AS payload"
    )


def get_read_schema(df):
    return re.search(r"ReadSchema: (\S+)", get_physical_plan(df)).group(1)


def test_latest_per_key_drops_old_versions_before_single_shuffle(skewed):
    post_shuffle, pre_shuffle = get_physical_plan(
        latest_per_key(skewed, ["key"], ["time"])
    ).split("Exchange")
    assert "Final" in post_shuffle and re.search(
        "WindowGroupLimit.*Partial", pre_shuffle
    )


@pytest.mark.parametrize("join", JOINS)
def test_skew_join_splits_hot_key_across_tasks(spark, skewed, join):
    with settings(spark, SMALL_CLUSTER_CONF):
        summary_df = JOINS[join](skewed).select(F.max(F.hash("*")))
        summary_df.collect()
    assert "skew=true" in get_physical_plan(summary_df)


def test_feed_scan_prunes_unused_nested_fields(spark, sample_landing):
    feed_df = read_landing_table(spark, sample_landing, "product_feed")
    fields = set(
        re.findall(
            r"(\w+):",
            get_read_schema(get_current_products(feed_df, ["price"]).select("price")),
        )
    )
    assert fields == set(
        "envelope_id batch_no products category id ProcessedTimestamp price isCategoryValid".split()
    )
    assert set(re.findall(r"(\w+):", get_read_schema(ratings(feed_df)))) == {
        "products",
        "reviews",
        *ratings(feed_df).columns,
    }


def test_batch_filter_is_pushed_down_to_scan(spark, sample_landing):
    lines_df = read_landing_table(spark, sample_landing, "product_lines")
    batch_no, batch_df = next(iter_batches(lines_df, validate_lines(lines_df)))
    assert f"EqualTo(batch_no,{batch_no})" in get_physical_plan(batch_df)


def test_ratings_compaction_does_not_write_one_file_per_shuffle_partition(
    spark, sample_landing, tmp_path
):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        ratings_compaction(spark, sample_landing, str(tmp_path))
    assert len(list_visible_files(tmp_path / "data")) <= 2


def test_recommendation_partition_size_stays_bounded_as_reviewer_count_grows(spark):
    products_df = spark.range(20).selectExpr("id", "'all' AS shelf", "id AS quality")

    def get_max_partition_size(num_reviewers):
        seen_df = spark.range(num_reviewers).selectExpr("id AS name", "id % 20 AS id")
        recommendations_df = recommend_unseen_products(
            products_df,
            seen_df.selectExpr("name", "'all' AS shelf", "1 AS seen", "0 AS bonus"),
            seen_df,
            5,
        )
        partition_sizes = [
            size
            for _, size in recommendations_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
        assert sum(partition_sizes) == 5 * num_reviewers
        return max(partition_sizes)

    with settings(
        spark,
        SMALL_CLUSTER_CONF
        | {"spark.sql.shuffle.partitions": "2"}
        | SMALL_PARTITIONS_CONF,
    ):
        assert get_max_partition_size(320_000) < 1.5 * get_max_partition_size(80_000)
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_temporary_data_uses_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    assert create_workspace(spark, "trial").startswith(f"{shared_dir}/trial-")
    initial_file_count = len(list_visible_files(shared_dir))
    materialize(spark.range(10, numPartitions=2))
    assert len(list_visible_files(shared_dir)) == initial_file_count + 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    fake_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(fake_session)


def test_session_defaults_respect_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_values = [spark.conf.get(key) for key in (configured_key, unset_key)]
    with session_defaults(spark, {configured_key: "77", unset_key: "77"}):
        assert [spark.conf.get(key) for key in (configured_key, unset_key)] == [
            original_values[0],
            "77",
        ]
    assert [
        spark.conf.get(key) for key in (configured_key, unset_key)
    ] == original_values


def test_concurrent_step_failure_is_raised_after_other_steps_finish(spark):
    results = []
    with pytest.raises(InterruptedError):
        run_together(spark, stop, lambda: results.append(spark.range(3).count()))
    assert results == [3]


def test_replace_upsert_scans_feed_twice_without_broadcast(spark, sample_landing):
    with written_plans() as plans:
        result_df = catalog_replace_upsert(spark, sample_landing)
    all_plans = "\n".join([*plans, get_physical_plan(result_df)])
    assert all_plans.count("Generate posexplode") == 2
    assert "Broadcast" not in all_plans


def test_file_deduplication_does_not_shuffle_file_contents(spark, sample_landing):
    deduplicated_df = deduplicate_files(
        read_landing_table(spark, sample_landing, "headerless_files")
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(deduplicated_df)
