"""Spark session utilities: shared scratch space, caching, configuration and concurrency."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Each write task buffers one row group, which is also the smallest unit a reader can load.
STAGED_ROW_GROUP_BYTES = 16 * 2**20

# While staging a table, send small Arrow batches to Python workers, then clean up its shuffle files.
_STAGING_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

# Spark's size estimate for a join side ignores the row fan-out from explode. These settings make it
# broadcast only based on runtime statistics.
ADAPTIVE_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}

# A narrow row compresses to about ten bytes but takes a hundred or more during a sort or aggregation.
# Spark's default partition sizes count compressed bytes, so a task would hold gigabytes of such rows.
_NARROW_ROWS_PER_PARTITION = 250_000
_NARROW_ROW_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeload-"))
    return sc.getCheckpointDir()


def create_workspace(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for one run's output."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str = "staged") -> DataFrame:
    """Write `rows` as Parquet in the shared directory and read the result back.

    Unlike a checkpoint, the staged table is compressed, has a known size and supports column pruning.
    Upstream shuffle files are removed immediately rather than at a later garbage collection.
    """
    location = create_workspace(rows.sparkSession, prefix)
    with session_defaults(rows.sparkSession, _STAGING_CONF):
        rows.write.option("compression", "zstd").option(
            "parquet.block.size", STAGED_ROW_GROUP_BYTES
        ).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` and unpersist on exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    missing_settings = {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in missing_settings:
            spark.conf.unset(key)


def tune_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core. By default Spark starts one per path."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}
    )


def tune_shuffle_partitions(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Temporarily tune shuffles of up to `rows` narrow rows to use more partitions rather than larger ones.

    Adaptive execution coalesces small partitions but splits only skewed ones, so the initial count must be high enough.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(rows / _NARROW_ROWS_PER_PARTITION),
    )
    partition_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }
    return session_defaults(spark, _NARROW_ROW_CONF | partition_conf)


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them and raise the first failure, if any."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
