"""Helpers for writing a stream to versioned tables with exactly-once semantics."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from lakeload.runtime import tune_listing_parallelism, session_defaults
from lakeload.sinks.table import LoadId

# For state that stays small at any data volume. Each state partition writes a file per micro-batch.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}

# For state that grows with the data: stored on disk in RocksDB, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, LoadId], object],
    location: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
    spark_conf: Mapping[str, str] | None = None,
) -> None:
    """Call `batch_handler` per micro-batch, every `trigger_interval` or, if unset, until available input is consumed.

    Spark may replay the last micro-batch after a restart. The replay has the same `LoadId`, which
    lets a table detect that the batch is already committed.
    """
    spark = stream_df.sparkSession

    def on_micro_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id and batch ids are both stored in the checkpoint, so they are stable across restarts.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_handler(batch_df, LoadId(f"stream={query_id}", batch_id))

    writer = (
        stream_df.writeStream.foreachBatch(on_micro_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{location}/_checkpoint")
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with tune_listing_parallelism(spark):
        # A query copies the session configuration when it starts.
        with session_defaults(spark, spark_conf or {}):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def advance_state(batch_df: DataFrame) -> None:
    """Write a replayed micro-batch of a stateful stream to the noop sink so that its state is committed."""
    batch_df.write.format("noop").mode("append").save()
