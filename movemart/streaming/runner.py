"""Helpers for streaming into a table with exactly-once semantics."""

import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from movemart.files import list_names
from movemart.session import is_local
from movemart.sinks.folders import stage, staging_area
from movemart.sinks.table import Table

LAST_BATCH_KEY = "stream_batch"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# With dynamic allocation, a cluster may have very few executors when a stream starts.
MIN_CLUSTER_STATE_PARTITIONS = 200

_start_lock = threading.Lock()


def get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default config for new streams. Each state partition is a RocksDB instance."""
    cores = spark.sparkContext.defaultParallelism
    num_partitions = (
        cores if is_local(spark) else max(cores, MIN_CLUSTER_STATE_PARTITIONS)
    )
    return {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }


def run_available_now(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the writers, keyed by checkpoint directory, until all available files are processed."""
    with ExitStack() as stack:
        queries = []
        for checkpoint_dir, writer in writers.items():
            queries.append(_start_query(spark, writer, checkpoint_dir))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    # A query copies the session config at startup, so the defaults are only set while it starts.
    with _start_lock:
        missing_conf = {
            name: value
            for name, value in get_state_store_defaults(spark).items()
            if spark.conf.get(name, None) is None
        }
        for name, value in missing_conf.items():
            spark.conf.set(name, value)
        try:
            return writer.start()
        finally:
            for name in missing_conf:
                spark.conf.unset(name)


def upsert_stream(
    stream_df: DataFrame,
    table: Table,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each micro-batch into the table by ``key`` and return the table's contents.

    ``merge_fn`` transforms a batch into the rows to upsert and may read the table. Its input is
    staged first, so it can be reused and Spark knows its size. The batch ID is committed
    atomically with the rows, so batches that Spark replays after a restart are skipped.
    """
    spark = table.spark
    checkpoint_dir = f"{table.path}/_checkpoint"
    if LAST_BATCH_KEY in table.progress and not list_names(spark, checkpoint_dir):
        # Batch IDs would restart from zero, and new batches would be skipped as replays.
        raise FileNotFoundError(
            f"{checkpoint_dir} is missing; start the stream in a new output folder"
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.progress.get(LAST_BATCH_KEY, -1):
            # The state store is only updated if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with staging_area(spark):
            updates_df = (
                merge_fn(stage(batch_df, spark, table.compression))
                if merge_fn
                else batch_df
            )
            table.upsert(updates_df, key, progress={LAST_BATCH_KEY: batch_id})

    # PySpark starts its callback server on first use, which is not thread-safe.
    with _start_lock:
        writer = stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_available_now(spark, {checkpoint_dir: writer})
    if not table.exists:
        empty_df = spark.createDataFrame([], stream_df.schema)
        table.replace(merge_fn(empty_df) if merge_fn else empty_df)
    return table.read()
