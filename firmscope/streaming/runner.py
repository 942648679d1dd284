"""Start streaming queries that checkpoint to the warehouse, alongside their output tables."""

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from firmscope.session import changed_settings, is_local
from firmscope.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SMALL_STATE_PARTITIONS = 32

_START_LOCK = Lock()


def start_stream(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    output_mode: str,
    write_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None = None,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls `write_batch` per micro-batch, with a label stable across retries.

    The query runs every `trigger_interval`, such as "5 minutes". If omitted, it processes the
    available data and stops, and the next run resumes from the checkpoint. With `large_state`, state
    is kept in RocksDB instead of on the heap, unless the session already sets a state store provider.
    """
    writer = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.stream_folder(name))
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch{batch_id}")
        )
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    spark = df.sparkSession
    # A query copies the session config on start, so the overrides can be reverted afterwards.
    with _START_LOCK, changed_settings(spark, _state_settings(spark, large_state)):
        return writer.start()


def _state_settings(spark: SparkSession, large_state: bool) -> dict[str, object]:
    """Return config overrides for the query's state store.

    Every state partition writes files in every micro-batch, and Spark never coalesces the partitions.
    """
    partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
    if is_local(spark):
        partitions = min(partitions, spark.sparkContext.defaultParallelism)
    if large_state:
        return {
            _SHUFFLE_PARTITIONS_KEY: partitions,
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            ),
        }
    return {_SHUFFLE_PARTITIONS_KEY: min(partitions, _SMALL_STATE_PARTITIONS)}
