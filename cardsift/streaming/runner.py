"""Helpers for running streaming queries that write to warehouse tables."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsift.session import configured
from cardsift.sinks.warehouse import Table

# For state that grows with input volume: use RocksDB on local disk instead of the heap, with changelog checkpointing.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
# For state with one row per day or hour, which would otherwise leave thousands of state partitions empty.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def start_foreach_batch(
    df: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
    output_mode: str = "append",
    conf: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its id to ``write_batch``, which must be idempotent."""
    writer = (
        _build_stream_writer(df, target, every)
        .outputMode(output_mode)
        .foreachBatch(write_batch)
    )
    # A streaming query copies the session configuration when it starts.
    with configured(df.sparkSession, conf or {}):
        return writer.start()


def start_file_sink(df: DataFrame, target: Table, every: str | None) -> StreamingQuery:
    """Append to ``target`` with Spark's file sink, whose metadata log gives readers exactly-once semantics."""
    writer = _build_stream_writer(df, target, every)
    return writer.toTable(
        target.name,
        "parquet",
        partitionBy=target.partition_by,
        path=f"{target.folder}/base",
    )


def await_all(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = [queries] if isinstance(queries, StreamingQuery) else queries
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def _build_stream_writer(
    df: DataFrame, target: Table, every: str | None
) -> DataStreamWriter:
    writer = df.writeStream.option("checkpointLocation", f"{target.folder}/_checkpoint")
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
