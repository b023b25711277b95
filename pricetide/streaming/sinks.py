"""Streaming sinks that write to a table store with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricetide.sources.store import TableStore

# Streaming state grows with the output table, so store it on disk instead of the JVM heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_stream_start_lock = threading.Lock()


def start_stream(
    df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to ``write_batch`` in a single transaction.

    The batch ID is committed with the data, so a batch replayed after a restart is not written
    twice. The checkpoint is kept in the store alongside the stream's tables. With an
    ``interval`` such as '1 minute' the stream runs until stopped; without one it processes all
    available data and terminates.
    """
    last_batch_key = f"stream.{name}.last_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(last_batch_key, -1):
            # Spark must still evaluate a replayed batch to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction():
            write_batch(batch_df)
            store.set_note(last_batch_key, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", store.folder.path_of(f"_checkpoints/{name}"))
        .trigger(**trigger)
    )
    with _stream_defaults(df.sparkSession):
        return writer.start()


def start_upsert_stream(
    agg_df: DataFrame,
    store: TableStore,
    name: str,
    key: Sequence[str],
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the changed rows of a streaming aggregation after each micro-batch."""
    store.create_missing({name: agg_df.schema})
    return start_stream(
        agg_df,
        store,
        name,
        lambda batch_df: store.upsert(name, batch_df, key),
        interval,
    )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset keys while a new stream copies the session config."""
    with _stream_start_lock:
        unset_keys = [
            key for key in STREAM_DEFAULTS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STREAM_DEFAULTS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
