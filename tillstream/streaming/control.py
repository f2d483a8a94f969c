"""Start and await streaming queries, and write their micro-batches to stored tables."""

import json
import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillstream import scratch
from tillstream.files import FileSystemClient
from tillstream.session import SHUFFLE_PARTITIONS_KEY, get_shuffle_partitions
from tillstream.sinks.tables import Batch, StoredTable

_STREAM_START_LOCK = threading.RLock()
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    writer: DataStreamWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped.
    Otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_termination(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = queries if isinstance(queries, list) else [queries]
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for queries started in this context, unless a state store is already configured.

    Intended for state that grows with input volume and would not fit on the executor heaps.
    """
    defaults = {
        key: value
        for key, value in _ROCKSDB_STATE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    return _override_stream_conf(spark, defaults)


def limit_state_partitions(
    spark: SparkSession, partitions: int = 4
) -> AbstractContextManager[None]:
    """Cap the number of state partitions for queries started in this context.

    Every state partition writes a file per micro-batch, even when empty. Intended for
    low-cardinality aggregations, where each task shuffles only a few rows.
    """
    partitions = min(get_shuffle_partitions(spark), partitions)
    return _override_stream_conf(spark, {SHUFFLE_PARTITIONS_KEY: str(partitions)})


def overwrite_each_batch(
    agg_df: DataFrame,
    report_fn: Callable[[DataFrame], DataFrame],
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Apply ``report_fn`` to the complete aggregate and overwrite the table on each micro-batch."""

    def overwrite_batch(batch_df: DataFrame, _: int) -> None:
        table.remove_own_leftovers()
        # Checkpoint so that a report that reads its input twice does not update the state twice.
        table.overwrite(report_fn(scratch.checkpoint(batch_df)))

    writer = agg_df.writeStream.outputMode("complete").foreachBatch(overwrite_batch)
    return start(writer, checkpoint, every)


def upsert_each_batch(
    agg_df: DataFrame,
    keys: list[str],
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregate on each micro-batch.

    The rows hold running totals rather than deltas, so replaying a batch is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.remove_own_leftovers()
        table.upsert(batch_df, keys)

    return start(
        agg_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        checkpoint,
        every,
    )


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its idempotency key.

    The batch is cached so that the source is read only once. It is replayed if the query stops
    before committing it; tables use the key to detect replays.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            batch_fn(
                batch_df.persist(),
                _get_batch_identity(batch_df.sparkSession, checkpoint, batch_id),
            )
        finally:
            batch_df.unpersist()

    return start(stream_df.writeStream.foreachBatch(process_batch), checkpoint, every)


def update_each_batch(
    agg_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    table: StoredTable,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the table with ``merge_fn`` applied to its rows and the updated aggregate rows."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = scratch.checkpoint(batch_df)
        table.remove_own_leftovers()
        table.overwrite(
            merge_fn(table.read(), updates_df),
            _get_batch_identity(table.spark, checkpoint, batch_id),
        )

    return start(
        agg_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        checkpoint,
        every,
    )


def append_each_batch(
    stream_df: DataFrame, table: StoredTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch exactly once, even if it is replayed after a restart."""

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = _get_batch_identity(table.spark, checkpoint, batch_id)
        if table.has_applied(batch):
            # Force evaluation: a stateful query commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        table.remove_own_leftovers()
        # The union moves the write to the table's session. A stateful query's own session has
        # adaptive query execution disabled, so it could not split a skewed day partition.
        table.append(table.read(partitions=[]).unionByName(batch_df), batch)

    return start(
        stream_df.writeStream.outputMode("update").foreachBatch(append_batch),
        checkpoint,
        every,
    )


def _get_batch_identity(spark: SparkSession, checkpoint: str, batch_id: int) -> Batch:
    """Build an idempotency key from the query ID and the batch ID.

    A new checkpoint resets batch IDs but also assigns a new query ID, so keys stay unique.
    """
    metadata = FileSystemClient(spark, checkpoint).read_text(f"{checkpoint}/metadata")
    return Batch(json.loads(metadata)["id"], batch_id)


@contextmanager
def _override_stream_conf(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily override the session config for queries started in this context.

    A query copies the config at startup, so the original values can be restored immediately.
    """
    with _STREAM_START_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
