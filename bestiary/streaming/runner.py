"""Run streaming queries with exactly-once writes to stored tables.

After a restart, Spark replays the last micro-batch with the same batch id. Stored tables skip
committed batches, so no data is lost or duplicated, even when one batch writes to several tables.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bestiary.sources.scratch import scratch_scope
from bestiary.sources.stored_table import StoredTable
from bestiary.sources.warehouse import DEFAULT, Warehouse

# Data can arrive arbitrarily late, so state never expires and must be kept on disk, not the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class RunningStream:
    """A started streaming query and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its stored result."""
        self.query.awaitTermination()
        return self.read()


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes each batch's new or updated rows to ``write_batch``.

    With a trigger ``interval`` such as ``"1 minute"``, the query keeps polling for input. Otherwise
    it stops after processing all available input. Scratch data is cleaned up after each batch.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _apply_session_defaults(stream_df.sparkSession, _STATE_STORE_CONFIG):
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(write_batch_with_cleanup)
            .option("checkpointLocation", f"{warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


def start_upserts(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    key: Sequence[str],
    interval: str | None,
) -> RunningStream:
    """Upsert a streaming aggregate into table ``name``, writing only the keys that change."""
    table = warehouse.table(DEFAULT, name, key, stream_df.schema)
    query = start_stream(
        warehouse, name, stream_df, partial(store_state_changes, table), interval
    )
    return RunningStream(query, table.read)


def store_state_changes(
    table: StoredTable, changes_df: DataFrame, batch_id: int
) -> None:
    """Write the output of a stateful micro-batch idempotently.

    A replayed batch that is already committed must still be evaluated, or Spark will not update
    its state store.
    """
    if table.has_batch(batch_id):
        changes_df.write.format("noop").mode("append").save()
    else:
        table.add_batch(changes_df, batch_id)


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` to unset session configs. A query copies them at startup."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
