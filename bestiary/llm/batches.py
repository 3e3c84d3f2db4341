"""Helpers for running NumPy and Arrow code over a column in size-limited batches."""

from collections.abc import Callable, Iterator, Sequence
from queue import SimpleQueue
from threading import Semaphore, Thread

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

MAX_BATCH_BYTES = 4 << 20
STALL_SECONDS = 3.0


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size, since the default is meant for short rows.

    Text expands tenfold as token or hash arrays. A single row over the limit is not split.
    """
    if not 0 < spark._jconf.arrowMaxBytesPerBatch() <= MAX_BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", MAX_BATCH_BYTES)


def map_batches(
    spark: SparkSession,
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Map each batch of ``column`` with a function that ``func_factory`` creates once per task."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func_factory(), prefetch_on_stall(batches))

    limit_batch_bytes(spark)
    return arrow_udf(apply, return_type)(column)


def map_in_arrow(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with the same batch size limit and stall protection as ``map_batches``."""
    limit_batch_bytes(rows.sparkSession)
    return rows.mapInArrow(lambda batches: func(prefetch_on_stall(batches)), schema)


def prefetch_on_stall[Batch](batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield input batches, prefetching one for every ``STALL_SECONDS`` that the consumer stalls.

    A worker and its JVM share one socket. When the worker's receive buffer overflows, some Linux
    kernels also drop the ACKs for the data it sends, until it reads again. A worker that is in the
    middle of writing a large result would then deadlock.
    """
    batch_queue, demand = SimpleQueue(), Semaphore(0)

    def read_batches() -> None:
        try:
            for batch in batches:
                batch_queue.put(batch)
                demand.acquire(timeout=STALL_SECONDS)
            batch_queue.put(None)
        except Exception as error:
            batch_queue.put(error)

    Thread(target=read_batches, daemon=True).start()
    while (batch := batch_queue.get()) is not None:
        if isinstance(batch, Exception):
            raise batch
        yield batch
        if batch_queue.empty():
            demand.release()


def to_struct_array(**fields: Sequence) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert NumPy arrays to Arrow lists. Unsigned values wrap around in a signed ``dtype``."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    values = np.concatenate(arrays) if len(arrays) else np.empty(0)
    return pa.ListArray.from_arrays(offsets, values.astype(dtype, copy=False))


def from_list_array(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert Arrow lists to NumPy arrays. A null list becomes an empty array."""
    list_array = (
        list_array.combine_chunks()
        if isinstance(list_array, pa.ChunkedArray)
        else list_array
    )
    ends = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy())
    return np.split(list_array.flatten().to_numpy(zero_copy_only=False), ends)[:-1]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    ends = np.cumsum(lengths)
    return np.arange(lengths.sum()) + np.repeat(starts - (ends - lengths), lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
