"""Exact nearest neighbours of binary codes by multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterable
from functools import partial
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, length, lit, pmod, sequence

from bestiary.llm.batches import from_list_array, map_batches, concat_ranges
from bestiary.operators.ordering import top_per_group
from bestiary.sources.scratch import materialize, materialize_with_counts

CODES_PER_SHARD = 2_000_000
QUERIES_PER_BLOCK = 200_000
# Each wave of shards brings the number searched to this many times what it was.
WAVE_GROWTH = 4

_QUERY_COLUMNS = ["query_id", "code"]


def binarize_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """Add ``code``: a bit for each element of ``vector``, set if it is above 0, padded to bytes.

    A null or NaN element gives 0, and a null or empty vector gives null.
    """

    def pack(vectors: pa.Array) -> pa.Array:
        codes = (
            np.packbits(values > 0).tobytes() or None
            for values in from_list_array(vectors)
        )
        return pa.array(codes, pa.binary())

    codes = map_batches(rows.sparkSession, col(vector), lambda: pack, "binary")
    return rows.withColumn("code", codes)


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    key: str,
    k: int,
    codes_per_shard: int = CODES_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """The ``k`` items nearest to each query in Hamming distance, exactly.

    Both tables have ``key`` and a binary ``code``. A result row has ``query_id``, ``rank`` from 1,
    ``neighbor_id`` and ``distance``; ties go to the smaller id, and a query that is also an item
    finds itself. Rows with a null key or without a code are left out, repeated rows count once,
    and a query is compared only with codes of its own length.

    The items are cut into shards that a task can index, and each block of queries searches each
    shard. Of identical codes only the first ``k`` can be in a result, so the rest is not indexed.

    Shards are searched in growing waves, and a query looks no farther than its kth distance from
    the waves before. Later shards so need smaller radii, and the candidates that a query shuffles
    grow with the number of waves, not of shards.
    """
    if k < 1:
        raise ValueError("Ask for one neighbour or more")

    def usable(rows: DataFrame, name: str) -> DataFrame:
        coded = rows.select(
            col(key).alias(name), "code", length("code").alias("n_bytes")
        )
        return coded.dropna().filter("n_bytes > 0").distinct()

    firsts = top_per_group(usable(items, "neighbor_id"), ["code"], ["neighbor_id"], k)
    codes, n_codes, _ = materialize_with_counts(firsts.drop("place"))
    asked, n_queries, _ = materialize_with_counts(usable(queries, "query_id"))
    n_shards = max(1, ceil(n_codes / codes_per_shard))
    n_tasks = 2 * items.sparkSession.sparkContext.defaultParallelism
    query_type = dict(queries.dtypes)[key]
    item_type = dict(items.dtypes)[key]
    schema = (
        f"query_id {query_type}, code binary, neighbor_id {item_type}, distance bigint"
    )

    def search(shards: range, bounded: DataFrame) -> DataFrame:
        blocks = range(
            max(ceil(n_queries / queries_per_block), ceil(n_tasks / len(shards)))
        )
        shard = pmod(F.hash("neighbor_id", "code"), lit(n_shards))
        block = pmod(F.hash(*_QUERY_COLUMNS), lit(len(blocks)))
        in_wave = codes.filter(shard.between(shards[0], shards[-1]))
        indexed = in_wave.withColumn("shard", shard).withColumn(
            "block", _explode_range(blocks)
        )
        asking = bounded.withColumn("block", block).withColumn(
            "shard", _explode_range(shards)
        )
        cell = ["n_bytes", "shard", "block"]
        cells = indexed.groupBy(cell).cogroup(asking.groupBy(cell))
        return cells.applyInArrow(
            lambda shard, block: _search_shard(shard, block, k), schema
        )

    def nearest(found: DataFrame) -> DataFrame:
        return top_per_group(found, _QUERY_COLUMNS, ["distance", "neighbor_id"], k)

    wave, unbounded = range(1), 8 * col("n_bytes")
    best = nearest(search(wave, asked.withColumn("bound", unbounded)))
    while wave := range(wave.stop, min(WAVE_GROWTH * wave.stop, n_shards)):
        best = materialize(best)
        kth = asked.join(best.filter(col("place") == k), _QUERY_COLUMNS, "left")
        bounded = kth.select(
            *asked.columns, coalesce("distance", unbounded).alias("bound")
        )
        best = nearest(search(wave, bounded).unionByName(best.drop("place")))
    return best.select(
        "query_id", col("place").alias("rank"), "neighbor_id", "distance"
    )


class MultiIndex:
    """Codes, as rows of bytes, hashed by each of m segments of about log2(n) bits."""

    def __init__(self, codes: np.ndarray):
        n_bits = 8 * codes.shape[1]
        width = max(4, len(codes).bit_length())
        self._segments = np.array_split(np.arange(n_bits), ceil(n_bits / width))
        self._words = _to_uint64_words(codes)
        self._tables, self._flips = [], {}
        for segment, keys in zip(self._segments, self._segment_keys(codes).T):
            sizes = np.bincount(keys, minlength=1 << len(segment)).astype(np.int32)
            starts = np.cumulative_sum(sizes, dtype=np.int32, include_initial=True)
            self._tables.append((np.argsort(keys).astype(np.int32), starts))

    def search(
        self, queries: np.ndarray, k: int, bounds: Iterable[int] | None = None
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each query the distances and row numbers of the nearest codes, ties by row.

        With ``bounds``, codes that are farther from a query than its bound are left out.
        """
        n_codes = len(self._words)
        bounds = repeat(8 * queries.shape[1]) if bounds is None else bounds
        search_one = partial(self._search_one, min(k, n_codes))
        ranked = list(
            map(
                search_one,
                _to_uint64_words(queries),
                self._segment_keys(queries),
                bounds,
            )
        )
        return [each // n_codes for each in ranked], [each % n_codes for each in ranked]

    def _search_one(
        self, k: int, words: np.ndarray, keys: np.ndarray, bound: int
    ) -> np.ndarray:
        """Widen one segment's radius by a bit at a time, until no unseen code can be among the k.

        A code that is still unseen differs in every segment by more than that segment's radius.
        Summed over the segments, that is more than ``covered`` bits.
        """
        n_codes = len(self._words)
        best = np.empty(0, np.int64)
        covered = -1
        while covered < bound:
            covered += 1
            radius, segment = divmod(covered, len(self._segments))
            rows, starts = self._tables[segment]
            buckets = keys[segment] ^ self._masks(len(self._segments[segment]), radius)
            found = rows[
                concat_ranges(starts[buckets], starts[buckets + 1] - starts[buckets])
            ]
            distances = np.bitwise_count(self._words[found] ^ words).sum(
                axis=1, dtype=np.int64
            )
            best = np.union1d(best, (distances * n_codes + found)[distances <= bound])[
                :k
            ]
            if len(best) == k:
                bound = best[-1] // n_codes
        return best

    def _masks(self, width: int, radius: int) -> np.ndarray:
        """All numbers of ``width`` bits that have ``radius`` of them set."""
        if (width, radius) not in self._flips:
            ones = np.bitwise_count(np.arange(1 << width, dtype=np.uint32))
            self._flips[width, radius] = np.flatnonzero(ones == radius)
        return self._flips[width, radius]

    def _segment_keys(self, codes: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(self._segments), len(codes)), np.int32)
        for key, segment in zip(keys, self._segments):
            for place, bit in enumerate(segment.tolist()):
                key |= (codes[:, bit // 8] >> bit % 8 & 1).astype(np.int32) << place
        return keys.T


def _explode_range(numbers: range) -> Column:
    return explode(sequence(lit(numbers[0]), lit(numbers[-1])))


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)


def _to_byte_matrix(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(
        len(rows), -1
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("neighbor_id")
    askers = distances = rows = np.empty(0, np.int64)
    if len(shard) and len(block):
        index = MultiIndex(_to_byte_matrix(shard))
        distances, rows = index.search(
            _to_byte_matrix(block), k, block["bound"].to_pylist()
        )
        askers = np.repeat(np.arange(len(block)), list(map(len, rows)))
        distances = np.concatenate(distances)
        rows = np.concatenate(rows)
    found = block.select(_QUERY_COLUMNS).take(askers)
    found = found.append_column("neighbor_id", shard["neighbor_id"].take(rows))
    return found.append_column("distance", pa.array(distances))
