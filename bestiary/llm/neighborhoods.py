"""Candidate pruning for Jaccard similarity joins, applied before any distances are computed.

Unrelated texts are all at Jaccard distance 1 from each other and from every pivot, so pivots cannot
separate them. Instead, each set is partitioned into buckets by shingle hash, and each bucket gets a
signature (the ``part`` column). By the pigeonhole principle, if two sets differ in at most d
shingles, any d + 1 signatures of one include a signature of the other. A set's ``quota`` is d + 1.
Pruning never drops a pair that meets the threshold.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number

from bestiary.llm.batches import map_in_arrow
from bestiary.llm.shingles import shingle_sets, unpack
from bestiary.operators.hierarchy import components
from bestiary.operators.joins import salted_join
from bestiary.sources.scratch import materialize

# Maximum quota as a fraction of the buckets, leaving room to skip frequent signatures.
QUOTA_SHARE = Fraction(3, 4)
MIN_PART_BITS = 5

_PART_COLUMNS = "part bigint, doc_id bigint, quota int, n_parts int, n_cuts int"


def find_isolated_ids(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each ``doc_id`` with at least ``quota`` unshared signatures in every partition scheme.

    This prunes most of a corpus with one frequency count. Results for duplicate ids are undefined.
    """
    signatures = _explode_parts(
        docs.select("doc_id", "text"), partial(shingle_sets, width=width), threshold
    )
    scheme_keys = ["doc_id", "quota", "n_cuts"]
    frequencies = signatures.groupBy("part").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in scheme_keys)
    )
    isolated = (
        frequencies.filter("n = 1")
        .groupBy(scheme_keys)
        .count()
        .filter("count >= quota")
    )
    return (
        isolated.groupBy("doc_id", "n_cuts")
        .count()
        .filter("count = n_cuts")
        .select("doc_id")
    )


def assign_candidate_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each ``doc_id`` that may have a match. Matches never cross regions.

    Uses prefix filtering: each set selects its ``quota`` rarest signatures, which skips common
    passages. All sets use the same global ordering, so similar sets select a common signature.
    """
    signatures = materialize(
        _explode_parts(sets.select("doc_id", "shingles"), unpack, threshold).drop(
            "n_cuts"
        )
    )
    frequencies = signatures.groupBy("part").agg(
        count("*").alias("n"), F.min("doc_id").alias("parent")
    )
    scheme_window = Window.partitionBy("doc_id", "quota")
    n_unshared = col("n_parts") - count("*").over(scheme_window)
    rank = n_unshared + row_number().over(scheme_window.orderBy("n", "part"))
    shared = salted_join(signatures, frequencies.filter("n > 1"), on="part").withColumn(
        "rank", rank
    )
    edges = shared.filter("rank <= quota").select(col("doc_id").alias("node"), "parent")

    regions = materialize(components(edges)).toDF("doc_id", "region")
    return regions.union(regions.select("region", "region").distinct())


def get_partition_schemes(size: int, threshold: Fraction) -> list[tuple[int, int]]:
    """Return the (hash bits, quota) schemes for a set and any smaller set that it could match."""

    def get_quota(size: int) -> int:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
            + 1
        )

    def get_hash_bits(size: int) -> int:
        return max(
            MIN_PART_BITS, (ceil(get_quota(size) / QUOTA_SHARE) - 1).bit_length()
        )

    bit_widths = range(get_hash_bits(ceil(size * threshold)), get_hash_bits(size) + 1)
    return [
        (n_bits, min(get_quota(size), int(QUOTA_SHARE * 2**n_bits)))
        for n_bits in bit_widths
    ]


def hash_parts(shingles: np.ndarray, n_bits: int, quota: int) -> np.ndarray:
    """Return a signature for each non-empty bucket, padding with empty buckets up to ``quota``."""
    sums = np.zeros(1 << n_bits, np.uint64)
    np.add.at(sums, (shingles >> (64 - n_bits)).view(np.int64), shingles)
    bucket_ids = np.argsort(sums == 0, kind="stable")[
        : max(quota, np.count_nonzero(sums))
    ]
    return sums[bucket_ids].view(np.int64) + bucket_ids + len(sums)


def _explode_parts(
    df: DataFrame, to_sets: Callable[[pa.Array], list[np.ndarray]], threshold: Fraction
) -> DataFrame:
    """Apply ``to_sets`` to the second column and emit one row per set, scheme and signature."""

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signatures, metadata = [], []
            for doc_id, shingles in zip(batch["doc_id"].to_pylist(), to_sets(batch[1])):
                schemes = (
                    get_partition_schemes(len(shingles), threshold)
                    if len(shingles)
                    else []
                )
                for n_bits, quota in schemes:
                    signatures.append(hash_parts(shingles, n_bits, quota))
                    metadata.append((doc_id, quota, len(signatures[-1]), len(schemes)))
            if signatures:
                ids, *counts = np.array(metadata, np.int64).T
                metadata_cols = ids, *(column.astype(np.int32) for column in counts)
                columns = [
                    np.concatenate(signatures),
                    *(np.repeat(c, counts[1]) for c in metadata_cols),
                ]
                yield pa.record_batch(
                    columns, ["part", "doc_id", "quota", "n_parts", "n_cuts"]
                )

    return map_in_arrow(df, generate_signatures, _PART_COLUMNS)
