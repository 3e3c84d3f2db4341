"""Deterministic, hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def is_sampled(key: Column, probability: float, seed: int = 0) -> Column:
    """Sample non-null keys by hash, independently of row order, partitioning and retries."""
    return key.isNotNull() & (uniform_hash(key, seed) < probability)


def uniform_hash(key: Column, seed: int = 0) -> Column:
    """Hash a key to a uniform value in [0, 1). The key is sampled at any higher probability."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)
