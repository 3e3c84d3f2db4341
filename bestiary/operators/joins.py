"""Join operators that handle skewed keys."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    create_map,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
    xxhash64,
)

from bestiary.operators.frames import as_list, shuffle_partitions
from bestiary.sources.scratch import materialize, materialize_with_counts

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 100
MAX_HOT_KEYS = 256
MAX_BROADCAST_KEYS = 1_000_000

# Salt buckets are sized so that this many fit in an average task.
PIECES_PER_TASK = 4

_SALT = "_salt"
_RIGHT_SALT = "_right_salt"
_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("inner", "left", *_FILTERING_JOINS)


def salted_join(
    left: DataFrame,
    *right_dfs: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join ``left`` to each of ``right_dfs`` on shared column names, salting hot keys.

    The result has the same rows as applying ``left.join(right, on, how)`` for each right side in
    turn. The strategy depends on which inputs fit the session's broadcast threshold:

    - If every right side fits, Spark broadcasts them and ``left`` is not shuffled.
    - If ``left`` fits and has at most ``MAX_BROADCAST_KEYS`` distinct keys, the right sides are
      filtered to those keys before the shuffle.
    - Otherwise, hot keys are detected by sampling. Their left rows are split into salt buckets,
      and only the matching right rows are replicated to each bucket. Adaptive query execution
      cannot do this when a right side ends in an aggregation or several joins share a shuffle,
      which covers most joins in this library. A single right side that may have duplicate keys
      is salted too. Multiple right sides are assumed to be detail tables with few rows per key.

    If given, ``keys_like`` is sampled instead of ``left``. Pass it when ``left`` is expensive to
    compute and its keys come from a plain table.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"Cannot balance a {how!r} join; choose from {_JOIN_TYPES}")
    keys = as_list(on)
    key_source = left if keys_like is None else keys_like
    # Spark can broadcast the left side only in an inner join.
    left_is_small = fits_broadcast(left)
    if all(map(fits_broadcast, right_dfs)) or (left_is_small and how == "inner"):
        return _join_each(left, right_dfs, keys, how)
    if left_is_small:
        left_keys, n_keys, _ = materialize_with_counts(left.select(keys).distinct())
        if n_keys <= MAX_BROADCAST_KEYS:
            right_dfs = [
                right.join(broadcast(left_keys), keys, "left_semi")
                for right in right_dfs
            ]
    if how in _FILTERING_JOINS:
        right_dfs = [right.select(keys).distinct() for right in right_dfs]
    # Salting needs matching key types, because equal values of different types hash differently.
    same_types = all(
        right.select(keys).dtypes == left.select(keys).dtypes for right in right_dfs
    )
    left_hot_keys = (
        find_hot_keys(key_source, keys)
        if same_types and not fits_broadcast(key_source)
        else {}
    )
    may_fan_out = (
        same_types and len(right_dfs) == 1 and not _is_unique(right_dfs[0], keys)
    )
    right_hot_keys = (
        find_hot_keys(right_dfs[0].dropna(subset=keys), keys) if may_fan_out else {}
    )

    salt_columns = []
    if left_hot_keys:
        left = _salt_rows(left, _salt_bucket_count(keys, left_hot_keys), _SALT)
        salt_columns.append(_SALT)
    if right_hot_keys:
        right_dfs = [
            _salt_rows(
                right_dfs[0], _salt_bucket_count(keys, right_hot_keys), _RIGHT_SALT
            )
        ]
        left = _replicate_for_salts(
            left, _salt_bucket_count(keys, right_hot_keys), _RIGHT_SALT
        )
        salt_columns.append(_RIGHT_SALT)
    if left_hot_keys:
        right_dfs = [
            _replicate_for_salts(right, _salt_bucket_count(keys, left_hot_keys), _SALT)
            for right in right_dfs
        ]
    if not right_hot_keys or how == "inner":
        return _join_each(left, right_dfs, [*keys, *salt_columns], how).drop(
            *salt_columns
        )

    # A right-side hot key always has matches, so drop replicas that only hit an empty salt bucket.
    joined = left.join(
        right_dfs[0].withColumn("_matched", lit(True)), [*keys, *salt_columns], how
    )
    should_keep = col("_matched") | (_salt_bucket_count(keys, right_hot_keys) == 1)
    return joined.filter(should_keep).drop(*salt_columns, "_matched")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Detect hot keys by sampling and map each key's hash to its number of salt buckets.

    Keys missed by the sample are joined without salting, which affects only performance.
    """
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.select(xxhash64(*keys).alias("hash")).rollup("hash").count()
    top_counts = dict(counts.orderBy(desc("count"), "hash").take(MAX_HOT_KEYS + 1))
    bucket_size = (
        top_counts.pop(None, 0)
        / shuffle_partitions(rows.sparkSession)
        / PIECES_PER_TASK
    )
    threshold = max(MIN_SAMPLED_ROWS, bucket_size)
    return {
        key_hash: ceil(n / bucket_size)
        for key_hash, n in top_counts.items()
        if n >= threshold
    }


def cluster_by_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Repartition by ``key`` and sort each partition by ``key`` and ``order_by``.

    This layout compresses well, and a later aggregation on the key shuffles about one row per key
    instead of one from every task. Rows with a hot key keep their existing partitioning. ``rows``
    is read more than once, so it should be cheap to compute.
    """

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        return df.repartition(key).sortWithinPartitions(key, *order_by)

    hot_keys = find_hot_keys(rows, [key])
    if not hot_keys:
        return repartition_and_sort(rows)
    is_hot = xxhash64(key).isin(*hot_keys)
    return repartition_and_sort(rows.filter(~is_hot)).unionByName(rows.filter(is_hot))


def flag_matches(
    rows: DataFrame,
    reference: DataFrame,
    on: str | Sequence[str],
    flag_column: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true when the row's key exists in ``reference``.

    Null keys never match. The row count is preserved even if ``reference`` has duplicate keys.
    """
    reference_keys = (
        reference.select(as_list(on)).distinct().withColumn(flag_column, lit(True))
    )
    joined = salted_join(rows, reference_keys, on=on, how="left", keys_like=keys_like)
    return joined.select(*rows.columns, col(flag_column).isNotNull().alias(flag_column))


def flag_unmatched(
    rows: DataFrame,
    reference: DataFrame,
    on: str,
    flag_column: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true for non-null keys missing from ``reference``.

    The keys are anti-joined first, and ``rows`` is then joined to the missing keys. There are
    usually few of these, so ``rows`` is not shuffled regardless of the size of ``reference``. If
    given, ``keys_like`` supplies the keys instead of ``rows`` and must contain all of them.
    """
    keys = (rows if keys_like is None else keys_like).select(on)
    reference_keys = reference.select(on)
    if not fits_broadcast(reference_keys):
        keys = keys.distinct()
        reference_keys = reference_keys.distinct()
    missing_keys = materialize(keys.join(reference_keys, on, "left_anti").distinct())
    return flag_matches(rows, missing_keys, on, flag_column, keys_like)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on grouping columns using null-safe equality."""
    aliases = {name: f"_right_{name}" for name in on}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _join_each(
    left: DataFrame, right_dfs: Sequence[DataFrame], on: list[str], how: str
) -> DataFrame:
    return reduce(lambda joined, right: joined.join(right, on, how), right_dfs, left)


def _is_unique(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the query plan guarantees unique keys, e.g. after grouping by them."""
    return (
        rows.select(keys)
        ._jdf.queryExecution()
        .optimizedPlan()
        .distinctKeys()
        .nonEmpty()
    )


def _salt_rows(rows: DataFrame, n_buckets: Column, salt_column: str) -> DataFrame:
    """Assign hot-key rows to salt buckets round-robin, wherever they occur in the input.

    Each task first sorts its hot-key rows by a content hash, so the assignment is deterministic
    even if a retry receives the rows in a different order.
    """
    row_hash = when(n_buckets > 1, xxhash64(struct("*").cast("string")))
    sorted_df = rows.withColumn(salt_column, row_hash).sortWithinPartitions(salt_column)
    return sorted_df.withColumn(
        salt_column, (monotonically_increasing_id() % n_buckets).cast("int")
    )


def _replicate_for_salts(
    rows: DataFrame, n_buckets: Column, salt_column: str
) -> DataFrame:
    return rows.withColumn(salt_column, explode(sequence(lit(0), n_buckets - 1)))


def _salt_bucket_count(keys: Sequence[str], hot_keys: Mapping[int, int]) -> Column:
    """Return the key's salt bucket count. Map lookups are slow, so check set membership first."""
    key_hash = xxhash64(*keys)
    bucket_counts = create_map(*map(lit, chain.from_iterable(hot_keys.items())))
    return when(key_hash.isin(*hot_keys), bucket_counts[key_hash]).otherwise(1)
