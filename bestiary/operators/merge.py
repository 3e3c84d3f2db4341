"""Deduplicate, upsert and merge rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    getbit,
    lit,
    shiftright,
    struct,
)

from bestiary.operators.frames import union_all
from bestiary.operators.joins import salted_join, fits_broadcast
from bestiary.sources.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key. Supports streaming.

    Uses an aggregation instead of a window, so each task shuffles only one row per key regardless
    of how many versions exist.
    """
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)


def semi_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is in ``keys_df``. Keys containing a null never match."""
    return salted_join(df, keys_df.select(*keys), on=keys, how="left_semi").select(
        df.columns
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose key is not in ``keys_df``. Rows with a null in the key are always kept."""
    return salted_join(df, keys_df.select(*keys), on=keys, how="left_anti").select(
        df.columns
    )


def upsert_rows(
    target: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``target`` with ``updates`` upserted, replacing all rows that have a matching key."""
    last_key_is_bigint = {
        dict(df.dtypes).get(keys[-1]) for df in (target, updates)
    } == {"bigint"}
    if (
        len(keys) > 1
        and last_key_is_bigint
        and not fits_broadcast(updates.select(*keys))
    ):
        unchanged = _anti_join_with_bitmask(target, updates, keys)
    else:
        unchanged = anti_join_keys(target, updates, keys)
    return unchanged.unionByName(updates.select(target.columns))


def merge_layers(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return each key's rows from the last layer that contains it. Key matching is null-safe."""
    if len(layers) == 1:
        return layers[0]
    key = struct(*keys).alias("_key")
    indexed_layers = [
        layer.select("*", key, lit(index).alias("_layer"))
        for index, layer in enumerate(layers)
    ]
    # Exclude the first layer from the aggregation, as it is usually by far the largest.
    last_layer = (
        union_all(indexed_layers[1:])
        .groupBy("_key")
        .agg(F.max("_layer").alias("_last"))
    )
    joined = salted_join(union_all(indexed_layers), last_layer, on="_key", how="left")
    return joined.filter(col("_layer") == coalesce("_last", lit(0))).select(
        layers[0].columns
    )


def _anti_join_with_bitmask(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join on a composite key that ends in an integer, such as a parent id and a slot.

    Equivalent to ``anti_join_keys``, but packs up to 64 consecutive values per parent into one
    bitmask. The masks can often be broadcast when the keys cannot, and shuffling by mask block
    keeps a parent's rows together.
    """
    *parent_keys, last_key = keys
    join_keys = [*parent_keys, "_block"]
    block = shiftright(last_key, 6).alias("_block")
    bit_index = col(last_key).bitwiseAND(63).cast("int")
    bit = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    masks = materialize(
        keys_df.groupBy(*parent_keys, block).agg(bit_or(bit).alias("_mask"))
    )
    joined = salted_join(df.select("*", block), masks, on=join_keys, how="left")
    return joined.filter(~getbit("_mask", bit_index).eqNullSafe(1)).select(df.columns)
