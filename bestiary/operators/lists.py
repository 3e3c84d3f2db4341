"""Aggregate ordered values into delimited strings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    shiftright,
    sort_array,
    struct,
    when,
)

from bestiary.operators.frames import as_list

POSITION_BITS_PER_CHUNK = 14


def concat_ordered_values(
    df: DataFrame,
    keys: str | Sequence[str],
    value_column: str,
    position_column: str,
    name: str,
    separator: str = ", ",
) -> DataFrame:
    """Concatenate each key's non-null values into one string, keeping duplicates.

    Values are sorted by the integer ``position_column``, nulls last, and then by value. Keys with
    no non-null values are omitted.

    To avoid sorting a long list in one task, chunks of adjacent positions are concatenated in
    parallel, and the final aggregation for each key only concatenates those chunks.
    """
    keys = as_list(keys)
    value = col(value_column)
    position = col(position_column)
    chunk_keys = {
        "_unplaced": position.isNull(),
        "_run": shiftright(position, POSITION_BITS_PER_CHUNK),
        "_unplaced_text": when(position.isNull(), value),
    }

    def concat_sorted(*order_by: str) -> Column:
        entries = sort_array(collect_list(struct(*order_by, value_column)))
        return array_join(entries[value_column], separator)

    chunks = (
        df.filter(value.isNotNull())
        .withColumns(chunk_keys)
        .groupBy(*keys, *chunk_keys)
        .agg(concat_sorted(position_column).alias(value_column))
    )
    return chunks.groupBy(keys).agg(concat_sorted(*chunk_keys).alias(name))
