"""Compute ranks, medians, lead values and top-N rows without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    lead,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from bestiary.operators.joins import salted_join, null_safe_join
from bestiary.sources.scratch import materialize

_RANGE_BUCKET_COLUMN = "_slice"


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit within each input partition before the shuffle, so a large group
    shuffles only its top rows from each partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = df.withColumn("place", row_number).filter(col("place") <= limit)
    return top_rows.withColumn("place", col("place").cast("bigint"))


def cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_column: str, copies: str | None = None
) -> DataFrame:
    """Compute a histogram of each group's non-null values, with running totals.

    For each distinct value, ``at`` counts the group's rows with that value, ``below`` those with
    a smaller value and ``total`` those with any non-null value. Rows are weighted by the
    ``copies`` column, if given.
    """
    grouped = df.filter(col(value_column).isNotNull()).groupBy(*keys, value_column)
    count = F.count("*") if copies is None else F.sum(copies)
    bucketed = _assign_range_buckets(
        grouped.agg(count.alias("at")), [*keys, value_column]
    )
    # These windows have one row per range bucket, so their size is bounded by the task count.
    bucket_totals = bucketed.groupBy(*keys, _RANGE_BUCKET_COLUMN).agg(
        F.sum("at").alias("at")
    )
    window = Window.partitionBy(*keys)
    offsets = bucket_totals.select(
        *keys,
        _RANGE_BUCKET_COLUMN,
        (F.sum("at").over(window.orderBy(_RANGE_BUCKET_COLUMN)) - col("at")).alias(
            "_in_earlier_slices"
        ),
        F.sum("at").over(window).alias("total"),
    )
    below_in_bucket = F.sum("at").over(
        Window.partitionBy(*keys, _RANGE_BUCKET_COLUMN).orderBy(value_column)
    ) - col("at")
    return null_safe_join(bucketed, offsets, [*keys, _RANGE_BUCKET_COLUMN]).select(
        *keys,
        value_column,
        "at",
        (col("_in_earlier_slices") + below_in_bucket).alias("below"),
        "total",
    )


def rank_descending(
    df: DataFrame, value_column: str, rank: str, share: str
) -> DataFrame:
    """Rank rows with a non-null value in descending order. Ties share a rank and leave a gap.

    ``share`` holds the fraction of those rows with an equal or smaller value, like ``cume_dist``.
    """
    at_or_below = col("below") + col("at")
    ranks = cumulative_counts(df, [], value_column).select(
        value_column,
        (col("total") - at_or_below + 1).alias(rank),
        (at_or_below / col("total")).alias(share),
    )
    return salted_join(df, materialize(ranks), on=value_column).select(
        *df.columns, rank, share
    )


def exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    name: str,
    copies: str | None = None,
) -> DataFrame:
    """Compute the exact median of each group that has a non-null value.

    For an even count, the median is the mean of the two middle values.
    """

    def value_at(index: Column) -> Column:
        contains_index = (col("below") <= index) & (index < col("below") + col("at"))
        return F.max(when(contains_index, col(value_column).cast("double")))

    lower_index = shiftright(col("total") - 1, 1)
    upper_index = shiftright("total", 1)
    median = (value_at(lower_index) + value_at(upper_index)) / 2
    return (
        cumulative_counts(df, keys, value_column, copies)
        .groupBy(*keys)
        .agg(median.alias(name))
    )


def with_next_value(
    df: DataFrame, keys: Sequence[str], order_by: str, name: str
) -> DataFrame:
    """Add the next greater value of ``order_by`` within each key, or null for the key's last row.

    ``order_by`` must be non-null and unique within a key. This is a skew-resistant ``lead``: the
    window runs within each range bucket, and a key that spans buckets continues from the first
    row of the next bucket.
    """
    bucketed = _assign_range_buckets(df, [*keys, order_by])
    first_rows = (
        bucketed.groupBy(_RANGE_BUCKET_COLUMN)
        .agg(F.min(struct(*keys, order_by)).alias("row"))
        .select("row.*")
    )
    # At most one value is collected per range bucket, so the size is bounded by the task count.
    bucket_starts = first_rows.groupBy(*keys).agg(
        collect_list(order_by).alias("_starts")
    )
    next_in_bucket = lead(order_by).over(
        Window.partitionBy(*keys, _RANGE_BUCKET_COLUMN).orderBy(order_by)
    )
    next_bucket_start = array_min(
        F.filter("_starts", lambda start: start > col(order_by))
    )
    joined = null_safe_join(
        bucketed.withColumn(name, next_in_bucket),
        broadcast(bucket_starts),
        keys,
        "left",
    )
    return joined.select(*df.columns, coalesce(name, next_bucket_start).alias(name))


def _assign_range_buckets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Assign rows to task-sized range buckets, materializing them to keep the boundaries stable."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _RANGE_BUCKET_COLUMN, spark_partition_id()
        )
    )
