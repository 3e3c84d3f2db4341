"""Compare two versions of a table by row-level diff and by column distribution drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    try_divide,
    when,
)

from bestiary.functions.aggregates import weighted_count
from bestiary.operators.ordering import cumulative_counts
from bestiary.sources.scratch import materialize


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the tables. Nulls compare as equal.

    ``row_change`` is the row's count in ``after`` minus its count in ``before``. No key is
    required, and a single aggregation replaces an ``exceptAll`` in each direction.
    """
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    changes = signed.groupBy(before.columns).agg(F.sum("_sign").alias("row_change"))
    return changes.filter(col("row_change") != 0)


def compute_column_drift(
    before: DataFrame,
    after: DataFrame,
    columns: Sequence[str],
    categorical: Sequence[str] = (),
) -> DataFrame:
    """Compute the distribution drift of each integer column, from 0 to 1, using exact value counts.

    For numeric columns, ``drift`` is the Kolmogorov-Smirnov statistic: the largest difference
    between the cumulative distributions. For ``categorical`` columns, it is the total variation
    distance. In both cases, null is treated as a value that sorts last. ``drift`` is null if one
    table is empty; two empty tables produce no rows.
    """
    combined = before.select(*columns, lit(False).alias("is_after")).unionByName(
        after.select(*columns, lit(True).alias("is_after"))
    )
    counts = materialize(
        combined.unpivot("is_after", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("is_after")).alias("before"),
            count_if("is_after").alias("after"),
        )
    )

    def null_fraction(side: str) -> Column:
        return try_divide(weighted_count(isnull("value"), col(side)), F.sum(side))

    sides = "before", "after"
    totals = counts.groupBy("column_name").agg(
        *(F.sum(side).alias(f"rows_{side}") for side in sides),
        *(null_fraction(side).alias(f"null_share_{side}") for side in sides),
    )
    frequency_diff = try_divide("after", "rows_after") - try_divide(
        "before", "rows_before"
    )
    # The totals have one row per column, so they are safe to broadcast.
    diffs = counts.join(broadcast(totals), "column_name").withColumn(
        "gap", frequency_diff
    )
    tv_distances = diffs.groupBy("column_name").agg(
        (F.sum(F.abs("gap")) / 2).alias("moved")
    )
    cumulative = cumulative_counts(diffs, ["column_name"], "value", copies="gap")
    ks_stats = cumulative.groupBy("column_name").agg(
        expr("max(abs(below + `at`)) AS widest")
    )
    is_numeric = ~col("column_name").isin(*categorical)
    drift = coalesce(when(is_numeric, col("widest")), "moved").alias("drift")
    metrics = totals.join(tv_distances, "column_name").join(
        ks_stats, "column_name", "left"
    )
    return metrics.select(*totals.columns, drift)
