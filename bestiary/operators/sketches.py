"""Single-scan estimates using a fixed-size sketch per column. Raw values are never shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
)

from bestiary.operators.profile import aggregate_per_column

# 2^15 registers give a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15


def estimate_distinct_counts(
    table: str, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's exact ``non_null_rows`` and HyperLogLog ``distinct_estimate``."""

    def build_metrics(column: str) -> dict[str, Column]:
        estimate = hll_sketch_estimate(hll_sketch_agg(column, DISTINCT_SKETCH_BITS))
        return {"non_null_rows": count(column), "distinct_estimate": estimate}

    return aggregate_per_column(table, df, columns, build_metrics)


def find_heavy_hitters(
    table: str, df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Return values that account for roughly ``share`` or more of a column's non-null rows.

    Every value with a frequency of at least ``share`` is reported, and none below ``share / 2``.
    Counts come from a Misra-Gries sketch, whose error is guaranteed to be under ``share / 8``.
    """
    k = int(2 / share) + 1
    max_items_tracked = int(32 / share)

    def build_metrics(column: str) -> dict[str, Column]:
        top_k = call_function(
            "approx_top_k", col(column), lit(k), lit(max_items_tracked)
        )
        return {"non_null_rows": count(column), "top": top_k}

    candidates_df = aggregate_per_column(table, df, columns, build_metrics).select(
        "*", inline("top")
    )
    is_frequent = isnotnull("item") & (
        col("count") >= col("non_null_rows") * (share * 3 / 4)
    )
    return candidates_df.filter(is_frequent).select(
        "table_name",
        "column_name",
        col("item").alias("key_value"),
        "non_null_rows",
        col("count").alias("estimated_rows"),
    )
