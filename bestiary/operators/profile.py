"""Exact column statistics across multiple tables. Columns must be bigint or string."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
)

from bestiary.functions.names import quoted
from bestiary.operators.frames import create_literal_df, union_all


def aggregate_per_column(
    table: str,
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute named aggregates for ``columns`` in a single scan, returning one row per column."""
    metrics = {column: build_metrics(column) for column in columns}
    structs = [
        struct(lit(table), lit(name), *aggs.values()) for name, aggs in metrics.items()
    ]
    metric_names = metrics[columns[0]]
    return df.agg(inline(array(*structs))).toDF(
        "table_name", "column_name", *metric_names
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row count, null count and exact sum for source reconciliation.

    Strings are summed by length in code points. Fractional types have no exact sum and return null.
    """

    def compute_table_totals(table: str, df: DataFrame) -> DataFrame:
        def build_metrics(column: str) -> dict[str, Column]:
            value = col(quoted(column))
            data_type = dict(df.dtypes)[column]
            amount = {"string": length(value), "bigint": value}.get(
                data_type, lit(None)
            )
            return {
                "ordinal": lit(df.columns.index(column) + 1).cast("bigint"),
                "data_type": lit(data_type),
                "row_count": count("*"),
                "null_count": count("*") - count(value),
                "control_total": F.sum(amount.cast("decimal(38,0)")),
            }

        return aggregate_per_column(table, df, df.columns, build_metrics)

    return union_all(compute_table_totals(table, df) for table, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's row, null and distinct counts, plus its range or maximum length.

    The tables are unpivoted into narrow (column, value) rows and counted in one aggregation, from
    which all statistics are derived. A separate distinct count per column would instead replicate
    each full-width row once per column.
    """
    columns = [(table, column) for table, df in tables.items() for column in df.columns]

    def build_cell_struct(table: str, column: str) -> Column:
        name = quoted(column)
        position = columns.index((table, column))
        number, text = (
            ("NULL", name)
            if _is_string_column(tables[table], column)
            else (name, "NULL")
        )
        return expr(f"struct({position}, bigint({number}), string({text}))")

    unpivoted_df = union_all(
        df.select(
            inline(array(*[build_cell_struct(table, column) for column in df.columns]))
        )
        for table, df in tables.items()
    ).toDF("position", "number", "text")
    is_null = isnull("number") & isnull("text")
    value_counts_df = unpivoted_df.groupBy("position", "number", "text").count()
    stats_df = value_counts_df.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(is_null, col("count"))).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
        F.max(length("text")).cast("bigint").alias("max_length"),
    )
    names_df = create_literal_df(
        unpivoted_df.sparkSession,
        [(position, *column) for position, column in enumerate(columns)],
        "position int, table_name string, column_name string",
    )
    # Both sides have at most one row per column. Columns of an empty table have no statistics.
    profile_df = names_df.join(broadcast(stats_df), "position", "left").drop("position")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def _is_string_column(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "string"
