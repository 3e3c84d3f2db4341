"""Find rows or values that violate a data quality rule. An empty result means the rule passes."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from bestiary.functions.casts import spelled_integer
from bestiary.functions.logic import any_of
from bestiary.operators.joins import salted_join, fits_broadcast, flag_unmatched


def find_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row once per null in ``columns``, naming the null column in ``column_name``."""
    null_columns = array_compact(array(*[when(isnull(name), name) for name in columns]))
    any_null = any_of(map(isnull, columns))
    # The filter is pushed down to the Parquet reader, which skips row groups without nulls.
    return df.filter(any_null).select(explode(null_columns).alias("column_name"), "*")


def find_duplicate_combinations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return duplicate combinations with their ``n_records`` count. Nulls compare as equal."""
    counts_df = df.groupBy(*columns).agg(count("*").alias("n_records"))
    return counts_df.filter(col("n_records") > 1)


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return duplicate non-null values with their ``n_records`` count."""
    return find_duplicate_combinations(df.filter(isnotnull(column)), [column])


def find_unaccepted_values(
    df: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Return non-null values not in ``accepted``, with their ``n_records`` count."""
    invalid_df = df.filter(is_unaccepted(col(column), accepted))
    return invalid_df.groupBy(column).agg(count("*").alias("n_records"))


def find_unmatched_rows(
    df: DataFrame, column: str, other_df: DataFrame, other_column: str
) -> DataFrame:
    """Return rows with no match in ``other_df``. Null keys never match and are included.

    If ``other_df`` is too large to broadcast, only distinct keys are compared, so that no task has
    to sort the many rows that do match.
    """
    keyed_df = df.withColumn(
        "_key", normalize_foreign_key(df, column, other_df, other_column)
    )
    other_keys_df = other_df.select(col(other_column).alias("_key"))
    if fits_broadcast(other_keys_df):
        return salted_join(keyed_df, other_keys_df, on="_key", how="left_anti").drop(
            "_key"
        )
    flagged_df = flag_unmatched(keyed_df, other_keys_df, "_key", "_is_missing")
    return flagged_df.filter(col("_is_missing") | isnull("_key")).drop(
        "_key", "_is_missing"
    )


def find_orphan_rows(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> DataFrame:
    """Return rows whose non-null foreign key has no parent. ``parent_df`` may be ``df`` itself."""
    return find_unmatched_rows(
        df.filter(isnotnull(column)), column, parent_df, parent_column
    )


def is_unaccepted(value: Column, accepted: Collection) -> Column:
    return value.isNotNull() & ~value.isin(list(accepted))


def is_out_of_range(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    below_min = lit(False) if min_value is None else value < min_value
    above_max = lit(False) if max_value is None else value > max_value
    return below_min | above_max


def normalize_foreign_key(
    df: DataFrame, column: str, parent_df: DataFrame, parent_column: str
) -> Column:
    """Convert a foreign key to a type comparable with its parent key.

    String keys with a numeric parent are parsed as integers. Malformed strings become null and
    count as orphans, whereas Spark's implicit cast would fail the job.
    """
    is_string = dict(df.dtypes)[column] == "string"
    if dict(parent_df.dtypes)[parent_column] == "string":
        return col(column).cast("string")
    return spelled_integer(col(column)) if is_string else col(column)
