"""Helpers for creating, combining and counting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, least, lit, sequence
from pyspark.sql.types import StructType

from bestiary.functions.draws import is_sampled

COPIES_PER_TASK = 100_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as declarations or statuses.

    Passing the rows as Arrow embeds them in the query plan, so Spark knows their size and does
    not need to start a Python worker to produce them.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(values), struct_type)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def row_counts(tables: Mapping[str, DataFrame], name: str = "table_name") -> DataFrame:
    """Return one row per table with its ``row_count``, including empty tables."""
    return union_all(
        df.agg(lit(table_name).alias(name), count("*").alias("row_count"))
        for table_name, df in tables.items()
    )


def repeat_rows(rows: DataFrame, copies: str) -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, then drop that column.

    Large counts are first split into chunks and repartitioned, so a row with a billion copies is
    not exploded in a single task.
    """
    n_copies = col(copies)
    unchunked = rows.filter(n_copies.between(1, COPIES_PER_TASK))
    chunk_offsets = explode(sequence(lit(0), n_copies - 1, lit(COPIES_PER_TASK)))
    chunks = (
        rows.filter(n_copies > COPIES_PER_TASK)
        .withColumn("_start", chunk_offsets)
        .repartition(shuffle_partitions(rows.sparkSession), *rows.columns, "_start")
        .withColumn(copies, least(n_copies - col("_start"), lit(COPIES_PER_TASK)))
        .drop("_start")
    )
    copy_index = explode(sequence(lit(1), n_copies))
    return (
        unchunked.unionByName(chunks)
        .withColumn("_copy", copy_index)
        .drop(copies, "_copy")
    )


def deterministic_sample(
    rows: DataFrame, key: str, size: int, sample_size: int
) -> DataFrame:
    """Sample about ``sample_size`` of ``size`` rows by unique ``key``, regardless of row order."""
    return rows.filter(is_sampled(col(key), sample_size / max(size, 1)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def as_list(columns: str | Sequence[str]) -> list[str]:
    """Normalize one or more column names to a list."""
    return [columns] if isinstance(columns, str) else list(columns)
