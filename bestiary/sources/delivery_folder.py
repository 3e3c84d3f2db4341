"""Read a delivery directory into a DataFrame of lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, monotonically_increasing_id, replace

from bestiary.operators.frames import create_literal_df, union_all
from bestiary.sources.folders import path_exists
from bestiary.sources.inputs import read_input
from bestiary.sources.schemas import RawTable, InvalidInputError, get_tables_for_files
from bestiary.sources.scratch import materialize


def read_delivery(
    spark: SparkSession,
    data_dir: str,
    file_names: Sequence[str] | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the ``export_lines`` table if present, otherwise whichever named CSV files exist.

    ``renames`` maps substrings of the declared file and column names to the source's naming, such
    as ``{"creature": "monster", "sort_order": "order"}``. Lines from CSV files have no ``line_id``.

    Fields are read by position, so a file or part file with an unexpected header is rejected.
    Loading it would put values into the wrong columns and treat the header as a record.
    """
    if has_lines_table(spark, data_dir):
        return read_input(spark, data_dir, "export_lines")
    paths = find_delivered_paths(
        spark, data_dir, get_tables_for_files(file_names), renames
    )
    return union_all(
        _read_file(spark, path, table, to_source_names(table.header, renames))
        for table, path in paths.items()
    )


def has_lines_table(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the delivery is an ``export_lines`` table rather than CSV files."""
    return path_exists(spark, f"{data_dir}/export_lines.parquet")


def find_delivered_paths(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[RawTable],
    renames: Mapping[str, str] | None,
) -> dict[RawTable, str]:
    """Return the existing file paths by table. Raise ``InvalidInputError`` if there are none."""
    paths = {
        table: f"{data_dir}/{to_source_names(table.file_name, renames)}"
        for table in tables
    }
    existing_paths = {
        table: path for table, path in paths.items() if path_exists(spark, path)
    }
    if not existing_paths:
        raise InvalidInputError(f"There is no delivery in {data_dir}")
    return existing_paths


def to_source_names(names: str, renames: Mapping[str, str] | None) -> str:
    """Convert declared names to the source's naming by substring replacement."""
    for declared_name, source_name in (renames or {}).items():
        names = names.replace(declared_name, source_name)
    return names


def read_lines(
    spark: SparkSession, paths: Mapping[str, str], line_sep: str | None = None
) -> DataFrame:
    """Read text files as delivery lines. ``paths`` maps each file name to a file or directory."""
    dfs = [
        spark.read.text(path, lineSep=line_sep).select(
            lit(name).alias("file_name"), col("value").alias("line_text")
        )
        for name, path in paths.items()
    ]
    return union_all(
        dfs or [create_literal_df(spark, [], "file_name string, line_text string")]
    )


def _read_file(
    spark: SparkSession, path: str, table: RawTable, header: str
) -> DataFrame:
    first_splits = spark.read.text(path).filter("_metadata.file_block_start = 0")
    numbered = first_splits.select(
        "value", "_metadata.file_path", monotonically_increasing_id()
    )
    by_part = numbered.toDF("line", "part", "number").groupBy("part")
    first_lines = materialize(by_part.agg(min_by("line", "number").alias("line")))
    mismatch = first_lines.filter(replace("line", lit('"')) != header).first()
    if mismatch:
        raise InvalidInputError(
            f"{mismatch.part} starts with {mismatch.line!r} instead of {header!r}"
        )
    # These headers differ only in which column names are quoted.
    header_variants = [
        row.line for row in first_lines.select("line").distinct().collect()
    ]
    lines = read_lines(spark, {table.file_name: path})
    return lines.replace(header_variants or [header], table.header, "line_text")
