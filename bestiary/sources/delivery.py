"""Parse a CSV delivery from a DataFrame of lines: ``line_id``, ``file_name`` and ``line_text``.

Lines are validated independently, so any partitioning works and raw lines are never shuffled.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    isnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StructType

from bestiary.functions import csv_text
from bestiary.functions.aggregates import weighted_count
from bestiary.operators.frames import create_literal_df
from bestiary.sources.csv_files import with_overrides
from bestiary.sources.schemas import DECLARED_FILES, RawTable

LOADED = "loaded"
SKIPPED = "skipped"


def list_delivered_files(lines: DataFrame) -> list[str]:
    """Return the declared files that have at least one line, in load order."""
    declared_df = lines.select("file_name").filter(
        col("file_name").isin(*DECLARED_FILES)
    )
    delivered_files = {row.file_name for row in declared_df.distinct().collect()}
    return [name for name in DECLARED_FILES if name in delivered_files]


def classify_line() -> Column:
    """Return each line's status: ``loaded``, ``skipped`` or a rejection reason."""
    line = col("line_text")

    def classify_for_table(table: RawTable) -> Column:
        return (
            when(~csv_text.is_record(line, table.schema), SKIPPED)
            .when(csv_text.is_well_formed(line, table.schema), LOADED)
            .when(csv_text.has_shape(line, table.schema), "bad_integer")
            .otherwise("broken")
        )

    return coalesce(
        _lookup_by_file(DECLARED_FILES.values(), classify_for_table),
        lit("unknown_file"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with an added ``reason`` column."""
    classified_df = lines.withColumn("reason", _evaluate_once(classify_line()))
    return classified_df.filter(~col("reason").isin(LOADED, SKIPPED))


def get_typed_records(
    lines: DataFrame,
    table: RawTable,
    type_overrides: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse the well-formed records of one table's file into typed rows, preserving duplicates.

    ``type_overrides`` replaces declared types by column name. ``keep`` lists columns of ``lines``
    to pass through.
    """
    schema = with_overrides(table.schema, type_overrides or {})
    line = col("line_text")
    records = lines.filter(
        (col("file_name") == table.file_name)
        & csv_text.is_record(line, schema)
        & csv_text.is_well_formed(line, schema)
    )
    return parse_records(records, schema, keep)


def parse_records(
    records: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse lines that have already been validated against ``schema`` into typed rows."""
    typed_cols = [
        csv_text.field_value(get("_fields", index), column.dataType).alias(column.name)
        for index, column in enumerate(schema)
    ]
    fields = _evaluate_once(csv_text.split_fields(col("line_text")))
    return records.withColumn("_fields", fields).select(*typed_cols, *keep)


def inspect_columns(lines: DataFrame, tables: Sequence[RawTable]) -> DataFrame:
    """Profile the non-empty files of ``tables`` in a single pass, returning one row per column.

    ``data_type`` is inferred from every value rather than from a sample, unless the table
    overrides it. ``null_count`` counts empty fields. Both exclude structurally malformed records,
    which are counted per file in ``broken_records``.
    """
    is_valid = col("is_record") & col("has_shape")
    weight = col("count")
    # Use empty placeholders for other lines, so a file with no valid records still has columns.
    empty_fields = _lookup_by_file(
        tables, lambda t: array_repeat(lit(""), len(t.schema))
    )
    fields = when(is_valid, csv_text.split_fields(col("outline"))).otherwise(
        empty_fields
    )
    exploded_df = (
        _count_line_patterns(lines, tables)
        .select("*", posexplode(fields).alias("index", "field"))
        .withColumn("value", csv_text.field_text(col("field")))
    )
    column_stats = exploded_df.groupBy("file_name", "index").agg(
        F.max(csv_text.narrowest_type(col("value"))).alias("widest"),
        weighted_count(is_valid & isnull("value"), weight).alias("null_count"),
        weighted_count(col("is_record") & ~col("has_shape"), weight).alias(
            "broken_records"
        ),
    )
    declared_df = create_literal_df(
        lines.sparkSession,
        [
            (table.file_name, index, name, table.type_overrides.get(name))
            for table in tables
            for index, name in enumerate(table.schema.names)
        ],
        "file_name string, index int, column_name string, override string",
    )
    inferred_type = get(lit(list(csv_text.INFERRED_TYPES)), "widest")
    return column_stats.join(broadcast(declared_df), ["file_name", "index"]).select(
        "file_name",
        "column_name",
        (col("index") + 1).cast("bigint").alias("ordinal"),
        coalesce("override", inferred_type, lit("string")).alias("data_type"),
        "null_count",
        "broken_records",
    )


def get_inferred_records(lines: DataFrame, table: RawTable) -> DataFrame:
    """Parse the structurally valid records of one table's file using inferred column types."""
    column_stats = inspect_columns(lines, [table]).collect()
    return get_typed_records(
        lines, table, {c.column_name: c.data_type for c in column_stats}
    )


def _count_line_patterns(lines: DataFrame, tables: Sequence[RawTable]) -> DataFrame:
    """Count the lines per distinct pattern (``outline``) in the files of ``tables``."""
    line = col("line_text")
    pattern = col("outline")
    grouped = lines.filter(
        col("file_name").isin([table.file_name for table in tables])
    ).groupBy(
        "file_name",
        csv_text.outline(line).alias("outline"),
        _lookup_by_file(
            tables, lambda table: csv_text.is_record(line, table.schema)
        ).alias("is_record"),
    )
    has_shape = _lookup_by_file(
        tables, lambda table: csv_text.has_shape(pattern, table.schema)
    )
    return grouped.count().withColumn("has_shape", has_shape)


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that Spark does not inline it into downstream filters."""
    return explode(array(expr))


def _lookup_by_file(
    tables: Iterable[RawTable], expr_fn: Callable[[RawTable], Column]
) -> Column:
    """Return ``expr_fn(table)`` for the table matching each line's file, or null if none does."""
    return coalesce(
        *[when(col("file_name") == t.file_name, expr_fn(t)) for t in tables]
    )
