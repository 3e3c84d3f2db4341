"""Read and write whole CSV files with headers using Spark's built-in CSV data source."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StructField, StructType

from bestiary.functions.csv_text import INFERRED_TYPES, narrowest_type
from bestiary.functions.names import quoted
from bestiary.sources.schemas import InvalidInputError

# RFC 4180. Spark's defaults would treat backslashes and NULs as escapes, and trim values on write.
_DIALECT_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "enforceSchema": False,
    "unescapedQuoteHandling": "RAISE_ERROR",
}

# Multiline CSV files are not splittable, so each must be small enough for a single task.
RECORDS_PER_FILE = 2_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    overrides: Mapping[str, str] | None = None,
    **options,
) -> DataFrame:
    """Read a CSV file, directory or glob. A mismatched header or malformed record fails the job.

    Without a ``schema``, an extra pass infers one, with bigint for all integers. ``overrides``
    sets types by column name before parsing, so strings such as ``007`` are preserved.
    Empty fields are null. ``options`` are passed to Spark's reader to support other dialects; use
    ``multiLine=True`` if fields may contain line breaks.
    """
    csv_opts = {**_DIALECT_OPTIONS, **_STRICT_OPTIONS, **options}
    if schema is None:
        inferred_schema = (
            spark.read.options(**csv_opts, inferSchema=True).csv(path).schema
        )
        int_cols = [
            field.name for field in inferred_schema if field.dataType == IntegerType()
        ]
        schema = with_overrides(inferred_schema, dict.fromkeys(int_cols, "bigint"))
    return (
        spark.read.options(**csv_opts)
        .schema(with_overrides(schema, overrides or {}))
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory as unmodified strings, with column names from the header.

    Fields may contain line breaks, so each part file is read by one task. A malformed record or a
    part file with a different header fails any job that reads all columns.
    """
    header = spark.read.text(path, lineSep="\n").first()
    if header is None:
        raise InvalidInputError(f"{path} has no header")
    # With an auto-detected line separator, Spark would also normalize line endings inside fields.
    line_sep = "\r\n" if header.value.endswith("\r") else "\n"
    return spark.read.options(
        **_DIALECT_OPTIONS, **_STRICT_OPTIONS, multiLine=True, lineSep=line_sep
    ).csv(path)


def with_inferred_types(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Cast each column to the narrowest type that fits all its values, inferred in one pass.

    All-null columns remain strings. ``overrides`` replaces inferred types by column name.
    """
    columns = {name: F.col(quoted(name)) for name in df.columns}
    type_indices = df.agg(
        *(F.max(narrowest_type(col)) for col in columns.values())
    ).first()
    types = [
        "string" if index is None else INFERRED_TYPES[index] for index in type_indices
    ]
    types = dict(zip(columns, types)) | overrides
    return df.select(
        *(col.cast(types[name]).alias(name) for name, col in columns.items())
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV that round-trips through ``read_exported_csv``.

    The only exception is the empty string, which CSV cannot distinguish from null.
    """
    writer = df.write.options(
        **_DIALECT_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(path, lineSep="\n")


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output. The explicit ``lineSep`` preserves carriage returns in fields."""
    return read_csv(spark, path, schema, multiLine=True, lineSep="\n")


def with_overrides(schema: StructType, overrides: Mapping[str, str]) -> StructType:
    """Return ``schema`` with type overrides applied. Raise ``ValueError`` for unknown columns."""
    unknown = [name for name in overrides if name not in schema.names]
    if unknown:
        raise ValueError(
            f"Cannot override the types of {unknown}; the columns are {schema.names}"
        )
    return StructType(
        [
            (
                StructField(f.name, DataType.fromDDL(overrides[f.name]))
                if f.name in overrides
                else f
            )
            for f in schema
        ]
    )
