"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(column_name, lit(""))


def words(text: Column) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def match_count(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("bigint")


def document_key() -> Column:
    """Return a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it.

    Spark does not eliminate common subexpressions in lambdas, and would recompute it per element.
    """
    return transform(array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Expand a struct, evaluated once per row, into columns that replace any of the same name."""
    field_names = df.select(struct_column).schema[0].dataType.names
    return df.drop(*field_names).select("*", inline(array(struct_column)))
