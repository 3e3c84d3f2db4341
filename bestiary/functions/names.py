"""Helpers for column names derived from data values."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, translate


def slug_to_column_name(slug: Column, prefix: str = "") -> Column:
    """Replace the slug's hyphens with underscores and prepend ``prefix``, with no other changes."""
    return concat(lit(prefix), translate(slug, "-", "_"))


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
