"""Collect small lookup tables for inlining into a query plan, subject to a size limit."""

import json
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, from_json, lit

from bestiary.functions.names import slug_to_column_name

_PIVOT_MAX_VALUES_KEY = "spark.sql.pivotMaxValues"


def collect_if_small(lookup: DataFrame) -> list[Row] | None:
    """The distinct rows of a lookup, or None if they exceed ``spark.sql.pivotMaxValues``."""
    limit = _get_pivot_max_values(lookup)
    rows = lookup.take(limit + 1)
    if len(rows) > limit:
        rows = lookup.distinct().take(limit + 1)
    return list(dict.fromkeys(rows)) if len(rows) <= limit else None


def collect_lookup(lookup: DataFrame) -> list[Row]:
    """Collect a lookup's distinct rows, raising if there are too many to pivot into columns."""
    rows = collect_if_small(lookup)
    if rows is None:
        limit = _get_pivot_max_values(lookup)
        raise ValueError(
            f"The lookup has over {limit} distinct rows ({_PIVOT_MAX_VALUES_KEY})"
        )
    return rows


def get_pivot_columns(
    lookup: DataFrame, id_column: str, name_column: str, prefix: str = ""
) -> dict[str, object]:
    """Map each pivot column name to its id in ``lookup``, in ascending order of id.

    Lookup rows are deduplicated. A null id or name, or a case-insensitive name collision, raises
    ``ValueError`` because the pivoted table would otherwise silently lose a column.
    """
    id_names = lookup.select(id_column, slug_to_column_name(col(name_column), prefix))
    pairs = [tuple(row) for row in collect_lookup(id_names)]
    incomplete = [pair for pair in pairs if None in pair]
    if incomplete:
        raise ValueError(f"Lookup rows without an id or a name: {incomplete}")
    duplicates = [
        name for name, n in Counter(name.lower() for _, name in pairs).items() if n > 1
    ]
    if duplicates:
        raise ValueError(f"Several lookup rows give the column names {duplicates}")
    return {name: identifier for identifier, name in sorted(pairs)}


def literal_string_array(values: Sequence[str]) -> Column:
    """Build a constant array from one JSON literal; ``lit`` would send each element separately."""
    return from_json(lit(json.dumps(values)), "array<string>")


def _get_pivot_max_values(lookup: DataFrame) -> int:
    return int(lookup.sparkSession.conf.get(_PIVOT_MAX_VALUES_KEY))
