"""Long-to-wide pivots, with output columns defined by a lookup table or a fixed mapping."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    expr,
    get,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import StructType

from bestiary.functions.names import quoted
from bestiary.operators.frames import as_list, create_literal_df
from bestiary.operators.joins import salted_join
from bestiary.operators.lookups import (
    collect_if_small,
    get_pivot_columns,
    literal_string_array,
)

# The name of a one-argument SQL aggregate, or a function that aggregates a column.
Aggregate = str | Callable[[Column], Column]


def pivot_cells(
    on: str,
    value: str | Column,
    columns: Mapping[str, object],
    aggregate: Aggregate = "max",
) -> list[Column]:
    """Build a conditional aggregate per entry in ``columns`` (output name to value of ``on``).

    Unlike ``GroupedData.pivot``, these need one shuffle rather than two, can be combined with other
    aggregates, support streaming, and return a count of 0 for empty cells.
    """
    pivot_col, value = col(on), col(value) if isinstance(value, str) else value

    def apply_aggregate(cell: Column) -> Column:
        return (
            call_function(aggregate, cell)
            if isinstance(aggregate, str)
            else aggregate(cell)
        )

    return [
        apply_aggregate(when(pivot_col == pivot_value, value)).alias(name)
        for name, pivot_value in columns.items()
    ]


def pivot(
    rows: DataFrame,
    keys: str | Sequence[str],
    on: str,
    value: str | Column,
    columns: Mapping[str, object],
    aggregate: Aggregate = "max",
) -> DataFrame:
    """Pivot to one row per key, including keys with no rows matching any of ``columns``."""
    keys = as_list(keys)
    collisions = {key.lower() for key in keys} & {name.lower() for name in columns}
    if collisions:
        raise ValueError(
            f"The pivot columns {sorted(collisions)} have the names of its keys"
        )
    if not columns:
        return rows.select(keys).distinct()
    return rows.groupBy(keys).agg(*pivot_cells(on, value, columns, aggregate))


def pivot_by_lookup(
    rows: DataFrame,
    keys: str | Sequence[str],
    on: str,
    value: str | Column,
    lookup_df: DataFrame,
    id_column: str,
    name_column: str,
    aggregate: Aggregate = "max",
    prefix: str = "",
) -> DataFrame:
    """Pivot to one column per lookup row, whether or not ``rows`` references it."""
    columns = get_pivot_columns(lookup_df, id_column, name_column, prefix)
    return pivot(rows, keys, on, value, columns, aggregate)


def pivot_names(
    rows: DataFrame,
    keys: str | Sequence[str],
    on: str,
    lookup_df: DataFrame,
    id_column: str,
    name_column: str,
    columns: Mapping[str, object],
) -> DataFrame:
    """Resolve the ids in ``rows`` to names and pivot them, taking the maximum name per cell.

    Both tables must contain ``id_column``. Rows with no match in the lookup are dropped.

    To aggregate strings, Spark sorts all rows before and after the shuffle. For a small lookup, the
    names are therefore encoded as their sorted indexes, which allows hash aggregation, and are
    decoded after the pivot.
    """
    names_df = lookup_df.select(id_column, name_column)
    entries = collect_if_small(names_df)
    if entries is None:
        max_names_df = names_df.groupBy(id_column).agg(
            F.max(name_column).alias("_name")
        )
        return pivot(
            salted_join(rows, max_names_df, on=id_column), keys, on, "_name", columns
        )

    names = sorted({name for _, name in entries if name is not None})
    index_by_name = {name: index for index, name in enumerate(names)}
    index_df = create_literal_df(
        rows.sparkSession,
        [(identifier, index_by_name.get(name)) for identifier, name in entries],
        StructType([names_df.schema[id_column]]).add("_place", "integer"),
    )
    wide_df = pivot(
        rows.join(broadcast(index_df), id_column), keys, on, "_place", columns
    )
    name_array = literal_string_array(names)
    return wide_df.withColumns(
        {name: get(name_array, col(quoted(name))) for name in columns}
    )


def build_pivot_sql(
    table: str, key: str, on: str, value: str, columns: Mapping[str, int]
) -> str:
    """Build a ``max`` pivot as SQL text, which is required to define a persistent view."""
    agg_exprs = [
        f"max({quoted(value)}) FILTER (WHERE {quoted(on)} = {int(pivot_value)}) AS {quoted(name)}"
        for name, pivot_value in columns.items()
    ]
    return f"SELECT {', '.join([quoted(key), *agg_exprs])} FROM {table} GROUP BY {quoted(key)}"


def sparse_pivot(
    rows: DataFrame,
    keys: str | Sequence[str],
    on: str,
    value: str,
    columns: Mapping[str, int],
    aggregate: str = "max",
) -> DataFrame:
    """Pivot over hundreds of integer ids when each key uses only a few. Empty cells are null.

    Only populated cells are shuffled, as one small map per key that is then expanded into a wide
    row. The map size is bounded by the number of ``columns``. A bitmask of its ids avoids the map
    lookup for nearly all empty cells.
    """
    keys = as_list(keys)
    id_literals = [str(int(pivot_value)) for pivot_value in columns.values()]
    ids_sql = ", ".join(id_literals) or "NULL"
    pivot_id = expr(f"if({quoted(on)} IN ({ids_sql}), {quoted(on)}, NULL)").alias("_id")
    cells_df = rows.groupBy(*keys, pivot_id).agg(
        call_function(aggregate, col(value)).alias("_cell")
    )
    entries = collect_list(when(col("_id").isNotNull(), struct("_id", "_cell")))
    sparse_df = cells_df.groupBy(keys).agg(
        map_from_entries(entries).alias("_cells"),
        expr(f"bit_or({_bitmask_sql('_id')}) AS _mask"),
    )
    pivot_exprs = [
        f"if(_mask & {_bitmask_sql(id_literal)} = 0, NULL, _cells[{id_literal}]) AS {quoted(name)}"
        for name, id_literal in zip(columns, id_literals)
    ]
    return sparse_df.selectExpr(*map(quoted, keys), *pivot_exprs)


def _bitmask_sql(id_expr: str) -> str:
    return f"shiftleft(1L, int(pmod({id_expr}, 64)))"
