"""Lookup-driven pivot tables. Adding a stat or ability requires no code change."""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    row_number,
)

from bestiary.functions.aggregates import weighted_mean
from bestiary.functions.names import slug_to_column_name
from bestiary.operators.frames import union_all
from bestiary.operators.joins import salted_join
from bestiary.operators.lookups import collect_lookup
from bestiary.operators.pivot import (
    Aggregate,
    pivot_by_lookup,
    build_pivot_sql,
    sparse_pivot,
)
from bestiary.plans.models.rollups import get_stat_ids
from bestiary.sources.inputs import Tables
from bestiary.sources.warehouse import STAGING, Warehouse

COLUMN_PREFIXES = {"raw_stats": "", "raw_types": "type_", "raw_abilities": "ability_"}


def stats_pivoted(staging: Tables) -> DataFrame:
    """Pivot the stat table to the maximum of each stat per creature id, including the null id."""
    return _pivot_by_creature(staging, "base_stat", "max")


def stats_pivoted_view(warehouse: Warehouse, staging: Tables) -> str:
    """Return the SQL equivalent of ``stats_pivoted`` over the stored staging table."""
    columns = get_stat_ids(staging["stg_stats"])
    table = warehouse.sql_name(STAGING, "stg_creature_stats")
    return build_pivot_sql(table, "creature_id", "stat_id", "base_stat", columns)


def sum_effort_yields(staging: Tables) -> DataFrame:
    """Sum effort values per creature and stat. Stats with no values are null."""
    return _pivot_by_creature(staging, "effort_value", "sum", prefix="ev_")


def count_stat_values(staging: Tables) -> DataFrame:
    """Count values per creature and stat, exposing gaps and duplicates that a max pivot hides."""
    return _pivot_by_creature(staging, "base_stat", "count", prefix="n_")


def compute_stat_means(staging: Tables) -> DataFrame:
    """Compute the mean of each stat by generation and legendary status.

    Each value is weighted by its number of matching (creature row, species row) pairs. Duplicate
    parent rows are pre-aggregated into that weight to avoid fanning out the stat rows.
    """
    group_keys = ["generation_id", "is_legendary"]
    creatures = staging["stg_creature"].select("creature_id", "national_dex")
    species = (
        staging["stg_creature_species"].groupBy("national_dex", *group_keys).count()
    )
    weights = (
        salted_join(creatures, species, on="national_dex")
        .groupBy("creature_id", *group_keys)
        .agg(F.sum("count").alias("weight"))
    )
    stat_values = staging["stg_creature_stats"].select(
        "creature_id", "stat_id", "base_stat"
    )
    mean = partial(weighted_mean, weight=col("weight"))
    weighted_df = salted_join(stat_values, weights, on="creature_id")
    lookup = staging["stg_stats"]
    return pivot_by_lookup(
        weighted_df,
        group_keys,
        "stat_id",
        "base_stat",
        lookup,
        "stat_id",
        "stat_name",
        mean,
        "avg_",
    )


def build_ability_matrix(staging: Tables) -> DataFrame:
    """Pivot the bridge table to the maximum slot of each ability per creature id."""
    bridge = staging["stg_creature_abilities"]
    columns = get_ability_columns(staging["stg_abilities"])
    return sparse_pivot(bridge, "creature_id", "ability_id", "ability_slot", columns)


def get_ability_columns(ability_lookup: DataFrame) -> dict[str, int]:
    """Map catalog- and SQL-safe column names to ability ids, ordered by id.

    The lookup is too dirty for a strict pivot. Each id uses its maximum name, with every run of
    characters other than ASCII letters and digits replaced by an underscore. Empty or duplicate
    names get an ``__<id>`` suffix, which is safe because no sanitized name has a double underscore.
    """
    sanitized_name = regexp_replace(lower("ability_name"), "[^a-z0-9]+", "_")
    names_df = (
        ability_lookup.filter(isnotnull("ability_id"))
        .groupBy("ability_id")
        .agg(F.max("ability_name").alias("ability_name"))
        .select("ability_id", coalesce(btrim(sanitized_name, lit("_")), lit("")))
    )
    names_by_id = dict(sorted(collect_lookup(names_df)))
    name_counts = Counter(names_by_id.values())
    columns = {}
    for ability_id, name in names_by_id.items():
        suffix = (
            ""
            if name and name_counts[name] == 1
            else f"__{ability_id}".replace("-", "minus")
        )
        columns[f"{COLUMN_PREFIXES['raw_abilities']}{name}{suffix}"] = ability_id
    return columns


def column_names(raw: Tables) -> DataFrame:
    """List each lookup's pivot column names in order and flag name collisions."""
    columns = union_all(
        raw[lookup].select(
            lit(lookup).alias("lookup_name"),
            "id",
            "identifier",
            slug_to_column_name(col("identifier"), prefix).alias("column_name"),
        )
        for lookup, prefix in COLUMN_PREFIXES.items()
    )
    # Each window partition holds one lookup, and lookups do not grow with the number of creatures.
    ordinal = row_number().over(
        Window.partitionBy("lookup_name").orderBy("id", "identifier")
    )
    name_count = count("*").over(Window.partitionBy("lookup_name", "column_name"))
    return (
        columns.dropna()
        .distinct()
        .select(
            "lookup_name",
            ordinal.cast("bigint").alias("ordinal"),
            "id",
            "column_name",
            (name_count > 1).alias("clashes"),
        )
    )


def _pivot_by_creature(
    staging: Tables, value_column: str, aggregate: Aggregate, prefix: str = ""
) -> DataFrame:
    df = staging["stg_creature_stats"]
    lookup = staging["stg_stats"]
    return pivot_by_lookup(
        df,
        "creature_id",
        "stat_id",
        value_column,
        lookup,
        "stat_id",
        "stat_name",
        aggregate,
        prefix,
    )
