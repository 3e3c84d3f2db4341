"""Child tables aggregated to one row per creature.

The main mart joins these instead of the child tables. This avoids join fan-out and lets each
task partially aggregate the rows of a skewed creature key before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from bestiary.functions.names import slug_to_column_name
from bestiary.operators.joins import salted_join
from bestiary.operators.lists import concat_ordered_values
from bestiary.operators.lookups import get_pivot_columns
from bestiary.operators.pivot import pivot_cells, pivot_names
from bestiary.sources.inputs import Tables

# Column names of the six stats that make up a creature's total.
CORE_STATS = ("hp", "attack", "defense", "special_attack", "special_defense", "speed")

# Maps each core stat to its sum column in the output of ``aggregate_core_stats``.
STAT_SUMS = {stat: f"{stat}_sum" for stat in CORE_STATS}

# Mart column names mapped to bridge table slot numbers.
TYPE_SLOTS = {"primary_type": 1, "secondary_type": 2}
ABILITY_SLOTS = {"ability_1": 1, "ability_2": 2, "hidden_ability": 3}


def get_stat_ids(stat_lookup: DataFrame) -> dict[str, int]:
    """Map each stat's column name to its id, in ascending id order."""
    return get_pivot_columns(stat_lookup, "stat_id", "stat_name")


def get_core_stat_ids(stat_lookup: DataFrame) -> dict[str, int | None]:
    """Map each core stat to its id. Stats not in the lookup map to None, which matches no rows."""
    ids = get_stat_ids(
        stat_lookup.filter(slug_to_column_name(col("stat_name")).isin(*CORE_STATS))
    )
    return {name: ids.get(name) for name in CORE_STATS}


def aggregate_core_stats(staging: Tables, with_sums: bool = False) -> DataFrame:
    """Compute each core stat's maximum and ``stat_total`` per creature. Supports streaming stats.

    The total sums the long-format rows, not the six pivoted columns, so it includes duplicates.
    ``with_sums`` adds the ``STAT_SUMS`` columns, from which the total can be recomputed.
    """
    ids = get_core_stat_ids(staging["stg_stats"])
    sum_columns = (
        {STAT_SUMS[stat]: ids[stat] for stat in CORE_STATS} if with_sums else {}
    )
    core_stats = staging["stg_creature_stats"].filter(
        col("stat_id").isin(*ids.values())
    )
    return core_stats.groupBy("creature_id").agg(
        *pivot_cells("stat_id", "base_stat", ids),
        F.sum("base_stat").alias("stat_total"),
        *pivot_cells("stat_id", "base_stat", sum_columns, "sum"),
    )


def join_ability_names(staging: Tables) -> DataFrame:
    """Join ability names to the ability bridge table, dropping rows with an unknown ability."""
    names = staging["stg_abilities"].select("ability_id", "ability_name")
    return salted_join(staging["stg_creature_abilities"], names, on="ability_id")


def type_slots(staging: Tables) -> DataFrame:
    """Pivot type names by slot, taking the maximum name when a slot has multiple rows."""
    bridge = staging["stg_creature_types"]
    types = staging["stg_types"]
    return pivot_names(
        bridge, "creature_id", "type_slot", types, "type_id", "type_name", TYPE_SLOTS
    )


def ability_slots(staging: Tables) -> DataFrame:
    """Pivot ability names by slot. The slot, not the hidden flag, determines the hidden ability."""
    bridge = staging["stg_creature_abilities"]
    abilities = staging["stg_abilities"]
    return pivot_names(
        bridge,
        "creature_id",
        "ability_slot",
        abilities,
        "ability_id",
        "ability_name",
        ABILITY_SLOTS,
    )


def form_lists(staging: Tables) -> DataFrame:
    """Concatenate each creature's form identifiers, ordered by form id. Plain forms have none."""
    forms = staging["stg_creature_forms"].filter(isnotnull("creature_id"))
    return concat_ordered_values(
        forms, "creature_id", "form_identifier", "form_id", name="forms_list"
    )
