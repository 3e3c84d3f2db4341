"""Mart models: the analyst-facing tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from bestiary.functions.tiers import stat_tier
from bestiary.operators.joins import salted_join, fits_broadcast
from bestiary.plans.models import rollups
from bestiary.plans.models.rollups import (
    ABILITY_SLOTS,
    CORE_STATS,
    STAT_SUMS,
    TYPE_SLOTS,
)
from bestiary.sources.inputs import Tables

_SPECIES_COLUMNS = (
    "national_dex",
    "generation_id",
    "is_legendary",
    "is_mythical",
    "is_baby",
)

DIM_CREATURE_COLUMNS = (
    "creature_id",
    "creature_name",
    "is_default_form",
    "forms_list",
    *_SPECIES_COLUMNS,
    *TYPE_SLOTS,
    *ABILITY_SLOTS,
    *CORE_STATS,
    "stat_total",
    "stat_tier",
)
DIM_EFFORT_VALUE_COLUMNS = (
    "creature_id",
    "creature_name",
    "national_dex",
    "stat",
    "effort_value",
)


def build_mart_rows(staging: Tables, *rollup_dfs: DataFrame) -> DataFrame:
    """Build the main mart's rows by joining creatures to their species and to ``rollup_dfs``.

    Returns one row per creature row and matching species row, dropping creatures without a species.
    Each of ``rollup_dfs`` must have at most one row per creature, so the row count is unchanged.
    """
    return _join_creatures(
        staging, staging["stg_creature_species"].select(*_SPECIES_COLUMNS), rollup_dfs
    )


def build_weighted_mart_rows(
    staging: Tables, species_columns: Sequence[str], *rollup_dfs: DataFrame
) -> DataFrame:
    """Like ``build_mart_rows``, but with stats, total, tier and a ``copies`` row weight.

    Species rows are grouped by id and ``species_columns`` and counted before the join,
    so a heavily duplicated species does not cause join fan-out.
    """
    grouped_species = staging["stg_creature_species"].groupBy(
        "national_dex", *species_columns
    )
    species = grouped_species.agg(count("*").alias("copies"))
    return with_tier(
        _join_creatures(
            staging, species, [rollups.aggregate_core_stats(staging), *rollup_dfs]
        )
    )


def with_tier(df: DataFrame) -> DataFrame:
    """Derive ``stat_tier`` from ``stat_total``."""
    return df.withColumn("stat_tier", stat_tier(col("stat_total")))


def dim_creature(staging: Tables, with_sums: bool = False) -> DataFrame:
    """Build the main mart: each creature with its species, forms, types, abilities, stats and tier.

    ``with_sums`` adds the per-stat sums needed to update the mart incrementally.
    """
    mart_df = build_mart_rows(
        staging,
        rollups.aggregate_core_stats(staging, with_sums),
        rollups.type_slots(staging),
        rollups.ability_slots(staging),
        rollups.form_lists(staging),
    )
    return with_tier(mart_df).select(
        *DIM_CREATURE_COLUMNS, *(STAT_SUMS.values() if with_sums else ())
    )


def dim_effort_value(staging: Tables) -> DataFrame:
    """Build the effort mart by inner joining stat rows to creature and stat names.

    Keeps zero effort values, non-core stats and creatures without a species.
    """
    effort_values = staging["stg_creature_stats"].select(
        "creature_id", "stat_id", "effort_value"
    )
    creatures = staging["stg_creature"].select(
        "creature_id", "creature_name", "national_dex"
    )
    stats = staging["stg_stats"].select("stat_id", col("stat_name").alias("stat"))
    # Stat rows can be so small on disk that Spark would wrongly pick them as the broadcast side.
    creatures = creatures.hint("broadcast" if fits_broadcast(creatures) else "merge")
    # Join stat names last so the stat rows shuffled on creature_id contain only numeric columns.
    joined_df = salted_join(effort_values, creatures, on="creature_id")
    joined_df = salted_join(joined_df, stats, on="stat_id", keys_like=effort_values)
    return joined_df.select(*DIM_EFFORT_VALUE_COLUMNS)


def counted_creatures(
    staging: Tables, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the main mart's ``columns`` with a ``copies`` row weight."""
    columns = columns or DIM_CREATURE_COLUMNS
    columns_by_rollup = {
        rollups.type_slots: TYPE_SLOTS,
        rollups.ability_slots: ABILITY_SLOTS,
        rollups.form_lists: ["forms_list"],
    }
    rollup_dfs = [
        rollup(staging)
        for rollup, names in columns_by_rollup.items()
        if set(names) & set(columns)
    ]
    species_columns = [name for name in _SPECIES_COLUMNS[1:] if name in columns]
    return build_weighted_mart_rows(staging, species_columns, *rollup_dfs).select(
        *columns, "copies"
    )


def counted_effort_values(
    staging: Tables, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the effort mart's ``columns`` and ``copies``, pre-aggregating both join sides."""
    columns = columns or DIM_EFFORT_VALUE_COLUMNS
    creature_columns = [
        name for name in ("creature_name", "national_dex") if name in columns
    ]
    creature_counts = (
        staging["stg_creature"].groupBy("creature_id", *creature_columns).count()
    )
    stats = staging["stg_stats"].select("stat_id", col("stat_name").alias("stat"))
    stat_values = staging["stg_creature_stats"]
    effort_counts = stat_values.groupBy("creature_id", "stat_id", "effort_value").agg(
        count("*").alias("n")
    )
    matched_df = effort_counts.join(creature_counts, "creature_id")
    enriched_df = salted_join(matched_df, stats, on="stat_id", keys_like=stat_values)
    return enriched_df.select(*columns, (col("n") * col("count")).alias("copies"))


def get_distinct_variants(staging: Tables) -> DataFrame:
    """Deduplicate the main mart by species and non-null creature id, keeping total, tier and types.

    A creature is a default for its species if any of its rows has ``is_default_form`` set.
    """
    mart_df = build_weighted_mart_rows(staging, (), rollups.type_slots(staging)).filter(
        isnotnull("creature_id")
    )
    # The rows are still partitioned by creature, so this needs no further shuffle.
    variants = mart_df.groupBy(
        "national_dex", "creature_id", "stat_total", "stat_tier", *TYPE_SLOTS
    )
    return variants.agg(bool_or("is_default_form").alias("is_default_form"))


def dim_species(staging: Tables) -> DataFrame:
    """Aggregate the main mart to one row per species, without duplicates or join fan-out."""
    creature_id = col("creature_id")
    total = col("stat_total")
    strength_sort_key = when(total.isNotNull(), struct(-total, creature_id))
    variants = get_distinct_variants(staging)
    summary = variants.groupBy("national_dex").agg(
        count("*").alias("variants"),
        F.min(when(col("is_default_form"), creature_id)).alias("default_creature_id"),
        F.min(total).alias("min_total"),
        F.max(total).alias("max_total"),
        F.min(strength_sort_key)["creature_id"].alias("strongest_creature_id"),
        # The collected set is bounded by the size of the type lookup.
        sort_array(collect_set("primary_type")).alias("types"),
    )
    return summary.join(_count_forms(staging), "national_dex", "left").select(
        "national_dex",
        "variants",
        coalesce("forms", lit(0)).alias("forms"),
        "default_creature_id",
        "min_total",
        "max_total",
        "strongest_creature_id",
        when(size("types") > 0, array_join("types", ", ")).alias("primary_types"),
    )


def _join_creatures(
    staging: Tables, species: DataFrame, rollup_dfs: Sequence[DataFrame]
) -> DataFrame:
    creatures = staging["stg_creature"].select(
        "creature_id", "creature_name", "is_default_form", "national_dex"
    )
    joined_df = salted_join(creatures, species, on="national_dex")
    return salted_join(
        joined_df, *rollup_dfs, on="creature_id", how="left", keys_like=creatures
    )


def _count_forms(staging: Tables) -> DataFrame:
    forms = staging["stg_creature_forms"].select("creature_id", "form_id")
    creature_species = (
        staging["stg_creature"].select("creature_id", "national_dex").distinct()
    )
    by_species = salted_join(forms, creature_species, on="creature_id").groupBy(
        "national_dex"
    )
    return by_species.agg(count_distinct("form_id").alias("forms"))
