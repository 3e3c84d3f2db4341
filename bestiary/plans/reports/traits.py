"""Reports on creature abilities and the effort values that creatures yield when defeated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from bestiary.operators.joins import salted_join
from bestiary.operators.lookups import collect_lookup
from bestiary.plans.models.rollups import ABILITY_SLOTS
from bestiary.sources.inputs import Tables


def summarize_effort_yields(staging: Tables) -> DataFrame:
    """Summarize positive yields as a total and display text per creature in the effort mart."""
    stats = collect_lookup(staging["stg_stats"].select("stat_id", "stat_name"))
    df = staging["stg_creature_stats"].filter(
        col("stat_id").isin([s.stat_id for s in stats])
    )
    effort = when(col("effort_value") > 0, col("effort_value"))
    amounts = {
        name: F.max(when(col("stat_id") == stat_id, effort)) for stat_id, name in stats
    }
    entries = [
        when(
            amount.isNotNull(),
            struct(
                (-amount).alias("greatest_first"),
                lit(name).alias("stat"),
                concat(amount.cast("string"), lit(f" {name}")).alias("text"),
            ),
        )
        for name, amount in amounts.items()
    ]
    yields = df.groupBy("creature_id").agg(
        sum(coalesce(amount, lit(0)) for amount in amounts.values()).alias(
            "total_yield"
        ),
        sort_array(array(*entries)).alias("entries"),
    )
    summaries = yields.select(
        "creature_id",
        "total_yield",
        array_min("entries")["stat"].alias("main_stat"),
        when(col("total_yield") > 0, array_join("entries.text", ", ")).alias(
            "yield_text"
        ),
    )
    return summaries.join(
        staging["stg_creature"].select("creature_id").distinct(), "creature_id"
    )


def count_ability_usage(staging: Tables) -> DataFrame:
    """Count distinct creatures and species per ability, including unused abilities."""
    abilities = (
        staging["stg_abilities"]
        .filter(isnotnull("ability_id"))
        .groupBy("ability_id")
        .agg(F.max("ability_name").alias("ability_name"))
    )
    is_hidden = col("ability_slot") == ABILITY_SLOTS["hidden_ability"]
    # Drop unknown abilities so the lookup size bounds the rows per creature in the later join.
    bridge = (
        salted_join(
            staging["stg_creature_abilities"],
            abilities,
            on="ability_id",
            how="left_semi",
        )
        .dropna(subset="creature_id")
        .groupBy("creature_id", "ability_id")
        .agg(bool_or(is_hidden).alias("is_hidden"))
    )
    creatures = staging["stg_creature"].select("creature_id", "national_dex")
    min_dex = creatures.groupBy("creature_id").agg(
        F.min("national_dex").alias("first_species")
    )
    joined_df = salted_join(
        creatures.distinct(), min_dex, bridge, on="creature_id", keys_like=creatures
    )
    # Count a creature listed under multiple species only once, under its lowest national_dex.
    is_first_species = col("national_dex").eqNullSafe(col("first_species"))
    counts = joined_df.groupBy("ability_id").agg(
        count_if(is_first_species).alias("creatures"),
        count_if(is_first_species & col("is_hidden")).alias("hidden_creatures"),
        count_distinct("national_dex").alias("species"),
    )
    return abilities.join(counts, "ability_id", "left").fillna(0, counts.columns[1:])


def compute_type_ability_affinities(staging: Tables) -> DataFrame:
    """Compute the confidence and lift of each type -> ability association rule.

    A null type and a null ability are added to each creature as wildcards, so one aggregation
    produces the pair counts, the subtotals by type and by ability, and the grand total.
    """

    def collect_ids_with_wildcard(
        bridge_table: str, lookup_table: str, key: str
    ) -> DataFrame:
        valid_df = salted_join(
            staging[bridge_table], staging[lookup_table], on=key, how="left_semi"
        )
        # The set is bounded by the lookup size, regardless of how many rows a creature has.
        ids_with_wildcard = array_append(collect_set(key), lit(None).cast("bigint"))
        return valid_df.groupBy("creature_id").agg(ids_with_wildcard.alias(key))

    types = collect_ids_with_wildcard("stg_creature_types", "stg_types", "type_id")
    abilities = collect_ids_with_wildcard(
        "stg_creature_abilities", "stg_abilities", "ability_id"
    )
    counts = (
        types.join(abilities, "creature_id")
        .withColumn("type_id", explode("type_id"))
        .withColumn("ability_id", explode("ability_id"))
        .groupBy("type_id", "ability_id")
        .agg(count("*").alias("creatures"))
    )
    type_count = F.max(when(isnull("ability_id"), col("creatures")))
    ability_support = F.max(when(isnull("type_id"), col("confidence")))
    type_window = Window.partitionBy("type_id")
    ability_window = Window.partitionBy("ability_id")
    return (
        counts.withColumn("confidence", col("creatures") / type_count.over(type_window))
        .withColumn("lift", col("confidence") / ability_support.over(ability_window))
        .dropna(subset=["type_id", "ability_id"])
    )
