"""Reconcile the marts against each other and against their raw source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    count,
    count_if,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from bestiary.operators.frames import union_all
from bestiary.operators.joins import salted_join, flag_matches
from bestiary.operators.violations import find_unmatched_rows
from bestiary.plans.models.rollups import (
    ABILITY_SLOTS,
    TYPE_SLOTS,
    get_core_stat_ids,
    get_stat_ids,
)
from bestiary.plans.models.staging import STAGING_MODELS
from bestiary.sources.inputs import Tables


def find_creatures_without_effort(staging: Tables) -> DataFrame:
    """Return main mart rows that have no matching row in the effort mart.

    A creature in the main mart is known to exist, so it is in the effort mart if and only if it has
    a row for a known stat. This avoids joining the largest table to the creatures. Species are
    joined last, when few creatures remain.
    """
    effort_ids_df = _filter_known_stats(staging).select("creature_id").distinct()
    creatures_df = staging["stg_creature"].select(
        "creature_id", "creature_name", "national_dex"
    )
    unmatched_df = find_unmatched_rows(
        creatures_df, "creature_id", effort_ids_df, "creature_id"
    )
    species_df = staging["stg_creature_species"].select("national_dex")
    joined_df = salted_join(
        unmatched_df, species_df, on="national_dex", keys_like=creatures_df
    )
    return joined_df.select("creature_id", "creature_name")


def find_effort_discrepancies(staging: Tables) -> DataFrame:
    """Return creatures that are in only one mart, or are in both but have no effort yield."""
    creatures_df = staging["stg_creature"].filter(isnotnull("creature_id"))
    creature_counts_df = (
        flag_matches(
            creatures_df, staging["stg_creature_species"], "national_dex", "has_species"
        )
        .groupBy("creature_id")
        .agg(count("*").alias("copies"), bool_or("has_species").alias("in_main_mart"))
    )
    yields_df = (
        _filter_known_stats(staging)
        .groupBy("creature_id")
        .agg(count("*").alias("stat_rows"), F.max("effort_value").alias("best_yield"))
    )
    in_main_mart = F.col("in_main_mart")
    in_effort_mart = F.col("stat_rows") > 0
    problem = (
        when(in_main_mart & ~in_effort_mart, "missing_effort")
        .when(in_effort_mart & ~in_main_mart, "missing_dimension")
        .when(in_effort_mart & (F.col("best_yield") <= 0), "no_yield")
    )
    effort_row_count = F.col("copies") * F.col("stat_rows")
    return (
        creature_counts_df.join(yields_df, "creature_id", "left")
        .fillna(0, ["stat_rows", "best_yield"])
        .select(
            "creature_id",
            problem.alias("problem"),
            effort_row_count.alias("effort_rows"),
        )
        .filter(isnotnull("problem"))
    )


def find_stat_total_discrepancies(staging: Tables) -> DataFrame:
    """Return creatures with missing or duplicate core stats, with long- and wide-format totals."""
    core_stat_ids = get_core_stat_ids(staging["stg_stats"]).values()
    stats_df = staging["stg_creature_stats"].dropna(subset=["creature_id", "base_stat"])
    stat_columns = [
        when(F.col("stat_id") == stat_id, F.col("base_stat"))
        for stat_id in core_stat_ids
    ]
    totals_df = (
        stats_df.filter(F.col("stat_id").isin(*core_stat_ids))
        .groupBy("creature_id")
        .agg(
            F.sum("base_stat").alias("stat_total"),
            sum(coalesce(F.max(col), lit(0)) for col in stat_columns).alias(
                "wide_total"
            ),
            sum((count(col) == 0).cast("bigint") for col in stat_columns).alias(
                "missing_stats"
            ),
            sum((count(col) > 1).cast("bigint") for col in stat_columns).alias(
                "repeated_stats"
            ),
        )
    )
    return totals_df.filter(F.col("missing_stats") + F.col("repeated_stats") > 0)


def reconcile_row_counts(staging: Tables) -> DataFrame:
    """Count each non-lookup table's rows by outcome: used in the main mart, or why excluded."""
    species_df = staging["stg_creature_species"]
    creatures_df = flag_matches(
        staging["stg_creature"], species_df, "national_dex", "has_species"
    )
    used_ids_df = creatures_df.filter("has_species").select("creature_id").distinct()
    child_outcomes_df = (
        union_all(_classify_child_rows(staging))
        .groupBy("creature_id", "table_name", "outcome")
        .count()
        .join(used_ids_df.withColumn("is_used", lit(True)), "creature_id", "left")
        .withColumn(
            "outcome", when(F.col("is_used"), F.col("outcome")).otherwise("no_creature")
        )
        .select("table_name", "outcome", "count")
    )
    outcomes_df = _count_parent_outcomes(staging).unionByName(child_outcomes_df)
    totals_df = outcomes_df.groupBy("table_name", "outcome").agg(
        F.sum("count").alias("row_count")
    )
    return totals_df.filter(F.col("row_count") > 0)


def _count_parent_outcomes(staging: Tables) -> DataFrame:
    """Count creature and species rows, marking them as used if the join key is in both tables."""
    join_keys_df = union_all(
        staging[model].select(
            "national_dex", lit(model == "stg_creature").alias("is_creature")
        )
        for model in ("stg_creature", "stg_creature_species")
    )
    counts_df = join_keys_df.groupBy("national_dex").agg(
        count_if("is_creature").alias("creatures"),
        count_if(~F.col("is_creature")).alias("species"),
    )
    is_matched = isnotnull("national_dex") & (least("creatures", "species") > 0)

    def build_outcome_struct(
        table: str, count_column: str, unmatched_outcome: str
    ) -> Column:
        outcome = when(is_matched, "used").otherwise(unmatched_outcome)
        return struct(
            lit(table).alias("table_name"),
            outcome.alias("outcome"),
            F.col(count_column).alias("count"),
        )

    outcome_structs = (
        build_outcome_struct("raw_creature", "creatures", "no_species"),
        build_outcome_struct("raw_creature_species", "species", "no_creature"),
    )
    return counts_df.select(inline(array(*outcome_structs)))


def _classify_child_rows(staging: Tables) -> list[DataFrame]:
    """Assign an outcome to each child row, assuming its creature is in the main mart."""

    def classify_rows(
        model: str, is_used: Column, lookup: str = "", join_key: str = ""
    ) -> DataFrame:
        df = staging[model]
        outcome = when(is_used, "used").otherwise("ignored")
        if lookup:
            df = flag_matches(df, staging[lookup], join_key, "is_known")
            outcome = when(F.col("is_known"), outcome).otherwise("no_lookup")
        table = lit(STAGING_MODELS[model].source)
        return df.select(
            "creature_id", table.alias("table_name"), outcome.alias("outcome")
        )

    is_core = F.col("stat_id").isin(*get_core_stat_ids(staging["stg_stats"]).values())
    in_type_slot = F.col("type_slot").isin(*TYPE_SLOTS.values())
    in_ability_slot = F.col("ability_slot").isin(*ABILITY_SLOTS.values())
    return [
        classify_rows("stg_creature_forms", isnotnull("form_identifier")),
        classify_rows("stg_creature_stats", is_core, "stg_stats", "stat_id"),
        classify_rows("stg_creature_types", in_type_slot, "stg_types", "type_id"),
        classify_rows(
            "stg_creature_abilities", in_ability_slot, "stg_abilities", "ability_id"
        ),
    ]


def _filter_known_stats(staging: Tables) -> DataFrame:
    is_known_stat = F.col("stat_id").isin(*get_stat_ids(staging["stg_stats"]).values())
    return staging["stg_creature_stats"].filter(is_known_stat)
