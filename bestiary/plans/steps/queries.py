"""Queries that run each intermediate step on an input directory without persisting results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bestiary.functions.tiers import stat_tier
from bestiary.operators.frames import row_counts
from bestiary.operators.violations import find_unmatched_rows
from bestiary.plans.models import rollups
from bestiary.plans.models.marts import build_mart_rows
from bestiary.plans.models.staging import read_staged_input
from bestiary.sources.inputs import raw_tables


def raw_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each raw input table."""
    return row_counts(raw_tables(spark, data_dir))


def creatures_with_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join creatures to species, which determines the rows of the main mart."""
    return build_mart_rows(read_staged_input(spark, data_dir))


def creatures_without_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged creatures dropped by the species join due to a null or unmatched join key."""
    staging = read_staged_input(spark, data_dir)
    species = staging["stg_creature_species"]
    return find_unmatched_rows(
        staging["stg_creature"], "national_dex", species, "national_dex"
    )


def named_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate abilities with their names, before one is selected per slot."""
    return rollups.join_ability_names(read_staged_input(spark, data_dir))


def ability_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ability selected for each slot, including for creature ids not in the mart."""
    return rollups.ability_slots(read_staged_input(spark, data_dir))


def form_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the list of form names for each creature id that has a named form."""
    return rollups.form_lists(read_staged_input(spark, data_dir))


def core_stat_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and tier per creature id with a core stat, including null or unknown ids."""
    totals = rollups.aggregate_core_stats(read_staged_input(spark, data_dir)).select(
        "creature_id", "stat_total"
    )
    return totals.withColumn("stat_tier", stat_tier(col("stat_total")))
