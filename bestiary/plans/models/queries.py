"""Entry points that run models on an input directory. Stored output goes to a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans.models import pivots
from bestiary.plans.models.catalog import MODELS
from bestiary.plans.models.descriptions import DESCRIPTIONS
from bestiary.plans.models.staging import read_staged_input
from bestiary.session import run_concurrently
from bestiary.sources.inputs import raw_tables
from bestiary.sources.warehouse import DEFAULT, Warehouse


def stg_creature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the creatures."""
    return _store_staging(spark, data_dir, "stg_creature")


def stg_creature_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the species, keeping the parent species id as its raw string."""
    return _store_staging(spark, data_dir, "stg_creature_species")


def stg_creature_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the forms. A creature can have multiple forms."""
    return _store_staging(spark, data_dir, "stg_creature_forms")


def stg_creature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stat values in long format."""
    return _store_staging(spark, data_dir, "stg_creature_stats")


def stg_creature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the creature-to-type bridge table."""
    return _store_staging(spark, data_dir, "stg_creature_types")


def stg_creature_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the creature-to-ability bridge table."""
    return _store_staging(spark, data_dir, "stg_creature_abilities")


def stg_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stat lookup."""
    return _store_staging(spark, data_dir, "stg_stats")


def stg_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the type lookup."""
    return _store_staging(spark, data_dir, "stg_types")


def stg_abilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ability lookup."""
    return _store_staging(spark, data_dir, "stg_abilities")


def int_creature_stats_pivoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stat values and their lookup, then create the pivoted view over them."""
    warehouse = Warehouse.fresh(spark)
    raw = raw_tables(spark, data_dir)
    view = MODELS["int_creature_stats_pivoted"]
    staging = run_concurrently(
        spark, lambda name: MODELS[name].store(warehouse, raw), view.inputs
    )
    return view.store(warehouse, staging)


def dim_creature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the main mart: each creature with its species, forms, types, abilities and stats."""
    return _store_mart(spark, data_dir, "dim_creature")


def dim_effort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the effort mart: effort values by creature and stat."""
    return _store_mart(spark, data_dir, "dim_effort_value")


def dim_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the species mart: variants, forms, stat totals and types per species."""
    return _store_mart(spark, data_dir, "dim_species")


def pivot_effort_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum effort values per creature, with one column per stat."""
    return pivots.sum_effort_yields(read_staged_input(spark, data_dir))


def pivot_stat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stat values per creature, with one column per stat."""
    return pivots.count_stat_values(read_staged_input(spark, data_dir))


def pivot_stat_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each stat by generation and legendary status."""
    return pivots.compute_stat_means(read_staged_input(spark, data_dir))


def pivot_ability_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ability slot matrix, with one row per creature and one column per ability."""
    matrix = pivots.build_ability_matrix(read_staged_input(spark, data_dir))
    return Warehouse.fresh(spark).replace(
        DEFAULT, "pivot_ability_matrix", matrix, DESCRIPTIONS
    )


def pivot_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each lookup's pivot columns to catch name collisions before they fail a build."""
    return pivots.column_names(raw_tables(spark, data_dir))


def _store_staging(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return MODELS[model_name].store(Warehouse.fresh(spark), raw_tables(spark, data_dir))


def _store_mart(spark: SparkSession, data_dir: str, model_name: str) -> DataFrame:
    return MODELS[model_name].store(
        Warehouse.fresh(spark), read_staged_input(spark, data_dir)
    )
