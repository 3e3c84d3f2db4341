"""Entry points that run the evolution queries on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans.evolution import chains
from bestiary.plans.models.staging import read_staged_input
from bestiary.sources.inputs import read_input


def evolution_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every species back to the root of its chain."""
    return chains.build_lineages(_read_species(spark, data_dir))


def evolution_ancestors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the species-to-ancestor bridge table, used to roll up measures along a chain."""
    return chains.build_ancestor_bridge(_read_species(spark, data_dir))


def evolution_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular parent references, which foreign key checks miss because each parent exists."""
    return chains.find_evolution_cycles(_read_species(spark, data_dir))


def evolution_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive families from parent references. Multiple chain ids in a family signal a conflict."""
    return chains.build_families(_read_species(spark, data_dir))


def evolution_stat_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gain in stat total for each evolution step."""
    return chains.compute_evolution_gains(read_staged_input(spark, data_dir))


def _read_species(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_creature_species")
