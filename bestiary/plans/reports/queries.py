"""Entry points for running the reports on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans.models.staging import read_staged_input
from bestiary.plans.reports import strength, traits


def tier_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of creatures across the five tiers for each generation."""
    return strength.compute_tier_shares(read_staged_input(spark, data_dir))


def type_pair_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency and strength of each type combination."""
    return strength.profile_type_pairs(read_staged_input(spark, data_dir))


def top_creatures_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest creatures for each generation and primary type."""
    return strength.get_top_creatures_by_type(read_staged_input(spark, data_dir))


def stat_total_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every creature by stat total, a more granular measure than the tiers."""
    return strength.rank_by_stat_total(read_staged_input(spark, data_dir))


def variant_stat_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's stat difference from the default creature of its species."""
    return strength.compute_variant_gains(read_staged_input(spark, data_dir))


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate stat quantiles per generation, for evaluating the tier thresholds."""
    return strength.compute_stat_quantiles(read_staged_input(spark, data_dir))


def effort_yield_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each creature's effort yield as a string, such as ``2 attack, 1 speed``."""
    return traits.summarize_effort_yields(read_staged_input(spark, data_dir))


def ability_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the creatures and species that have each ability."""
    return traits.count_ability_usage(read_staged_input(spark, data_dir))


def type_ability_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between types and abilities."""
    return traits.compute_type_ability_affinities(read_staged_input(spark, data_dir))
