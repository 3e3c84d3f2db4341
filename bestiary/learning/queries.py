"""Named queries that train and apply the models on the data in an input folder."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.learning.anomalies import compute_anomaly_scores
from bestiary.learning.archetypes import cluster_archetypes
from bestiary.learning.experience import impute_experience
from bestiary.learning.features import get_complete_stats
from bestiary.learning.rarity import compute_rarity_scores
from bestiary.learning.types import predict_primary_types
from bestiary.operators.neighbors import nearest_neighbors
from bestiary.plans.models.rollups import CORE_STATS
from bestiary.plans.models.staging import read_staged_input
from bestiary.sources.inputs import raw_tables


def legendary_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each species' probability of being legendary or mythical, with its recorded label."""
    return compute_rarity_scores(raw_tables(spark, data_dir))


def base_experience_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each creature's base experience, imputing missing values with a prediction."""
    return impute_experience(read_staged_input(spark, data_dir))


def primary_type_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a primary type for every creature, mainly to fill in missing types."""
    return predict_primary_types(raw_tables(spark, data_dir))


def stat_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creatures into six archetypes by stat profile."""
    return cluster_archetypes(read_staged_input(spark, data_dir))


def stat_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each creature's combination of stats."""
    return compute_anomaly_scores(read_staged_input(spark, data_dir))


def similar_creatures(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Find the ``count`` nearest neighbors by stats for each creature with all six stats."""
    stats_df = get_complete_stats(read_staged_input(spark, data_dir))
    return nearest_neighbors(stats_df, "creature_id", CORE_STATS, count)
