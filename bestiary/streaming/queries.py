"""Entry points that run each stream over all available input, using a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.sources.inputs import raw_tables, stream_input
from bestiary.sources.warehouse import Warehouse
from bestiary.streaming.ingest import start_ingest
from bestiary.streaming.revisions import start_daily_counts, start_latest_stats
from bestiary.streaming.stats import (
    start_effort_mart,
    start_stat_checks,
    start_stat_tiers,
)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route delivered lines to raw tables or quarantine, and count the outcomes by file."""
    lines_df = stream_input(spark, data_dir, "export_lines")
    return start_ingest(Warehouse.fresh(spark), lines_df).finish()


def stream_effort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the effort mart from a stream of stat rows."""
    stats_df = stream_input(spark, data_dir, "raw_creature_stats")
    return start_effort_mart(
        Warehouse.fresh(spark), stats_df, raw_tables(spark, data_dir)
    ).finish()


def stream_stat_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each creature's pivoted stats, total and tier, regardless of row arrival order."""
    stats_df = stream_input(spark, data_dir, "raw_creature_stats")
    return start_stat_tiers(
        Warehouse.fresh(spark), stats_df, raw_tables(spark, data_dir)
    ).finish()


def stream_stat_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the six data quality checks over all stat rows received."""
    stats_df = stream_input(spark, data_dir, "raw_creature_stats")
    return start_stat_checks(
        Warehouse.fresh(spark), stats_df, raw_tables(spark, data_dir)
    ).finish()


def stream_latest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each revised stat."""
    revisions_df = stream_input(spark, data_dir, "stat_revisions")
    return start_latest_stats(Warehouse.fresh(spark), revisions_df).finish()


def stream_daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count revisions, deletes and late arrivals in the change feed by day and stat."""
    revisions_df = stream_input(spark, data_dir, "stat_revisions")
    return start_daily_counts(Warehouse.fresh(spark), revisions_df).finish()
