"""Diff, merge and history queries over an input directory. Writes go to a fresh warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp

from bestiary.operators.frames import union_all
from bestiary.plans.changes.deliveries import detect_delivery_changes, upsert_delivery
from bestiary.plans.changes.incremental import IncrementalMart
from bestiary.plans.changes.preview import mart_impact, measure_drift
from bestiary.plans.changes.revisions import (
    merge_revisions,
    build_stat_history,
    get_stats_as_of,
)
from bestiary.plans.models.marts import dim_creature
from bestiary.plans.models.staging import build_staging_models
from bestiary.session import run_concurrently
from bestiary.sources.inputs import raw_tables, read_input
from bestiary.sources.schemas import NON_LOOKUP_TABLES, RAW_TABLES
from bestiary.sources.warehouse import DEFAULT, Warehouse


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that the delivery would insert or update in the six non-lookup tables."""
    lines_df = read_input(spark, data_dir, "export_lines")

    def detect_table_changes(name: str) -> DataFrame:
        table = RAW_TABLES[name]
        first_key, second_key, *_ = *map(col, table.key), lit(None).cast("bigint")
        return detect_delivery_changes(
            lines_df, table, read_input(spark, data_dir, name)
        ).select(
            lit(name).alias("table_name"),
            first_key.alias("first_key"),
            second_key.alias("second_key"),
            "change_kind",
            "line_id",
        )

    return union_all(
        run_concurrently(spark, detect_table_changes, NON_LOOKUP_TABLES).values()
    )


def export_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distribution drift between delivered and stored measures, e.g. from a unit change."""
    return measure_drift(
        read_input(spark, data_dir, "export_lines"), raw_tables(spark, data_dir)
    )


def export_mart_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that upserting the delivery would add to or remove from the main mart."""
    return mart_impact(
        read_input(spark, data_dir, "export_lines"), raw_tables(spark, data_dir)
    )


def export_upsert_creatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered creatures and return the updated creature table."""
    lines_df = read_input(spark, data_dir, "export_lines")
    creatures_df = read_input(spark, data_dir, "raw_creature")
    return upsert_delivery(
        Warehouse.fresh(spark), lines_df, RAW_TABLES["raw_creature"], creatures_df
    )


def stat_revisions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all edits and deletes from the revision feed and return the updated stat table."""
    revisions_df = read_input(spark, data_dir, "stat_revisions")
    stats_df = read_input(spark, data_dir, "raw_creature_stats")
    return merge_revisions(Warehouse.fresh(spark), revisions_df, stats_df)


def stat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each stat with its validity period (SCD Type 2)."""
    revisions_df = read_input(spark, data_dir, "stat_revisions")
    history_df = build_stat_history(
        read_input(spark, data_dir, "raw_creature_stats"), revisions_df
    )
    return Warehouse.fresh(spark).replace(DEFAULT, "stat_history", history_df)


def dim_creature_as_of(
    spark: SparkSession, data_dir: str, as_of: str = "2025-02-15T00:00:00Z"
) -> DataFrame:
    """Return a point-in-time snapshot of the main mart, using revisions effective at ``as_of``."""
    raw = raw_tables(spark, data_dir)
    revisions_df = read_input(spark, data_dir, "stat_revisions")
    stats_df = get_stats_as_of(
        raw["raw_creature_stats"], revisions_df, to_timestamp(lit(as_of))
    )
    return dim_creature(build_staging_models(raw, raw_creature_stats=stats_df))


def dim_creature_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the main mart, then apply the revision feed in monthly batches."""
    mart = IncrementalMart(Warehouse.fresh(spark), raw_tables(spark, data_dir))
    mart.catch_up(read_input(spark, data_dir, "stat_revisions"))
    return mart.read()
