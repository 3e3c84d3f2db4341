"""Queries that build a fresh warehouse from the raw tables in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from bestiary.plans.build.layers import build
from bestiary.plans.build.trial import compare_trial_build, store_raw_layer
from bestiary.sources.inputs import raw_tables, read_input
from bestiary.sources.warehouse import DEFAULT, RAW, STAGING, Warehouse


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, validate and summarize all twelve models, regardless of check failures."""
    result = build(Warehouse.fresh(spark), raw_tables(spark, data_dir))
    return result.report.drop("status", "blocking_checks")


def warehouse_build_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only models whose inputs pass validation, and count blocking checks for the rest."""
    result = build(Warehouse.fresh(spark), raw_tables(spark, data_dir), gated=True)
    return result.report.select("model_name", "status", "blocking_checks", "row_count")


def model_chain_build(
    spark: SparkSession, data_dir: str, model: str = "dim_effort_value"
) -> DataFrame:
    """Build one model and its upstream dependencies, and return their check results."""
    result = build(Warehouse.fresh(spark), raw_tables(spark, data_dir), targets=[model])
    return result.checks.drop("layer", "severity")


def warehouse_trial_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two warehouses, one with the delivery upserted, and compare their check results."""
    current, trial = (
        Warehouse.fresh(
            spark, {RAW: f"{name}_raw", STAGING: f"{name}_stg", DEFAULT: name}
        )
        for name in ("current", "trial")
    )
    store_raw_layer(current, raw_tables(spark, data_dir))
    return compare_trial_build(
        current, trial, read_input(spark, data_dir, "export_lines")
    )
