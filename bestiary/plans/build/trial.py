"""Validate a delivery in an isolated trial warehouse before applying it to the current one."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from bestiary.operators.joins import cluster_by_key
from bestiary.operators.merge import upsert_rows
from bestiary.plans.build.layers import build
from bestiary.plans.changes.deliveries import get_latest_records
from bestiary.session import run_concurrently, job_pool
from bestiary.sources.inputs import Tables
from bestiary.sources.schemas import RAW_TABLES
from bestiary.sources.warehouse import RAW, SCHEMAS, Warehouse

_CHECK_KEY_COLUMNS = ["relation", "check_kind", "column_name", "severity"]


def store_raw_layer(warehouse: Warehouse, raw: Tables) -> None:
    """Write the raw tables, clustering stats, types and abilities by creature.

    Staging and trial builds inherit this order, so one shuffle here shrinks all downstream shuffles.
    """

    def write_table(name: str) -> DataFrame:
        df, key = raw[name], RAW_TABLES[name].key
        return warehouse.replace(
            RAW, name, cluster_by_key(df, *key) if len(key) > 1 else df
        )

    run_concurrently(warehouse.spark, write_table, raw)


def compare_trial_build(
    current: Warehouse, trial: Warehouse, lines_df: DataFrame
) -> DataFrame:
    """Build both warehouses and return each check's failure counts and ``trend``.

    ``trial`` is seeded with the raw tables of ``current``, with the delivery upserted into the six
    non-lookup tables. Every run starts from ``current``, so reruns are idempotent.
    """
    shared_schemas = set(map(current.schema_name, SCHEMAS)) & set(
        map(trial.schema_name, SCHEMAS)
    )
    if shared_schemas or current.root == trial.root:
        raise ValueError("A trial needs a root and schema names of its own")
    spark, raw = current.spark, current.raw_tables()

    def write_trial_table(name: str) -> DataFrame:
        table = RAW_TABLES[name]
        df = raw[name].select(table.schema.names)
        if not table.is_lookup:
            df = upsert_rows(df, get_latest_records(lines_df, table), table.key)
        return trial.replace(RAW, name, df)

    with job_pool(spark) as submit:
        current_future = submit(build, current, raw)
        trial_result = build(
            trial, run_concurrently(spark, write_trial_table, RAW_TABLES)
        )
    current_df = current_future.result().checks.select(
        *_CHECK_KEY_COLUMNS, col("failures").alias("current_failures")
    )
    trial_df = trial_result.checks.select(
        *_CHECK_KEY_COLUMNS, col("failures").alias("trial_failures")
    )
    failure_delta = col("trial_failures") - col("current_failures")
    trend = (
        when(failure_delta > 0, "worse")
        .when(failure_delta < 0, "better")
        .otherwise("same")
    )
    return current_df.join(trial_df, _CHECK_KEY_COLUMNS).withColumn("trend", trend)
