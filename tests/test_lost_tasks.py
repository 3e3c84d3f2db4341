"""Retrying a task that fails partway through must not drop or duplicate rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from bestiary.plans.models import marts, sql
from bestiary.plans.models.staging import build_staging_models
from bestiary.sources.inputs import raw_tables
from bestiary.sources.scratch import materialize_with_counts
from tests.support import assert_matches_sql, collect_row_counts, settings


@pytest.fixture
def unreliable(spark):
    """Yield a DataFrame wrapper that fails each task's first attempt after it emits some rows."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise InterruptedError("lost by the test")
            yield batch

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        yield lambda df: df.mapInArrow(fail_first_attempt, df.schema)


def test_written_rows_and_counts_exclude_failed_attempts(spark, warehouse, unreliable):
    df = spark.range(200, numPartitions=2)
    materialized_df, total_count, matching_count = materialize_with_counts(
        unreliable(df), col("id") >= 150
    )
    assert (total_count, matching_count) == (200, 50)
    assert (
        collect_row_counts(materialized_df)
        == collect_row_counts(warehouse.replace("trial", "numbers", unreliable(df)))
        == collect_row_counts(df)
    )


def test_salted_join_emits_each_row_once_after_task_retries(
    spark, as_if_large, awkward_dir, unreliable
):
    raw = raw_tables(spark, awkward_dir)
    stats_df = unreliable(raw["raw_creature_stats"].repartition(4))
    mart_df = marts.dim_effort_value(
        build_staging_models(raw, raw_creature_stats=stats_df)
    )
    assert_matches_sql(mart_df, awkward_dir, sql.DIM_EFFORT_VALUE)
