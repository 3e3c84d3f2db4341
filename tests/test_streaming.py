"""Each stream must match its reference SQL after several micro-batches and a mid-batch restart."""

from random import Random

import pytest

from bestiary.sources.inputs import raw_tables, stream_input
from bestiary.sources.scratch import materialize
from bestiary.streaming import sql
from bestiary.streaming.ingest import start_ingest
from bestiary.streaming.revisions import start_daily_counts, start_latest_stats
from bestiary.streaming.runner import start_stream
from bestiary.streaming.stats import (
    start_effort_mart,
    start_stat_checks,
    start_stat_tiers,
)
from tests.catalogues import make_edge_case_tables, stat_rows
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    collect_row_counts,
    list_scratch_dirs,
    stop_at_write,
    write_input_tables,
)

STATS_TABLE = "raw_creature_stats"

# (start function, source table, table whose write is interrupted, SQL for the expected result)
STREAM_CASES = [
    (start_ingest, "export_lines", "raw_creature", sql.STREAM_EXPORT_INGEST),
    (start_latest_stats, "stat_revisions", "latest_stats", sql.STREAM_LATEST_STATS),
    (
        start_daily_counts,
        "stat_revisions",
        "daily_revisions",
        sql.STREAM_DAILY_REVISIONS,
    ),
    (
        start_effort_mart,
        STATS_TABLE,
        "dim_effort_value_streamed",
        sql.STREAM_EFFORT_VALUE,
    ),
    (start_stat_tiers, STATS_TABLE, "creature_stat_tiers", sql.STREAM_STAT_TIERS),
    (start_stat_checks, STATS_TABLE, "stat_check_report", sql.STREAM_STAT_CHECKS),
]


@pytest.mark.parametrize(
    ("start", "source", "stopped_at", "expected"),
    STREAM_CASES,
    ids=[s[0].__name__ for s in STREAM_CASES],
)
def test_stream_recovers_from_interrupted_batch(
    spark, warehouse, tmp_path, start, source, stopped_at, expected
):
    tables = make_edge_case_tables(seed=2)
    shuffled_rows = Random(0).sample(tables[source], len(tables[source]))
    input_dir = write_input_tables(
        tmp_path / "input", {**tables, source: shuffled_rows[::3]}
    )
    static_inputs = [raw_tables(spark, input_dir)] if source == STATS_TABLE else []

    def run_stream():
        return start(
            warehouse, stream_input(spark, input_dir, source, 1), *static_inputs
        ).finish()

    assert_matches_sql(run_stream(), input_dir, expected)
    append_parquet_file(input_dir, source, shuffled_rows[1::3])
    append_parquet_file(input_dir, source, shuffled_rows[2::3])
    for fail_after_write in (False, True):
        with stop_at_write(stopped_at, fail_after_write):
            run_stream()
    assert_matches_sql(run_stream(), input_dir, expected)


def test_processing_time_trigger_updates_output_after_each_batch(
    spark, warehouse, tmp_path
):
    input_dir = write_input_tables(tmp_path / "input", {STATS_TABLE: stat_rows(1, 300)})
    stats_df = stream_input(spark, input_dir, STATS_TABLE)
    raw = raw_tables(spark, input_dir)
    stream = start_stat_tiers(warehouse, stats_df, raw, interval="100 milliseconds")
    try:
        stream.query.processAllAvailable()
        assert collect_row_counts(stream.read(), "hp", "stat_tier") == {
            (300, "D - Weak"): 1
        }
        append_parquet_file(input_dir, STATS_TABLE, stat_rows(1, 100, 200))
        stream.query.processAllAvailable()
        assert collect_row_counts(stream.read(), "hp", "stat_tier") == {
            (300, "S - Top tier"): 1
        }
    finally:
        stream.query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_scratch_dirs_are_cleaned_up_after_each_batch(spark, warehouse, tmp_path):
    for creature_id in range(4):
        append_parquet_file(tmp_path / "input", STATS_TABLE, stat_rows(creature_id, 50))
    initial_dirs = list_scratch_dirs(spark)
    batch_metrics = []

    def write_batch(batch_df, batch_id):
        batch_metrics.append(
            (
                materialize(batch_df).count(),
                len(list_scratch_dirs(spark) - initial_dirs),
            )
        )

    stats_df = stream_input(spark, str(tmp_path / "input"), STATS_TABLE, 1)
    start_stream(warehouse, "trial", stats_df, write_batch).awaitTermination()
    assert batch_metrics == [(1, 1)] * 4 and list_scratch_dirs(spark) == initial_dirs
