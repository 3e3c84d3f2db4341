"""All delivery lines in this module, including the malformed ones, are synthetic test data."""

from bestiary.plans.changes.deliveries import upsert_delivery
from bestiary.plans.changes.incremental import MART_TABLE, IncrementalMart
from bestiary.plans.changes.preview import mart_impact
from bestiary.plans.changes.revisions import merge_revisions
from bestiary.plans.changes.sql import DIM_CREATURE_INCREMENTAL
from bestiary.sources import stored_table
from bestiary.sources.inputs import raw_tables, read_input
from bestiary.sources.schemas import RAW_TABLES
from bestiary.sources.warehouse import DEFAULT, QUARANTINE, RAW
from tests.catalogues import make_revision, rows, make_valid_tables, stat_rows
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    delivery,
    make_raw_tables,
    stop_at_write,
    table,
)


def test_delivery_upsert_is_idempotent(spark, warehouse):
    existing_rows = rows(
        "id identifier", (1, "old"), (1, "older"), (3, "kept"), (None, "kept")
    )
    creatures_df = table(spark, "raw_creature", existing_rows)
    records = ["1,wrong,,,,,,", "1,new,,,,,,", "2,,,,,,,", ",x,,,,,,", "3,y"]
    lines_df = delivery(spark, creature=records)
    for _ in range(2):
        merged_df = upsert_delivery(
            warehouse, lines_df, RAW_TABLES["raw_creature"], creatures_df
        )
        expected = [(1, "new"), (2, None), (3, "kept"), (None, "kept")]
        assert collect_row_counts(merged_df, "id", "identifier") == dict.fromkeys(
            expected, 1
        )
    assert warehouse.read(RAW, "raw_creature").schema == creatures_df.schema
    quarantine_df = warehouse.read(QUARANTINE, "raw_creature_lines")
    assert collect_row_counts(quarantine_df, "line_id", "reason") == {
        (4, "null_key"): 1,
        (5, "broken"): 1,
    }


def test_late_arriving_revision_does_not_overwrite_newer_delete_or_update(
    spark, warehouse
):
    stats_df = table(spark, "raw_creature_stats", stat_rows(1, 10, 20, 30))
    newer = [
        make_revision(5, 1, 1, 0, day=9, delete=True),
        make_revision(6, 1, 2, 22, day=9),
    ]
    older = [make_revision(7, 1, 1, 11, day=2), make_revision(4, 1, 2, 21, day=9)]

    def merge(batch):
        revisions_df = table(
            spark, "stat_revisions", [*batch, make_revision(8, None, 1, 1, day=1)]
        )
        return collect_row_counts(
            merge_revisions(warehouse, revisions_df, stats_df),
            "stat_id",
            "base_stat",
            "revision_id",
        )

    with stop_at_write("raw_creature_stats"):
        merge(newer)
    assert merge(newer) == merge(older) == {(2, 22, 6): 1, (3, 30, None): 1}
    assert warehouse.read(QUARANTINE, "stat_revisions").count() == 1
    assert warehouse.read(RAW, "raw_creature_stats").schema == stats_df.schema


def test_incremental_mart_resumes_and_writes_only_affected_creatures(spark, warehouse):
    raw = make_raw_tables(spark, make_valid_tables())
    january = [make_revision(1, 1, 1, 300, day=20)]
    february = [make_revision(2, 1, 1, 5, day=3, received_day=40)]
    february_deletes = [
        make_revision(10 + n, 2, n, 0, day=45, delete=True) for n in range(1, 7)
    ]

    def refresh_mart(revisions):
        mart = IncrementalMart(warehouse, raw)
        mart.catch_up(table(spark, "stat_revisions", revisions))
        return collect_row_counts(
            mart.read(), "creature_id", "hp", "stat_total", "stat_tier", "previous_tier"
        )

    def count_rows_per_folder():
        folders = warehouse.table(DEFAULT, MART_TABLE).live_folders()
        return [spark.read.parquet(folder).count() for folder in folders]

    after_january = refresh_mart(january)
    with stop_at_write(MART_TABLE):
        refresh_mart(january + february)
    assert refresh_mart(january + february) == after_january
    for _ in range(2):
        assert refresh_mart(january + february + february_deletes) == {
            (1, 300, 600, "S - Top tier", "C - Below average"): 1,
            (2, None, None, "D - Weak", "D - Weak"): 1,
        }
        assert count_rows_per_folder() == [2, 1, 1, 2]


def test_out_of_order_batches_apply_without_raw_creature_stats(
    spark, warehouse, awkward_dir, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_LIVE_FOLDERS", 2)
    raw = raw_tables(spark, awkward_dir)
    revisions_df = read_input(spark, awkward_dir, "stat_revisions")
    IncrementalMart(warehouse, raw).catch_up(revisions_df.limit(0))
    mart = IncrementalMart(warehouse, {"raw_stats": raw["raw_stats"]})
    for bucket in (2, 0, 2, 1):
        mart.apply(
            revisions_df.filter(revisions_df.revision_id % 3 == bucket),
            f"part-{bucket}",
        )
    assert_matches_sql(mart.read(), awkward_dir, DIM_CREATURE_INCREMENTAL)


def test_monthly_batches_split_at_midnight_utc_across_year_boundary(spark, warehouse):
    revisions = [make_revision(1, 1, 1, 7, day=-1e-9), make_revision(2, 2, 1, 8, day=0)]
    mart = IncrementalMart(warehouse, make_raw_tables(spark, make_valid_tables()))
    mart.catch_up(table(spark, "stat_revisions", revisions))
    batch_dirs = warehouse.table(DEFAULT, MART_TABLE).live_folders()[1:]
    assert [
        collect_row_counts(spark.read.parquet(path), "hp") for path in batch_dirs
    ] == [{(7,): 1}, {(8,): 1}]


def test_batches_with_same_month_and_size_are_each_applied_exactly_once(
    spark, warehouse
):
    first = make_revision(1, 1, 1, 300, day=3)
    second = make_revision(2, 2, 1, 500, day=4)
    mart = IncrementalMart(warehouse, make_raw_tables(spark, make_valid_tables()))
    for revision in (first, second, first, second):
        mart.catch_up(table(spark, "stat_revisions", [revision]))
    assert collect_row_counts(mart.read(), "creature_id", "hp") == {
        (1, 300): 1,
        (2, 500): 1,
    }
    assert len(warehouse.table(DEFAULT, MART_TABLE).live_folders()) == 3


def test_mart_impact_of_reassigned_form_includes_previous_creature(spark):
    forms = rows("id form_identifier creature_id", (1, "winter", 1))
    raw = make_raw_tables(spark, {**make_valid_tables(), "raw_creature_forms": forms})
    lines_df = delivery(
        spark, creature_forms=["1,,winter,2,,,,,,"], creature_types=["2,1,1"]
    )
    assert set(
        collect_row_counts(
            mart_impact(lines_df, raw), "creature_id", "forms_list", "row_change"
        )
    ) == {
        (1, "winter", -1),
        (1, None, 1),
        (2, None, -1),
        (2, "winter", 1),
    }
