"""Tests for the optimizations that reduce file and shuffle sizes in a build."""

import pyarrow.parquet as pq
from pyspark.sql.functions import input_file_name

from bestiary.operators import check_report
from bestiary.operators.checks import NotNull, Relationships, Unique, UniqueCombination
from bestiary.operators.frames import create_literal_df
from bestiary.operators.merge import upsert_rows
from bestiary.plans.build import trial
from bestiary.sources.warehouse import RAW
from tests.support import collect_row_counts, get_physical_plan


def test_creature_rows_are_colocated_in_one_compressed_file_unless_skewed(
    spark, warehouse, as_if_large
):
    stats_df = spark.range(1500, numPartitions=3).selectExpr(
        "if(id % 5 = 0, 0, nullif(id % 500, 7)) AS creature_id", "id div 500 AS stat_id"
    )
    trial.store_raw_layer(warehouse, {"raw_creature_stats": stats_df})
    stored_df = warehouse.read(RAW, "raw_creature_stats")
    assert collect_row_counts(stored_df) == collect_row_counts(stats_df)

    creature_files_df = stored_df.select("creature_id", input_file_name()).distinct()
    assert collect_row_counts(
        creature_files_df.groupBy("creature_id").count().filter("count > 1")
    ) == {(0, 3): 1}
    for file in stored_df.inputFiles():
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"


def test_unique_combination_counts_common_and_rare_slots_without_shuffling_by_slot(
    spark, monkeypatch
):
    monkeypatch.setattr(check_report, "SAMPLE_FRACTION", 1.0)
    pairs = [(owner, slot) for owner in (None, 1, 2) for slot in (None, *range(-1, 11))]
    duplicates = [*pairs[::2], (1, None), (2, 9)]
    tables = {
        "slots": create_literal_df(
            spark, pairs + duplicates, "owner bigint, slot bigint"
        )
    }
    checks = [UniqueCombination("slots", "owner,slot")]

    report_df = check_report.run_checks(tables, checks)
    shuffles = [
        line
        for line in get_physical_plan(report_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert shuffles and not any("value_1" in line for line in shuffles)
    assert report_df.first().failures == len(set(duplicates))
    expected = {
        (f"{owner},{slot}".replace("None", "null"), 1): 1 for owner, slot in duplicates
    }
    assert (
        collect_row_counts(
            check_report.failing_values(tables, checks), "value", "failures"
        )
        == expected
    )


def test_adjacent_ids_are_counted_separately(spark):
    ids = [None, -(2**63), *range(-5, 6), 2**63 - 1]
    tables = {
        "child": create_literal_df(
            spark, [(key,) for key in ids + ids[::3]], "id bigint"
        ),
        "parent": create_literal_df(spark, [(key,) for key in ids[1::2]], "id bigint"),
    }
    checks = [NotNull("child", "id"), Unique("child", "id")]
    checks.append(Relationships("child", "id", "parent", "id"))
    expected = [
        ("not_null", None, 2),
        *(("unique", str(key), 1) for key in ids[3::3]),
        *(("relationships", str(key), 1 + (key in ids[::3])) for key in ids[2::2]),
    ]
    actual = collect_row_counts(
        check_report.failing_values(tables, checks), "check_kind", "value", "failures"
    )
    assert actual == dict.fromkeys(expected, 1)


def test_large_bitmask_upsert_replaces_only_matching_keys(spark, as_if_large):
    slots = (None, -(2**63), -65, -64, -1, 0, 1, 31, 32, 63, 64, 65, 2**63 - 1)
    keys = [(owner, slot) for owner in (None, 1, 2) for slot in slots]
    schema = "owner bigint, slot bigint, value string"
    key_columns = ["owner", "slot"]
    target_df = create_literal_df(
        spark, [(*pair, "old") for pair in [*keys, *keys, (3, 1)]], schema
    )
    updates_df = create_literal_df(
        spark, [(*pair, "new") for pair in [*keys[::2], (4, 1)]], schema
    )

    result_df = upsert_rows(target_df, updates_df, key_columns)
    assert "_mask" in get_physical_plan(result_df)
    assert collect_row_counts(result_df) == collect_row_counts(
        target_df.join(updates_df, key_columns, "left_anti").union(updates_df)
    )
