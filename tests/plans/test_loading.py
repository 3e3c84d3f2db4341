"""All delivery lines in this module, including the malformed ones, are synthetic test data."""

import pytest

from bestiary.plans.ingest.full_export import export_raw_layer, reload_raw_layer
from bestiary.plans.ingest.loader import audit_raw_layer, load_raw_layer
from bestiary.plans.ingest.tolerant import REJECTED_LINES, load_with_quarantine
from bestiary.plans.job_result import JobFailed
from bestiary.sources.warehouse import QUARANTINE, RAW
from tests.catalogues import make_valid_tables
from tests.support import collect_row_counts, delivery, make_raw_tables, stop_at_write

LOOKUP_FILES = ["stats.csv", "types.csv", "abilities.csv"]


def collect_statuses(result):
    return [row.status for row in result.report.collect()]


def test_infers_types_but_keeps_reference_columns_as_strings(spark, warehouse):
    lines_df = delivery(
        spark,
        creature=["1,a,1,4,12.5,,1,1", '"2",b\r,1,n/a,3,,2,0'],
        creature_species=["1,a,1,007" + ",0" * 16],
    )
    result = load_raw_layer(
        warehouse, lines_df, ["creature.csv", "creature_species.csv"]
    )
    result.raise_on_failure()
    creatures_df = spark.table("raw.raw_creature")
    assert set(
        collect_row_counts(
            creatures_df, "id", "identifier", "height", "weight", "base_experience"
        )
    ) == {
        (1, "a", "4", 12.5, None),
        (2, "b\r", "n/a", 3.0, None),
    }
    assert (
        spark.table("raw.raw_creature_species").first().evolves_from_species_id == "007"
    )


def test_malformed_file_aborts_load_and_leaves_tables_unchanged(spark, warehouse):
    load_raw_layer(
        warehouse, delivery(spark, types=["1,old,1,1"], abilities=["1,old,1,1"])
    )
    lines_df = delivery(spark, types=["1,new,1,1", '2,"new'], abilities=["1,new,1,1"])
    result = load_raw_layer(warehouse, lines_df, LOOKUP_FILES, refresh=True)
    assert collect_statuses(result) == ["unavailable", "failed", "not_run"]
    assert {df.first().identifier for df in warehouse.tables(RAW).values()} == {"old"}
    with pytest.raises(JobFailed, match="types.csv: failed"):
        result.raise_on_failure()


def test_landed_file_is_reused_until_refresh_is_forced(spark, warehouse):
    def load(lines, refresh=False):
        result = load_raw_layer(
            warehouse, delivery(spark, types=lines), ["types.csv"], refresh
        )
        return collect_statuses(result), collect_row_counts(
            warehouse.read(RAW, "raw_types"), "identifier"
        )

    assert load(["1,first,1,1"]) == (["loaded"], {("first",): 1})
    assert load(["1,second,1,1"]) == (["loaded"], {("first",): 1})
    assert load(["1,second,1,1"], refresh=True) == (["loaded"], {("second",): 1})
    assert load([], refresh=True) == (["unavailable"], {("second",): 1})


def test_landing_preserves_leading_byte_order_mark(spark, warehouse):
    load_raw_layer(warehouse, delivery(spark, types=["\ufeff1,a,1,1"]), ["types.csv"])
    assert collect_row_counts(warehouse.read(RAW, "raw_types"), "id") == {
        ("\ufeff1",): 1
    }


def test_rerun_after_interruption_does_not_duplicate_rows(spark, warehouse):
    lines_df = delivery(spark, types=["1,a,1,1"] * 2, abilities=["1,b,1,1"])
    with stop_at_write("raw_abilities"):
        load_raw_layer(warehouse, lines_df)
    load_raw_layer(warehouse, lines_df)
    row_counts = {name: df.count() for name, df in warehouse.tables(RAW).items()}
    assert row_counts == {"raw_types": 2, "raw_abilities": 1}


def test_unknown_file_name_is_rejected_before_any_write(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="Types.csv"):
        load_raw_layer(
            warehouse, delivery(spark, types=["1,a,1,1"]), ["types.csv", "Types.csv"]
        )
    assert not any(tmp_path.iterdir())


def test_audit_is_read_only_and_fails_only_on_missing_tables(
    spark, warehouse, tmp_path
):
    assert len(audit_raw_layer(warehouse).problems) == 9
    assert not any(tmp_path.iterdir())
    warehouse.replace(RAW, "raw_types", spark.range(0))
    result = audit_raw_layer(warehouse, ["types.csv"])
    assert not result.problems
    assert collect_row_counts(result.report) == {
        ("types.csv", "raw_types", False, True, 0, True): 1
    }


def test_load_with_quarantine_replaces_only_delivered_tables(spark, warehouse):
    warehouse.replace(RAW, "raw_stats", spark.range(4))
    lines_df = delivery(spark, types=["1,a,1,1", "x,b,1,1", "1,c", " "], calls=["1"])
    for _ in range(2):
        load_with_quarantine(warehouse, lines_df)
    row_counts = {name: df.count() for name, df in warehouse.tables(RAW).items()}
    assert row_counts == {"raw_stats": 4, "raw_types": 1}
    assert collect_row_counts(
        warehouse.read(QUARANTINE, REJECTED_LINES), "line_id", "reason"
    ) == {
        (2, "bad_integer"): 1,
        (3, "broken"): 1,
        (5, "unknown_file"): 1,
    }


def test_reload_fails_on_header_mismatch_and_leaves_table_unchanged(
    spark, warehouse, tmp_path
):
    export_raw_layer(
        spark, make_raw_tables(spark, make_valid_tables()), str(tmp_path / "export")
    )
    warehouse.replace(RAW, "raw_types", spark.range(4))
    (tmp_path / "export/types.csv/extra.csv").write_text(
        "id,label,generation_id,class\n1,a,1,1\n"
    )
    with pytest.raises(Exception, match="extra.csv"):
        reload_raw_layer(warehouse, str(tmp_path / "export"))
    assert warehouse.read(RAW, "raw_types").count() == 4
