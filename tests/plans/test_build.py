import pytest

from bestiary.operators.checks import NotNull
from bestiary.plans.build.layers import build
from bestiary.plans.build.trial import compare_trial_build
from bestiary.sources.warehouse import DEFAULT, RAW, STAGING, Warehouse
from tests.catalogues import make_valid_tables, make_worked_example
from tests.support import collect_row_counts, delivery, make_raw_tables, stop_at_write

PIVOT_MODEL = "int_creature_stats_pivoted"


def test_ungated_build_writes_all_models_and_reports_failures(spark, warehouse, caplog):
    result = build(warehouse, make_raw_tables(spark, make_worked_example()))
    assert collect_row_counts(result.checks, "status") == {
        ("pass",): 68,
        ("warn",): 1,
        ("fail",): 9,
    }
    assert len(result.problems) == 9
    assert collect_row_counts(spark.table("audit.check_report")) == collect_row_counts(
        result.checks
    )
    assert "accepted_range on stat_total has 1 failures" in caplog.text
    assert len(warehouse.tables(STAGING)) == 9
    assert spark.table("stg.stg_creature").count() == 6
    assert spark.table("dim_creature").count() == 5
    assert spark.catalog.getTable(PIVOT_MODEL).tableType == "VIEW"


def test_gated_build_keeps_existing_mart_until_input_is_fixed(spark, warehouse):
    warehouse.replace(DEFAULT, "dim_creature", spark.range(7))
    invalid_tables = make_valid_tables()
    invalid_tables["raw_creature_types"][0]["slot"] = 5
    invalid_tables["raw_abilities"] *= 2

    result = build(warehouse, make_raw_tables(spark, invalid_tables), gated=True)
    skipped_df = result.report.filter("status = 'skipped'")
    assert set(
        collect_row_counts(skipped_df, "model_name", "blocking_checks", "row_count")
    ) == {
        ("stg_abilities", 1, None),
        ("dim_creature", 2, None),
    }
    assert collect_row_counts(result.checks, "status") == {
        ("pass",): 66,
        ("fail",): 2,
        ("skipped",): 10,
    }
    assert warehouse.read(DEFAULT, "dim_creature").count() == 7

    rebuild_result = build(
        warehouse, make_raw_tables(spark, make_valid_tables()), gated=True
    )
    assert collect_row_counts(rebuild_result.checks, "status") == {
        ("pass",): 77,
        ("warn",): 1,
    }
    assert not rebuild_result.problems
    assert warehouse.read(DEFAULT, "dim_creature").count() == 2


def test_targeted_build_uses_only_required_tables_and_recovers_from_interruption(
    spark, warehouse
):
    raw_tables = make_raw_tables(spark, make_valid_tables())
    required_tables = {
        name: raw_tables[name]
        for name in ("raw_creature", "raw_creature_stats", "raw_stats")
    }
    with stop_at_write("stg_stats"):
        build(warehouse, required_tables, targets=["dim_effort_value"], checks=[])
    build(warehouse, required_tables, targets=["dim_effort_value"], checks=[])
    assert list(warehouse.tables(STAGING)) == [
        "stg_creature",
        "stg_creature_stats",
        "stg_stats",
    ]
    assert {name: df.count() for name, df in warehouse.tables(DEFAULT).items()} == {
        "dim_effort_value": 12
    }


def test_pivot_view_uses_lookup_columns_and_supports_custom_checks(spark, warehouse):
    tables = make_valid_tables()
    tables["raw_stats"] = [*tables["raw_stats"], {"id": 0, "identifier": "sheer-luck"}]
    checks = [NotNull(PIVOT_MODEL, "sheer_luck", severity="warn")]
    result = build(
        warehouse, make_raw_tables(spark, tables), targets=[PIVOT_MODEL], checks=checks
    )
    assert spark.table(PIVOT_MODEL).columns[:3] == ["creature_id", "sheer_luck", "hp"]
    assert collect_row_counts(result.checks, "failures", "status") == {(2, "warn"): 1}


def test_rejects_unknown_model(warehouse):
    with pytest.raises(ValueError, match="dim_typo"):
        build(warehouse, {}, targets=["dim_typo"])


def test_trial_build_is_isolated_from_current_warehouse(spark, warehouse, tmp_path):
    warehouse.replace_all(RAW, make_raw_tables(spark, make_valid_tables()))
    schema_names = {RAW: "t_raw", STAGING: "t_stg", DEFAULT: "t"}
    trial_warehouse = Warehouse(spark, str(tmp_path / "trial"), schema_names)
    batch = delivery(spark, creature_stats=["2,1,90,"])
    changed_df = compare_trial_build(warehouse, trial_warehouse, batch).filter(
        "trend <> 'same'"
    )
    assert set(collect_row_counts(changed_df, "column_name", "trend")) == {
        ("stat_total", "better"),
        ("effort_value", "worse"),
    }
    for schema, hp in (("default", 10), ("t", 90)):
        assert set(
            collect_row_counts(
                spark.table(f"{schema}.int_creature_stats_pivoted"), "hp"
            )
        ) == {(60,), (hp,)}
    with pytest.raises(ValueError, match="of its own"):
        compare_trial_build(
            warehouse, Warehouse(spark, trial_warehouse.root, {DEFAULT: "t"}), batch
        )
