from collections import defaultdict

import pytest

from bestiary.plans.models import marts, pivots, queries
from bestiary.plans.models.catalog import MODELS
from bestiary.plans.models.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from bestiary.plans.models.staging import build_staging_models, read_staged_input
from tests.catalogues import rows, make_worked_example
from tests.support import (
    collect_row_counts,
    get_physical_plan,
    make_raw_tables,
    run_sql,
    settings,
)


@pytest.fixture
def staging(spark):
    return build_staging_models(make_raw_tables(spark, make_worked_example()))


def test_dim_creature_matches_worked_example(staging):
    columns = "creature_id forms_list primary_type secondary_type ability_1 ability_2 hidden_ability"
    assert set(
        collect_row_counts(
            marts.dim_creature(staging), *columns.split(), "stat_total", "stat_tier"
        )
    ) == {
        (
            1,
            None,
            "cinder",
            None,
            "amber",
            None,
            "swift-eddy",
            320,
            "C - Below average",
        ),
        (2, "z, a, a", "cinder", "rime", "wary", None, None, 420, "B - Balanced"),
        (3, "mega", "rime", None, None, "wary", None, 580, "S - Top tier"),
        (4, None, None, None, None, None, None, 90, "D - Weak"),
        (5, None, None, None, None, None, None, None, "D - Weak"),
    }


def test_dim_effort_value_keeps_zero_yields_and_creatures_without_species(staging):
    row_counts = collect_row_counts(marts.dim_effort_value(staging), "creature_id")
    assert row_counts == {(1,): 7, (2,): 6, (3,): 6, (4,): 1, (6,): 1}


def test_every_model_and_column_has_description(spark, staging):
    tables = {**make_raw_tables(spark, make_worked_example()), **staging}
    assert MODELS.keys() <= MODEL_DESCRIPTIONS.keys()
    columns = {
        column for model in MODELS.values() for column in model.rows(tables).columns
    }
    assert columns == COLUMN_DESCRIPTIONS.keys()


def test_dim_creature_scans_each_table_once_and_joins_rollups_without_extra_shuffles(
    spark, small_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(
            marts.dim_creature(read_staged_input(spark, small_dir))
        )
    # One scan per non-lookup table. Lookups are collected up front and inlined as literals.
    assert plan.count("FileScan") == 6
    assert "SortAggregate" not in plan
    # One shuffle each for creatures and the stat, type and ability rollups; two for the form lists.
    assert plan.count("Exchange hashpartitioning(creature_id") == 6
    assert "In(stat_id, [1,2,3,4,5,6])" in plan
    assert "effort" not in plan


def test_ability_column_names_are_unique_with_dirty_lookup_data(spark):
    abilities = [
        (1, "Wary-Eddy "),
        (2, "a-b"),
        (3, "A b"),
        (4, None),
        (-5, "森"),
        (6, "m"),
        (6, "z"),
    ]
    raw = make_raw_tables(
        spark, {"raw_abilities": rows("id identifier", *abilities, (None, "lost"))}
    )
    assert list(
        pivots.get_ability_columns(build_staging_models(raw)["stg_abilities"]).items()
    ) == [
        ("ability___minus5", -5),
        ("ability_wary_eddy", 1),
        ("ability_a_b__2", 2),
        ("ability_a_b__3", 3),
        ("ability___4", 4),
        ("ability_z", 6),
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir"])
def test_ability_matrix_matches_bridge_table_slots(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    columns = pivots.get_ability_columns(
        read_staged_input(spark, data_dir)["stg_abilities"]
    )
    expected = defaultdict(dict)
    for bridge_row in run_sql(
        data_dir, "FROM raw_creature_abilities ORDER BY slot"
    ).to_pylist():
        slot_by_ability = expected[bridge_row["creature_id"]]
        if (
            bridge_row["slot"] is not None
            and bridge_row["ability_id"] in columns.values()
        ):
            slot_by_ability[bridge_row["ability_id"]] = bridge_row["slot"]

    matrix = queries.pivot_ability_matrix(spark, data_dir).toArrow().to_pylist()
    assert len(matrix) == len(expected)
    for row in matrix:
        actual = {columns[name]: row[name] for name in columns if row[name] is not None}
        assert actual == expected[row["creature_id"]]


def test_dim_creature_uses_only_core_stats_from_large_lookup(spark):
    with settings(spark, {"spark.sql.pivotMaxValues": "6"}):
        mart_df = marts.dim_creature(
            build_staging_models(make_raw_tables(spark, make_worked_example()))
        )
        assert collect_row_counts(mart_df.filter("creature_id = 3"), "stat_total") == {
            (580,): 1
        }
