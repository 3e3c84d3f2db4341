"""Compare query results with hand-computed expected rows. The delivery lines are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from bestiary.functions.casts import utc_date
from bestiary.queries import all_queries
from tests.catalogues import make_revision, rows, stat_rows, make_worked_example
from tests.support import collect_row_counts, write_input_tables

SORTED_CORE_STATS = (
    "attack",
    "defense",
    "hp",
    "special-attack",
    "special-defense",
    "speed",
)

EXPECTED = {
    "reconcile_missing_effort": [(5, "gamma-bare")],
    "reconcile_stat_totals": [(4, 90, 90, 5, 0), (6, 25, 15, 5, 1)],
    "check_accepted_range": [(4, "gamma", 90, "below")],
    "mart_row_accounting": [
        ("raw_creature", "used", 5),
        ("raw_creature", "no_species", 1),
        ("raw_creature_species", "used", 3),
        ("raw_creature_forms", "used", 4),
        ("raw_creature_forms", "ignored", 2),
        ("raw_creature_stats", "used", 19),
        ("raw_creature_stats", "ignored", 1),
        ("raw_creature_stats", "no_creature", 2),
        ("raw_creature_types", "used", 4),
        ("raw_creature_types", "ignored", 1),
        ("raw_creature_types", "no_lookup", 1),
        ("raw_creature_abilities", "used", 5),
    ],
    "variant_stat_gain": [(2, 3, 2, 160, True, True), (3, 5, 4, None, False, False)],
    "evolution_stat_gain": [(2, 1, "B - Balanced", "C - Below average", 100)],
    "effort_yield_summary": [
        (
            1,
            7,
            "accuracy",
            ", ".join(f"1 {stat}" for stat in ("accuracy", *SORTED_CORE_STATS)),
        ),
        (2, 0, None, None),
        (3, 18, "attack", ", ".join(f"3 {stat}" for stat in SORTED_CORE_STATS)),
        (4, 1, "hp", "1 hp"),
        (6, 2, "hp", "2 hp"),
    ],
    "check_default_variant": [
        ("raw_creature", creature_id, n_forms, 0)
        for creature_id, n_forms in {1: 1, 2: 4, 3: 1, 4: 0, 5: 0, 6: 0}.items()
    ],
    "export_diff": [
        ("raw_creature", 2, None, "changed", 3),
        ("raw_creature", 7, None, "new", 4),
        ("raw_creature_stats", 4, 1, "changed", 6),
    ],
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    tables = make_worked_example()
    tables["raw_creature_stats"] += stat_rows(6, 15, effort=2)
    tables["stat_revisions"] = [
        make_revision(1, 4, 1, 94, day=10),
        make_revision(2, 4, 1, 95, day=10, received_day=70),
        make_revision(3, 4, 1, 0, day=50, delete=True),
        *[make_revision(4, 6, 1, 20, day=5)] * 2,
    ]
    tables["export_lines"] = rows(
        "line_id file_name line_text",
        (1, "creature.csv", "1,misspelt,1,,,,,1"),
        (2, "creature.csv", "1,alpha,1,,,,,1"),
        (3, "creature.csv", "2,beta,2,,,,,0"),
        (4, "creature.csv", "7,new,1,,,,,0"),
        (5, "creature.csv", ",keyless,1,,,,,0"),
        (6, "creature_stats.csv", "4,1,91,1"),
        (7, "creature_stats.csv", "6,1,15,2"),
    )
    return write_input_tables(tmp_path_factory.mktemp("example"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    assert collect_row_counts(all_queries()[name](spark, example_dir)) == Counter(
        EXPECTED[name]
    )


def test_stat_history_handles_updates_deletes_and_duplicate_revisions(
    spark, example_dir
):
    history_df = all_queries()["stat_history"](spark, example_dir).filter(
        "creature_id >= 4"
    )
    date_columns = [
        utc_date(col(name)).cast("string") for name in ("valid_from", "valid_to")
    ]
    assert collect_row_counts(
        history_df, "creature_id", *date_columns, "base_stat", "revision_id"
    ) == {
        (4, None, "2025-01-11", 90, None): 1,
        (4, "2025-01-11", "2025-02-20", 95, 2): 1,
        (6, None, "2025-01-06", 15, None): 1,
        (6, "2025-01-06", None, 20, 4): 1,
    }


def test_as_of_mart_applies_revisions_effective_at_timestamp(spark, example_dir):
    mart_df = all_queries()["dim_creature_as_of"](
        spark, example_dir, "2025-01-11T00:00:00Z"
    )
    totals = dict(mart_df.select("creature_id", "stat_total").collect())
    assert totals == {1: 320, 2: 420, 3: 580, 4: 95, 5: None}


def test_as_of_mart_matches_base_mart_before_and_incremental_mart_after_all_revisions(
    spark, awkward_dir
):
    def run_query(name, *args):
        return collect_row_counts(
            all_queries()[name](spark, awkward_dir, *args).drop("previous_tier")
        )

    assert run_query("dim_creature_as_of", "2000-01-01T00:00:00Z") == run_query(
        "dim_creature"
    )
    assert run_query("dim_creature_as_of", "2100-01-01T00:00:00Z") == run_query(
        "dim_creature_incremental"
    )
