"""Heavily duplicated keys on both sides of a join must not cause a row explosion.

Each non-lookup table holds many duplicates of one row. A naive join would produce billions of rows.
"""

import pytest

from bestiary.operators import frames
from bestiary.queries import all_queries
from bestiary.sources.schemas import NON_LOOKUP_TABLES
from tests.catalogues import make_valid_tables
from tests.support import collect_row_counts, write_input_tables

COPIES = 100_000

# Query name -> (column, expected value in the single result row).
EXPECTED = {
    "tier_distribution": ("creatures", COPIES**2),
    "type_pair_profile": ("median_total", 60.0 * COPIES),
    "top_creatures_by_type": ("place", 1),
    "dim_species": ("forms", 1),
    "pivot_stat_means": ("avg_hp", 60.0),
    "ability_usage": ("creatures", 1),
    "type_ability_affinity": ("lift", 1.0),
    "reconcile_effort_yields": ("effort_rows", COPIES**2),
    "primary_type_suggestion": ("suggested_type", "cinder"),
}


@pytest.fixture(scope="module")
def copies_dir(tmp_path_factory):
    tables = make_valid_tables()
    duplicated = {name: tables[name][:1] * COPIES for name in NON_LOOKUP_TABLES}
    return write_input_tables(tmp_path_factory.mktemp("copies"), tables | duplicated)


@pytest.mark.parametrize("name", EXPECTED)
def test_duplicates_are_counted_without_join_explosion(spark, copies_dir, name):
    column, value = EXPECTED[name]
    assert collect_row_counts(all_queries()[name](spark, copies_dir), column) == {
        (value,): 1
    }


@pytest.mark.parametrize(
    "name", ["mart_checks", "check_suite_report", "check_failing_values"]
)
def test_checks_weight_mart_rows_by_duplicate_count(spark, copies_dir, name):
    report_df = all_queries()[name](spark, copies_dir).filter(
        "relation LIKE 'dim%' AND failures > 0"
    )
    failures = dict(report_df.select("check_kind", "failures").collect())
    assert failures == {
        "accepted_range": COPIES**2,
        "unique": 1,
        "unique_combination": 1,
    }


def test_summaries_weight_mart_rows_by_duplicate_count(spark, copies_dir):
    quantiles_df = all_queries()["approx_stat_quantiles"](spark, copies_dir)
    assert collect_row_counts(quantiles_df, "value_count", "estimate") == {
        (COPIES**2, 60): 5,
        (COPIES**2, 60 * COPIES): 5,
    }
    dictionary_df = all_queries()["data_dictionary"](spark, copies_dir)
    filtered_df = dictionary_df.filter("column_name IN ('secondary_type', 'stat')")
    assert set(collect_row_counts(filtered_df, "row_count", "null_count")) == {
        (COPIES**2, COPIES**2),
        (COPIES**2, 0),
    }


@pytest.mark.parametrize("name", ["check_accepted_range", "reconcile_missing_effort"])
def test_violation_queries_avoid_join_explosion_on_valid_duplicates(
    spark, tmp_path, name
):
    tables = make_valid_tables()
    duplicated = {
        t: tables[t][:1] * COPIES for t in ("raw_creature", "raw_creature_species")
    }
    assert (
        all_queries()[name](
            spark, write_input_tables(tmp_path, tables | duplicated)
        ).collect()
        == []
    )


def test_keeps_one_row_and_quarantines_remaining_duplicates(
    spark, copies_dir, monkeypatch
):
    monkeypatch.setattr(frames, "COPIES_PER_TASK", 7_000)
    report_df = all_queries()["raw_quarantine"](spark, copies_dir)
    assert collect_row_counts(report_df, "outcome", "row_count") == {
        ("kept", 1): 6,
        ("repeat", COPIES - 1): 6,
    }
