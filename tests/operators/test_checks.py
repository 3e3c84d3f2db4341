from collections import defaultdict

import pytest

from bestiary.operators.check_report import failing_values, run_checks
from bestiary.operators.checks import (
    AcceptedRange,
    AcceptedValues,
    NotNull,
    Reconciliation,
    Relationships,
    Unique,
    UniqueCombination,
)
from bestiary.operators.frames import create_literal_df
from bestiary.operators.violations import find_orphan_rows
from tests.support import collect_row_counts, get_physical_plan, settings

EXPECTED_FAILURE_COUNTS = {
    NotNull("child", "parent_id"): 2,
    NotNull("child", "amount"): 1,
    NotNull("child", "pointer"): 1,
    Unique("child", "parent_id"): 2,
    Unique("child", "pointer"): 0,
    Unique("parent", "id"): 1,
    UniqueCombination("child", "parent_id,amount"): 2,
    AcceptedValues("child", "parent_id", (1, 2)): 1,
    AcceptedRange("child", "amount", 100, 800, severity="warn"): 3,
    AcceptedRange("parent", "id", least=2): 2,
    Relationships("child", "parent_id", "parent", "id"): 2,
    Relationships("child", "pointer", "parent", "id"): 3,
    Reconciliation("child", "parent_id", "parent", "id"): 4,
}


@pytest.fixture
def tables(spark):
    child_rows = [
        (1, "1", 100),
        (1, " 001", 100),
        (9, "9", None),
        (9, "1.0", 99),
        (None, "n/a", 801),
        (None, None, 801),
    ]
    return {
        "parent": create_literal_df(
            spark, [(1,), (1,), (5,), (None,), (None,)], "id bigint"
        ),
        "child": create_literal_df(
            spark, child_rows, "parent_id bigint, pointer string, amount bigint"
        ),
    }


def test_report_counts_failures_without_sort_merge_join(tables):
    report_df = run_checks(tables, list(EXPECTED_FAILURE_COUNTS))
    assert "SortMergeJoin" not in get_physical_plan(report_df)
    status_by_severity = {"error": "fail", "warn": "warn"}
    assert collect_row_counts(report_df) == {
        (
            *check.label,
            check.severity,
            count,
            status_by_severity[check.severity] if count else "pass",
        ): 1
        for check, count in EXPECTED_FAILURE_COUNTS.items()
    }


@pytest.mark.parametrize(
    "check", EXPECTED_FAILURE_COUNTS, ids=lambda check: "-".join(check.label)
)
def test_violation_count_matches_report(tables, check):
    assert check.violations(tables).count() == EXPECTED_FAILURE_COUNTS[check]


def test_every_check_passes_on_empty_tables(tables):
    report_df = run_checks(
        {name: df.limit(0) for name, df in tables.items()},
        list(EXPECTED_FAILURE_COUNTS),
    )
    assert collect_row_counts(report_df, "failures", "status") == {
        (0, "pass"): len(EXPECTED_FAILURE_COUNTS)
    }


def test_rejects_unknown_severity():
    with pytest.raises(ValueError, match="Severity"):
        NotNull("child", "amount", severity="fatal")


def test_rejects_checks_with_duplicate_labels(tables):
    range_checks = [
        AcceptedRange("child", "amount", min_value) for min_value in (0, 100)
    ]
    with pytest.raises(ValueError, match="cannot tell apart"):
        run_checks(tables, range_checks)


def test_failing_values_account_for_all_failures(tables):
    value_counts = defaultdict(dict)
    for *label, _, value, failures in failing_values(
        tables, list(EXPECTED_FAILURE_COUNTS)
    ).collect():
        value_counts[tuple(label)][value] = failures
    assert {
        check: sum(value_counts[check.label].values())
        for check in EXPECTED_FAILURE_COUNTS
    } == EXPECTED_FAILURE_COUNTS
    assert value_counts["child", "accepted_range", "amount"] == {"99": 1, "801": 2}
    assert value_counts["child", "relationships", "pointer"] == {
        "9": 1,
        "1.0": 1,
        "n/a": 1,
    }
    assert value_counts["child", "unique_combination", "parent_id,amount"] == {
        "1,100": 1,
        "null,801": 1,
    }


def test_find_orphan_rows_avoids_sort_with_large_parent_table(spark):
    child_df = spark.range(40_000).selectExpr(
        "id % 20002 AS parent_id", "id AS child_id"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}):
        orphans_df = find_orphan_rows(child_df, "parent_id", spark.range(20_000), "id")
        assert "Sort" not in get_physical_plan(orphans_df)
        assert collect_row_counts(orphans_df) == {
            (20_000, 20_000): 1,
            (20_001, 20_001): 1,
        }


def test_violations_handle_null_malformed_and_duplicate_keys_with_large_parent(
    as_if_large, tables
):
    for check in (
        check for check in EXPECTED_FAILURE_COUNTS if isinstance(check, Relationships)
    ):
        violations_df = check.violations(tables)
        assert violations_df.columns == tables["child"].columns
        assert violations_df.count() == EXPECTED_FAILURE_COUNTS[check]
