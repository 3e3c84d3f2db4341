import pytest

from bestiary.operators.sketches import estimate_distinct_counts, find_heavy_hitters


def test_distinct_count_estimates_are_within_tolerance(spark):
    df = spark.range(300_000).selectExpr("id", "id % 3 AS few", "bigint(NULL) AS none")
    rows = estimate_distinct_counts("t", df, df.columns).collect()
    assert {
        row.column_name: (row.non_null_rows, row.distinct_estimate) for row in rows
    } == {
        "id": (300_000, pytest.approx(300_000, rel=0.03)),
        "few": (300_000, 3),
        "none": (0, 0),
    }


def test_finds_only_heavy_hitters_in_column_with_many_nulls(spark):
    value_expr = """CASE WHEN id % 2 = 1 THEN NULL WHEN id < 100000 THEN -1 WHEN id < 104000 THEN -2
                    WHEN id < 105900 THEN -3 ELSE id END AS value"""
    df = spark.range(400_000).selectExpr(value_expr).repartition(6)
    rows = find_heavy_hitters("t", df, ["value"], share=0.01).collect()
    assert {row.non_null_rows for row in rows} == {200_000}
    estimates = {row.key_value: row.estimated_rows for row in rows}
    assert estimates == pytest.approx({-1: 50_000, -2: 2_000}, abs=200_000 * 0.01 / 8)
