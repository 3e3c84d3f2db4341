import pytest

from bestiary.operators.compare import compute_column_drift, diff_rows
from bestiary.operators.frames import create_literal_df
from tests.support import collect_row_counts


def numbers(spark, *rows):
    return create_literal_df(spark, rows, "a bigint, b bigint")


def drift_of(before_df, after_df, codes=()):
    drift_df = compute_column_drift(before_df, after_df, ["a", "b"], codes)
    return dict(drift_df.select("column_name", "drift").collect())


def test_diff_rows_handles_duplicates_and_nulls(spark):
    before_df = numbers(spark, (1, None), (1, None), (1, None), (2, 2), (None, None))
    after_df = numbers(spark, (1, None), (2, 3), (None, None))
    assert set(collect_row_counts(diff_rows(before_df, after_df))) == {
        (1, None, -2),
        (2, 2, -1),
        (2, 3, 1),
    }


def test_drift_detects_unit_change_and_ignores_row_count(spark):
    before_df = numbers(spark, *[(n, 100 + n) for n in range(20)] * 3)
    after_df = numbers(spark, *[(n, 1000 + 10 * n) for n in range(20)])
    assert drift_of(before_df, after_df) == pytest.approx({"a": 0, "b": 1})


def test_drift_detects_shift_within_one_order_of_magnitude(spark):
    assert drift_of(numbers(spark, (70, 130)), numbers(spark, (120, 250))) == {
        "a": 1,
        "b": 1,
    }


def test_adjacent_values_have_low_numeric_drift_but_high_categorical_drift(spark):
    before_df, after_df = (
        numbers(spark, *[(n, n) for n in range(start, 120, 2)]) for start in (100, 101)
    )
    assert drift_of(before_df, after_df, codes=["b"]) == pytest.approx(
        {"a": 0.1, "b": 1}
    )


def test_drift_buckets_nulls_and_extreme_values_separately(spark):
    before_df = numbers(spark, (1, -(2**63)), (1, 2**63 - 1))
    after_df = numbers(spark, (None, -(2**62) - 1), (1, -(2**63)))
    assert drift_of(before_df, after_df) == {"a": 0.5, "b": 0.5}


def test_drift_is_null_for_empty_table(spark):
    assert drift_of(numbers(spark, (1, 2)), numbers(spark)) == {"a": None, "b": None}
