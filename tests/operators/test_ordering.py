"""Test ordering and merge operators against plain Python, with one group spanning most range partitions."""

from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import desc

from bestiary.operators.frames import create_literal_df
from bestiary.operators.merge import latest_per_key, merge_layers, anti_join_keys
from bestiary.operators.ordering import (
    exact_medians,
    rank_descending,
    top_per_group,
    with_next_value,
)
from tests.support import collect_row_counts, get_physical_plan

pytestmark = pytest.mark.usefixtures("as_if_large")

random = Random(0)
ROWS = [
    (
        row_id,
        random.choice([1] * 6 + [None, 2, 3]),
        random.choice([None, *range(-30, 30)]),
    )
    for row_id in range(400)
]
NON_NULL_ROWS = [row for row in ROWS if row[2] is not None]


@pytest.fixture
def rows(spark):
    return create_literal_df(
        spark, [*ROWS, (400, 4, None)], "id bigint, key bigint, value bigint"
    )


def get_values_for_key(key):
    return [value for _, row_key, value in NON_NULL_ROWS if row_key == key]


def test_ties_share_a_rank(rows):
    values = [value for *_, value in NON_NULL_ROWS]
    expected = {
        (
            row_id,
            1 + sum(v > value for v in values),
            sum(v <= value for v in values) / len(values),
        )
        for row_id, _, value in NON_NULL_ROWS
    }
    ranked_df = rank_descending(rows, "value", "rank", "share")
    assert collect_row_counts(ranked_df, "id", "rank", "share") == dict.fromkeys(
        expected, 1
    )


def test_medians_are_exact(rows):
    expected = {key: median(get_values_for_key(key)) for key in (None, 1, 2, 3)}
    assert dict(exact_medians(rows, ["key"], "value", "median").collect()) == expected


def test_next_value_crosses_partition_boundaries(rows):
    distinct_df = rows.select("key", "value").filter("value IS NOT NULL").distinct()
    expected = {
        (
            key,
            value,
            min((v for v in get_values_for_key(key) if v > value), default=None),
        )
        for _, key, value in NON_NULL_ROWS
    }
    assert collect_row_counts(
        with_next_value(distinct_df, ["key"], "value", "next")
    ) == dict.fromkeys(expected, 1)


def test_top_per_group_limits_rows_before_shuffle(rows):
    top_df = top_per_group(rows, ["key"], [desc("value"), "id"], 3)
    assert "Partial" in get_physical_plan(top_df)
    top_rows = sorted(
        (-value, row_id) for row_id, key, value in NON_NULL_ROWS if key == 1
    )[:3]
    expected = {(rank, row_id) for rank, (_, row_id) in enumerate(top_rows, start=1)}
    assert set(collect_row_counts(top_df.filter("key = 1"), "place", "id")) == expected


def test_latest_per_key_returns_entire_latest_row(rows):
    expected = {
        key: (row_id, key, value) for row_id, key, value in [*ROWS, (400, 4, None)]
    }
    assert set(collect_row_counts(latest_per_key(rows, ["key"], ["id"]))) == set(
        expected.values()
    )


def test_anti_join_keeps_rows_with_null_keys(rows):
    unmatched_df = anti_join_keys(rows, rows.filter("key IS NULL OR key = 1"), ["key"])
    assert {key for (key,) in collect_row_counts(unmatched_df, "key")} == {
        None,
        2,
        3,
        4,
    }


def test_later_layer_overwrites_all_rows_with_matching_keys(spark):
    layers = (
        [(1, "old")] * 9 + [(2, "old"), (2, "old"), (None, "old"), (3, "old")],
        [(1, "new"), (1, "new"), (3, "new")],
        [(None, "last"), (3, "last"), (4, "last")],
    )
    merged_df = merge_layers(
        [create_literal_df(spark, rows, "key int, v string") for rows in layers],
        ["key"],
    )
    assert collect_row_counts(merged_df) == {
        (1, "new"): 2,
        (2, "old"): 2,
        (3, "last"): 1,
        (4, "last"): 1,
        (None, "last"): 1,
    }
