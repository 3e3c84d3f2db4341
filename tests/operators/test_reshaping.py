from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from bestiary.operators import frames
from bestiary.operators.frames import create_literal_df, repeat_rows, row_counts
from bestiary.operators.lists import concat_ordered_values
from bestiary.operators.pivot import pivot, pivot_by_lookup, pivot_names, sparse_pivot
from bestiary.operators.projection import stage
from tests.catalogues import EDGE_CASE_TEXTS
from tests.support import collect_row_counts, get_physical_plan, settings

LOOKUP = [(3, "un-used"), (2, "b.c d"), (1, "a"), (1, "a")]


@pytest.fixture
def long_rows(spark):
    rows = [(7, 1, 5), (7, 1, 6), (7, 2, None), (8, 99, 1), (8, None, 1), (None, 2, 4)]
    return create_literal_df(spark, rows, "key bigint, kind bigint, value bigint")


def pivot_rows(df, lookup, **options):
    lookup_df = create_literal_df(df.sparkSession, lookup, "id bigint, name string")
    return pivot_by_lookup(
        df, "key", "kind", "value", lookup_df, "id", "name", **options
    )


def test_pivot_uses_lookup_columns_and_returns_one_row_per_key(long_rows):
    wide_df = pivot_rows(long_rows, LOOKUP)
    assert wide_df.columns == ["key", "a", "b.c d", "un_used"]
    assert get_physical_plan(wide_df).count("Exchange") == 1
    assert set(collect_row_counts(wide_df)) == {
        (7, 6, None, None),
        (8, None, None, None),
        (None, None, 4, None),
    }


def test_count_pivot_applies_prefix_and_fills_empty_cells_with_zero(long_rows):
    wide_df = pivot_rows(long_rows, LOOKUP, aggregate="count", prefix="n_")
    assert set(collect_row_counts(wide_df, "key", "n_a", "n_un_used")) == {
        (7, 2, 0),
        (8, 0, 0),
        (None, 0, 0),
    }


def test_pivot_accepts_callable_aggregate(long_rows):
    wide_df = pivot_rows(
        long_rows, LOOKUP, aggregate=lambda col: F.max(col) - F.min(col)
    )
    assert collect_row_counts(wide_df.filter("key = 7"), "a") == {(1,): 1}


def test_pivot_with_empty_lookup_returns_only_keys(long_rows):
    assert collect_row_counts(pivot_rows(long_rows, [])) == {
        (7,): 1,
        (8,): 1,
        (None,): 1,
    }


@pytest.mark.parametrize(
    ("lookup", "complaint"),
    [
        ([(1, "a-b"), (2, "A_b")], "Several lookup rows"),
        ([(1, None)], "without an id or a name"),
        ([(None, "a")], "without an id or a name"),
        ([(1, "key")], "names of its keys"),
    ],
)
def test_pivot_rejects_invalid_lookup(long_rows, lookup, complaint):
    with pytest.raises(ValueError, match=complaint):
        pivot_rows(long_rows, lookup)


def test_pivot_max_values_applies_to_distinct_lookup_rows(spark, long_rows):
    with settings(spark, {"spark.sql.pivotMaxValues": "2"}):
        assert pivot_rows(long_rows, [(1, "a")] * 5 + [(2, "b")]).columns == [
            "key",
            "a",
            "b",
        ]
        with pytest.raises(ValueError, match="over 2 distinct rows"):
            pivot_rows(long_rows, LOOKUP)


@pytest.mark.parametrize("columns", [{"a": 1, "b `c`": 2, "unused": -3}, {}])
def test_sparse_pivot_matches_standard_pivot(long_rows, columns):
    args = long_rows, "key", "kind", "value", columns
    assert collect_row_counts(sparse_pivot(*args)) == collect_row_counts(pivot(*args))


@pytest.mark.parametrize(("limit", "is_sorted"), [("10000", False), ("3", True)])
def test_pivot_names_returns_max_name_regardless_of_lookup_size(
    spark, limit, is_sorted
):
    rng = Random(0)
    entries = [(n % 12, name) for n, name in enumerate([*EDGE_CASE_TEXTS, "nul\0"])] + [
        (12, None)
    ]
    rows = [
        (rng.randrange(60), rng.randrange(3), rng.randrange(14)) for _ in range(200)
    ]
    lookup_df = create_literal_df(
        spark, [*entries, (None, "lost")], "id bigint, name string"
    )
    df = create_literal_df(spark, rows, "key bigint, slot bigint, id bigint")
    with settings(spark, {"spark.sql.pivotMaxValues": limit}):
        wide_df = pivot_names(
            df, "key", "slot", lookup_df, "id", "name", {"first": 1, "second": 2}
        )

    def get_max_name(key, slot):
        return max(
            (name for i, name in entries if (key, slot, i) in rows and i < 12),
            default=None,
        )

    matched_keys = {key for key, _, lookup_id in rows if lookup_id <= 12}
    assert collect_row_counts(wide_df) == {
        (key, get_max_name(key, 1), get_max_name(key, 2)): 1 for key in matched_keys
    }
    assert ("SortAggregate" in get_physical_plan(wide_df)) == is_sorted


def test_concat_preserves_order_across_chunks(spark):
    rng = Random(0)
    positions = [None, -(2**63), -1, 0, 0, 1, 2**14 - 1, 2**14, 2**40, 2**63 - 1]
    entries = [
        (n % 3, rng.choice(positions), rng.choice(EDGE_CASE_TEXTS[:-1]))
        for n in range(300)
    ]
    rows = [*entries, (0, 5, None), (8, 1, None), (9, 1, "")]
    df = create_literal_df(
        spark, rows, "key bigint, position bigint, text string"
    ).repartition(4)

    entries.sort(key=lambda entry: (entry[1] is None, entry[1] or 0, entry[2]))
    expected = {
        key: "|".join(text for k, _, text in entries if k == key) for key in range(3)
    }
    concatenated_df = concat_ordered_values(
        df, "key", "text", "position", "joined", separator="|"
    )
    assert dict(concatenated_df.collect()) == {**expected, 9: ""}


def test_stage_handles_reserved_word_column_name(spark):
    df = create_literal_df(
        spark, [(4, 2, 0)], "`order` bigint, flag bigint, other bigint"
    )
    staged_df = stage(df, {"is_set": "flag", "place": "order"}, flags=["is_set"])
    assert [row.asDict() for row in staged_df.collect()] == [
        {"is_set": True, "place": 4}
    ]


def test_repeat_rows_splits_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "COPIES_PER_TASK", 10)
    counts_df = create_literal_df(
        spark, [("a", 0), ("b", 1), (None, 10), ("d", 95)], "v string, n bigint"
    )
    repeated_df = repeat_rows(counts_df, "n")
    assert collect_row_counts(repeated_df) == {("b",): 1, (None,): 10, ("d",): 95}
    assert (
        max(collect_row_counts(repeated_df.select(spark_partition_id())).values()) < 50
    )


def test_row_counts_includes_empty_tables(spark):
    counts_df = row_counts({"none": spark.range(0), "some": spark.range(3)})
    assert dict(counts_df.collect()) == {"none": 0, "some": 3}
