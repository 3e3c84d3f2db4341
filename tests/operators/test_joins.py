import pytest
from pyspark.sql.functions import col, spark_partition_id

from bestiary.operators import joins
from bestiary.operators.frames import create_literal_df
from bestiary.operators.joins import (
    salted_join,
    flag_matches,
    flag_unmatched,
    find_hot_keys,
    null_safe_join,
)
from tests.support import collect_row_counts, get_physical_plan, settings


@pytest.fixture
def left(spark):
    keys = [1] * 30 + [None] * 20 + [9] * 20 + list(range(8))
    return create_literal_df(
        spark, [(key, "same") for key in keys], "key bigint, a string"
    )


@pytest.fixture
def right(spark):
    rows = [(1, "x"), (1, "x"), (1, "y"), (2, "z"), (None, "n"), (77, "w")]
    return create_literal_df(spark, rows, "key bigint, b string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, left, right, how):
    joined_df = salted_join(left, right, on="key", how=how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        left.join(right, "key", how)
    )


def test_multiway_join_shuffles_left_side_once(as_if_large, left, right):
    other_df = right.toDF("key", "c").filter("c <> 'y'")
    joined_df = salted_join(left, right, other_df, on="key", how="left")
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 3
    assert collect_row_counts(joined_df) == collect_row_counts(
        left.join(right, "key", "left").join(other_df, "key", "left")
    )


def test_join_keys_of_different_types_match(as_if_large, left, right):
    int_key_df = right.withColumn("key", col("key").cast("int"))
    assert collect_row_counts(
        salted_join(left, int_key_df, on="key")
    ) == collect_row_counts(left.join(right, "key"))


@pytest.mark.parametrize("hot_side", ["left", "right"])
@pytest.mark.parametrize("is_hot", ["id % 3 = 0", "id < 100000"])
def test_hot_key_is_distributed_across_partitions(spark, hot_side, is_hot):
    """Cover identical hot-key rows that are spread across all input partitions or concentrated in one."""
    skewed_df = spark.range(300_000, numPartitions=3).selectExpr(
        f"if({is_hot}, 0, id) AS key"
    )
    lookup_df = spark.range(300_000).toDF("key").groupBy("key").count()
    join_inputs = (
        (skewed_df, lookup_df) if hot_side == "left" else (lookup_df, skewed_df)
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with settings(spark, shuffle_join_conf):
        joined_df = salted_join(*join_inputs, on="key").withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = dict(joined_df.groupBy("task").count().collect()).values()
    assert sum(partition_sizes) == 300_000
    assert max(partition_sizes) < 1.8 * 300_000 / 32


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_skewed_right_side_matches_unsalted_join(as_if_large, left, right, how):
    joined_df = salted_join(right, left, on="key", how=how)
    assert "_right_salt" in get_physical_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        right.join(left, "key", how)
    )


def test_distinct_left_keys_are_broadcast_only_within_limit(spark, left, monkeypatch):
    large_df = spark.range(2_000_000).toDF("key")
    for max_keys, is_broadcast in ((10, True), (9, False)):
        monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", max_keys)
        plan = get_physical_plan(salted_join(left, large_df, on="key", how="left"))
        assert ("Broadcast" in plan) == is_broadcast


def test_salt_bucket_count_scales_with_key_frequency(spark, as_if_large):
    df = spark.range(3200).selectExpr("if(id < 1000, 0, if(id < 1200, 1, id)) AS key")
    assert sorted(find_hot_keys(df, ["key"]).values()) == [2, 10]


def test_small_right_side_is_broadcast_without_salting(left, right):
    plan = get_physical_plan(salted_join(left, right, on="key", how="left"))
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_large_right_side_is_filtered_by_left_keys_before_shuffle(spark, left, how):
    large_df = spark.range(2_000_000).selectExpr("id + 5 AS key")
    joined_df = salted_join(left, large_df, on="key", how=how)
    plan = get_physical_plan(joined_df)
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert collect_row_counts(joined_df) == collect_row_counts(
        left.join(large_df, "key", how)
    )


def test_salted_join_rejects_full_outer_join(left, right):
    with pytest.raises(ValueError, match="full"):
        salted_join(left, right, on="key", how="full")


def test_flag_matches_preserves_row_counts(as_if_large, left, right):
    flag_counts = collect_row_counts(
        flag_matches(left, right, "key", "found"), "key", "found"
    )
    assert flag_counts == {
        (key, key in (1, 2)): count
        for (key,), count in collect_row_counts(left, "key").items()
    }


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_flag_unmatched_ignores_null_keys_with_or_without_broadcast(
    spark, left, right, threshold
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        flag_counts = collect_row_counts(
            flag_unmatched(left, right, "key", "lost"), "key", "lost"
        )
    assert flag_counts == {
        (key, key not in (1, 2, None)): n
        for (key,), n in collect_row_counts(left, "key").items()
    }


def test_null_safe_join_matches_null_keys(left, right):
    assert (
        collect_row_counts(null_safe_join(left, right, ["key"]))[None, "same", "n"]
        == 20
    )
