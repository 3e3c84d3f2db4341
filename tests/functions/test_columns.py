from datetime import date

import pytest
from pyspark.sql.functions import col, to_timestamp

from bestiary.functions.casts import as_flag, spelled_integer, utc_date
from bestiary.functions.draws import is_sampled
from bestiary.functions.names import slug_to_column_name
from bestiary.functions.tiers import stat_tier, assign_tier
from bestiary.operators.frames import create_literal_df
from tests.support import settings


def results(spark, column_fn, values, data_type):
    df = create_literal_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_as_flag_casts_nonzero_to_true(spark):
    expected = {0: False, 1: True, 2: True, -1: True, None: None}
    assert results(spark, as_flag, expected, "bigint") == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_integer_parsing_requires_ascii_digits(spark, ansi):
    expected = {"7": 7, "007": 7, " +7 ": 7, "-7": -7, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        ["12.0", "n/a", " ", "", "\t7", "7\n", "7 7", "٣", str(2**63), None]
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert results(spark, spelled_integer, expected, "string") == expected


def test_tier_lower_bounds_are_inclusive(spark):
    expected = {
        None: "D",
        319: "D",
        320: "C",
        419: "C",
        420: "B",
        499: "B",
        500: "A",
        579: "A",
    }
    labels = results(spark, stat_tier, [*expected, 580], "bigint")
    assert labels.pop(580) == "S - Top tier"
    assert {total: label[0] for total, label in labels.items()} == expected


def test_assign_tier_accepts_thresholds_in_any_order(spark):
    labels = results(
        spark,
        lambda v: assign_tier(v, {"mid": 5, "top": 9}, "low"),
        [1, 5, 9],
        "bigint",
    )
    assert labels == {1: "low", 5: "mid", 9: "top"}


def test_slug_to_column_name_replaces_only_hyphens(spark):
    names = results(
        spark, lambda v: slug_to_column_name(v, "a-"), ["Sp-At k-é"], "string"
    )
    assert list(names.values()) == ["a-Sp_At k_é"]


def test_utc_date_ignores_session_time_zone(spark):
    expected = {
        "2025-01-01T23:59:59Z": date(2025, 1, 1),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert (
            results(spark, lambda v: utc_date(to_timestamp(v)), expected, "string")
            == expected
        )


def test_sampling_respects_probability_and_seed(spark):
    def sample_ids(seed, n_partitions):
        ids_df = spark.range(20_000, numPartitions=n_partitions)
        return {
            row.id for row in ids_df.filter(is_sampled(col("id"), 0.1, seed)).collect()
        }

    assert len(sample_ids(1, 1)) == pytest.approx(2_000, abs=170)
    assert sample_ids(1, 1) == sample_ids(1, 5)
    assert len(sample_ids(1, 1) & sample_ids(2, 1)) < 300
