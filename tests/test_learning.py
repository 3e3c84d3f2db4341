from collections import Counter

import numpy as np
import pytest

from bestiary.learning import archetypes, queries
from bestiary.plans.models.rollups import CORE_STATS
from bestiary.plans.models.sql import CORE_STAT_ROLLUP
from tests.catalogues import make_edge_case_tables, rows, stat_rows
from tests.support import (
    assert_matches_sql,
    collect_row_counts,
    run_sql,
    write_input_tables,
)


def load_complete_stats(data_dir):
    stats = run_sql(
        data_dir, f"FROM ({CORE_STAT_ROLLUP}) WHERE COLUMNS(*) IS NOT NULL"
    ).to_pandas()
    return stats.set_index("creature_id").sort_index()[list(CORE_STATS)].astype(float)


def load_stat_profiles(data_dir):
    stats = load_complete_stats(data_dir)
    return stats.div(stats.sum(axis=1), axis=0)[(stats > 0).all(axis=1)]


def collect_by_creature_id(df):
    return df.toPandas().set_index("creature_id").sort_index()


def test_legendary_classifier_meets_holdout_auc_threshold(spark, medium_dir):
    holdout = (
        queries.legendary_classifier(spark, medium_dir).where("is_test").toPandas()
    )
    rare_scores, common_scores = (
        holdout.score[holdout.is_rare == flag].to_numpy() for flag in (True, False)
    )
    assert (rare_scores[:, None] > common_scores).mean() >= 0.95


def test_experience_imputation_outperforms_mean_baseline(spark, medium_dir):
    labelled = queries.base_experience_imputation(spark, medium_dir).toPandas().dropna()
    holdout = labelled[labelled.is_test]
    train_mean = labelled.base_experience[~labelled.is_test].mean()
    mae = (holdout.base_experience - holdout.predicted).abs().mean()
    assert mae <= 0.3 * (holdout.base_experience - train_mean).abs().mean()
    assert (labelled.filled == labelled.base_experience).all()


def test_type_suggestion_meets_holdout_accuracy_threshold(spark, medium_dir):
    holdout = (
        queries.primary_type_suggestion(spark, medium_dir).where("is_test").toPandas()
    )
    labelled = holdout[holdout.primary_type.notna()]
    assert (labelled.primary_type == labelled.suggested_type).mean() >= 0.7


SUPERVISED_MODEL_CASES = {
    "legendary_classifier": (
        "score",
        """SELECT id AS species_id, count(*) FILTER (is_legendary <> 0 OR is_mythical <> 0) > 0
                  AS is_rare, id % 5 = 0 AS is_test
           FROM raw_creature_species WHERE id IS NOT NULL GROUP BY id""",
    ),
    "base_experience_imputation": (
        "predicted",
        """SELECT id AS creature_id, max(base_experience) AS base_experience, id % 5 = 0 AS is_test
           FROM raw_creature WHERE id IS NOT NULL GROUP BY id""",
    ),
    "primary_type_suggestion": (
        "suggested_type",
        """SELECT c.id AS creature_id, max(t.identifier) AS primary_type, c.id % 5 = 0 AS is_test
           FROM raw_creature c LEFT JOIN raw_creature_types ON creature_id = c.id AND slot = 1
           LEFT JOIN raw_types t ON t.id = type_id WHERE c.id IS NOT NULL GROUP BY c.id""",
    ),
}


@pytest.mark.parametrize("name", SUPERVISED_MODEL_CASES)
def test_models_score_all_edge_case_rows_without_label_leakage(spark, tmp_path, name):
    query, (output_col, labels_sql) = (
        getattr(queries, name),
        SUPERVISED_MODEL_CASES[name],
    )
    tables = make_edge_case_tables(seed=3)
    input_dir = write_input_tables(tmp_path / "before", tables)
    before_df = query(spark, input_dir)
    assert_matches_sql(before_df.select(before_df.columns[:3]), input_dir, labels_sql)
    assert before_df.select(output_col).toPandas()[output_col].notna().all()

    label_overrides = {
        ("raw_creature_species", "id"): {"is_legendary": 0, "is_mythical": None},
        ("raw_creature", "id"): {"base_experience": 5000},
        ("raw_creature_types", "creature_id"): {"type_id": 1, "slot": 1},
    }
    for (table, key), changes in label_overrides.items():
        for row in tables[table]:
            if row[key] is not None and row[key] % 5 == 0:
                row.update(changes)
    after_df = query(spark, write_input_tables(tmp_path / "after", tables))
    assert collect_row_counts(after_df, after_df.columns[1]) != collect_row_counts(
        before_df, before_df.columns[1]
    )
    assert collect_row_counts(
        after_df, after_df.columns[0], output_col
    ) == collect_row_counts(before_df, before_df.columns[0], output_col)


def test_models_handle_single_training_row(spark, tmp_path):
    tables = {
        "raw_creature_species": rows("id is_legendary", (1, 0), (5, 1)),
        "raw_creature": rows("id base_experience", (1, 64), (5, None)),
    }
    input_dir = write_input_tables(tmp_path, tables)
    assert collect_row_counts(
        queries.legendary_classifier(spark, input_dir), "score"
    ) == {(0.0,): 2}
    assert collect_row_counts(
        queries.base_experience_imputation(spark, input_dir), "filled"
    ) == {(64.0,): 2}
    assert collect_row_counts(
        queries.primary_type_suggestion(spark, input_dir), "suggested_type"
    ) == {(None,): 2}


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_archetype_centroids_converge_to_cluster_means(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = load_stat_profiles(data_dir)
    result = collect_by_creature_id(queries.stat_archetypes(spark, data_dir))
    assert list(result.index) == list(profiles.index)
    assert set(result.archetype) == set(range(6))

    centroids = profiles.groupby(result.archetype).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.archetype]
    )
    assert (distances.argmin(axis=1) == result.archetype).mean() >= 0.99


def test_archetype_non_convergence_is_logged(spark, small_dir, monkeypatch, caplog):
    monkeypatch.setattr(archetypes, "MAX_STEPS", 1)
    queries.stat_archetypes(spark, small_dir)
    assert "have not converged" in caplog.text


def test_least_frequent_growth_rate_categories_affect_score(spark, tmp_path):
    rates = [rate for rate in range(18) for _ in range(20 if rate >= 16 else 30)]
    values = [(n, rate, int(rate == 17)) for n, rate in enumerate(rates)]
    species = {"raw_creature_species": rows("id growth_rate_id is_legendary", *values)}
    predictions = queries.legendary_classifier(
        spark, write_input_tables(tmp_path, species)
    ).collect()
    assert all((row.score > 0.5) == row.is_rare for row in predictions)


def test_archetypes_explain_most_profile_variance(spark, medium_dir):
    total_sum_of_squares = (
        ((load_stat_profiles(medium_dir) - load_stat_profiles(medium_dir).mean()) ** 2)
        .to_numpy()
        .sum()
    )
    distances = queries.stat_archetypes(spark, medium_dir).toPandas().distance
    assert (distances**2).sum() <= 0.16 * total_sum_of_squares


def test_archetype_assignment_is_scale_invariant(spark, tmp_path):
    stat_vectors = {
        1: [10] * 6,
        2: [90] * 6,
        3: [1, 2, 3, 4, 5, 6],
        4: [0, 1, 1, 1, 1, 1],
    }
    stats = [
        row
        for creature_id, values in stat_vectors.items()
        for row in stat_rows(creature_id, *values)
    ]
    input_dir = write_input_tables(tmp_path, {"raw_creature_stats": stats})
    cluster_ids = collect_by_creature_id(
        queries.stat_archetypes(spark, input_dir)
    ).archetype
    assert list(cluster_ids.index) == [1, 2, 3]
    assert cluster_ids[1] == cluster_ids[2] != cluster_ids[3]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_anomaly_scores_are_squared_mahalanobis_distances(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stats = load_complete_stats(data_dir)
    deviations = (stats - stats.mean()).to_numpy()
    expected = (deviations @ np.linalg.inv(stats.cov()) * deviations).sum(axis=1)
    result = collect_by_creature_id(queries.stat_anomalies(spark, data_dir))
    assert list(result.score) == pytest.approx(expected, rel=1e-9)
    assert list(result.is_anomaly) == list(expected > 22.458)


@pytest.mark.parametrize(
    "last_stat", [lambda other_stats: 50, sum], ids=["constant", "dependent"]
)
def test_anomaly_scores_are_null_for_singular_covariance(spark, tmp_path, last_stat):
    other_stats = np.random.default_rng(0).integers(1, 200, (40, 5)).tolist()
    stats = [
        r
        for n, values in enumerate(other_stats)
        for r in stat_rows(n, *values, last_stat(values))
    ]
    result_df = queries.stat_anomalies(
        spark, write_input_tables(tmp_path, {"raw_creature_stats": stats})
    )
    assert collect_row_counts(result_df, "score", "is_anomaly") == {(None, None): 40}


def test_similar_creatures_match_brute_force_nearest_neighbours(spark, medium_dir):
    stats = load_complete_stats(medium_dir)
    result = queries.similar_creatures(spark, medium_dir).toPandas()
    assert Counter(result.creature_id) == dict.fromkeys(stats.index, 5)
    actual = (
        result.sort_values(["creature_id", "place"]).distance.to_numpy().reshape(-1, 5)
    )
    points = stats.to_numpy()
    expected = [
        np.sort(np.linalg.norm(points - point, axis=1))[1:6] for point in points
    ]
    assert np.allclose(actual, expected)


@pytest.mark.parametrize(
    "name", [*SUPERVISED_MODEL_CASES, "stat_archetypes", "stat_anomalies"]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(queries, name)(spark, empty_dir).collect() == []


def test_distance_expression_size_is_independent_of_candidate_count(
    spark, tmp_path, monkeypatch
):
    centroid_counts = []
    original_squared_distances = archetypes._squared_distances

    def spy_squared_distances(centroids):
        centroid_counts.append(len(centroids))
        return original_squared_distances(centroids)

    monkeypatch.setattr(archetypes, "_squared_distances", spy_squared_distances)
    stat_vectors = (
        np.random.default_rng(0).integers(20, 30, (120, 6))
        + np.tile(np.eye(6), (20, 1)) * 200
    )
    stats = [
        row
        for n, values in enumerate(stat_vectors)
        for row in stat_rows(n, *map(int, values))
    ]
    input_dir = write_input_tables(tmp_path, {"raw_creature_stats": stats})
    cluster_ids = list(
        collect_by_creature_id(queries.stat_archetypes(spark, input_dir)).archetype
    )
    assert (
        sorted(cluster_ids[:6]) == list(range(6))
        and cluster_ids == cluster_ids[:6] * 20
    )
    assert max(centroid_counts) == 6
