from collections import defaultdict

import numpy as np
import pytest

from bestiary.operators import kd_tree, neighbors
from bestiary.operators.frames import create_literal_df


def make_edge_case_points(size):
    """Generate integer points with many ties and a few outliers; a third of the points are identical."""
    points = np.random.default_rng(0).integers(0, 40, (size, 4))
    points[: size // 3] = 20
    points[-3:, 0] = 999, -1, 10**6
    return points


def assert_exact_neighbors(spark, points, count):
    ids = np.arange(len(points)) * 7 - 50
    rows = np.column_stack([ids, points]).tolist()
    points_df = create_literal_df(
        spark, rows, "key bigint, a bigint, b bigint, c bigint, d bigint"
    )
    pairs_df = neighbors.nearest_neighbors(points_df, "key", list("abcd"), count)
    neighbors_by_key = defaultdict(list)
    for key, neighbor_id, rank, distance in pairs_df.collect():
        neighbors_by_key[key].append((rank, distance, neighbor_id))

    for index, key in enumerate(ids):
        exact_distances = dict(
            zip(ids, np.linalg.norm((points - points[index]).astype(float), axis=1))
        )
        del exact_distances[key]
        ranked = [entry[1:] for entry in sorted(neighbors_by_key[key])]
        assert ranked == sorted(set(ranked))
        assert [exact_distances[neighbor_id] for _, neighbor_id in ranked] == [
            distance for distance, _ in ranked
        ]
        assert [distance for distance, _ in ranked] == sorted(exact_distances.values())[
            :count
        ]


def test_multi_cell_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "POINTS_PER_CELL", range(50, 200))
    assert_exact_neighbors(spark, make_edge_case_points(1200), count=5)


@pytest.mark.parametrize("size", [0, 1, 4])
def test_returns_all_other_points_when_fewer_than_k(spark, size):
    assert_exact_neighbors(spark, make_edge_case_points(9)[9 - size :], count=5)


def test_local_knn_search_is_exact():
    points = make_edge_case_points(3000).astype(float)
    points[0, 1] = 1e15
    ids = np.arange(len(points))
    _, squared_distances = kd_tree.search_knn(
        ids, points, points, np.full(len(ids), np.inf), 6
    )
    for index in range(0, len(points), 7):
        assert (
            list(squared_distances[index])
            == sorted(((points - points[index]) ** 2).sum(axis=1))[:6]
        )


def test_identical_points_are_distributed_evenly_across_leaves():
    ids, points = np.arange(800), np.ones((800, 3))
    assert set(np.bincount(kd_tree.KdTree(ids, points, 3).leaf_of(ids, points))) == {
        100
    }
