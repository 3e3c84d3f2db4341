"""Cluster creatures by stat profile using k-means.

k-means can converge to a poor local optimum, and restarts on the full table are expensive.
Instead, a few full passes sample weighted candidates (k-means||, Bahmani et al., 2012), the
restarts run on those, and the best result is refined on all rows until the centroids converge.

Distances to the candidates are computed with NumPy on the executors. A single SQL expression
would generate a method too large for the JVM to compile.
"""

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    expr,
    least,
    lit,
    sqrt,
    xxhash64,
)

from bestiary.functions.draws import uniform_hash
from bestiary.learning.features import get_complete_stats
from bestiary.plans.models.rollups import CORE_STATS
from bestiary.session import ship_modules_with_tasks
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize

logger = logging.getLogger(__name__)

SEEDING_PASSES = 4
CANDIDATES_PER_GROUP = 4
STARTS = 12
MAX_STEPS = 50
TOLERANCE = 1e-4

ship_modules_with_tasks(__name__)


def cluster_archetypes(staging: Tables, num_clusters: int = 6) -> DataFrame:
    """Return the ``archetype`` and centroid ``distance`` of each creature with six positive stats.

    A profile is the six stats normalised by their sum, so overall strength has no effect. The
    centroid is the mean profile of the cluster's members. If the centroids have not converged
    after ``MAX_STEPS``, a warning is logged and the current assignments are returned.
    """
    stat_total = sum(col(stat).cast("double") for stat in CORE_STATS)
    positive_stats_df = get_complete_stats(staging).filter(least(*CORE_STATS) > 0)
    proportions = [(col(stat) / stat_total).alias(stat) for stat in CORE_STATS]
    profiles_df = materialize(positive_stats_df.select("creature_id", *proportions))
    means = _choose_initial_centres(
        *_sample_weighted_candidates(profiles_df, num_clusters), num_clusters
    )

    for _ in range(MAX_STEPS):
        centroids, means = means, means.copy()
        clustered_df = _assign_clusters(profiles_df, centroids)
        for archetype, *mean in (
            clustered_df.groupBy("archetype").avg(*CORE_STATS).collect()
        ):
            means[archetype] = mean
        if np.abs(means - centroids).max() < TOLERANCE:
            break
    else:
        logger.warning("The archetypes have not converged in %d steps", MAX_STEPS)
    cluster_mean = [lit(values.tolist())[col("archetype")] for values in means.T]
    distance = sqrt(
        sum((col(stat) - x) ** 2 for stat, x in zip(CORE_STATS, cluster_mean))
    )
    return clustered_df.select("creature_id", "archetype", distance.alias("distance"))


def _sample_weighted_candidates(
    profiles_df: DataFrame, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centroids with k-means|| and return them with cluster sizes as weights."""
    initial_rows = (
        profiles_df.orderBy(xxhash64("creature_id")).select(*CORE_STATS).take(1)
    )
    candidates = initial_rows or [[0.0] * len(CORE_STATS)]
    weights, cost = _compute_cluster_sizes_and_cost(profiles_df, np.array(candidates))
    for seed in range(SEEDING_PASSES):
        if not cost:
            break
        rate = CANDIDATES_PER_GROUP * num_clusters / cost
        candidates += sorted(
            _sample_by_distance(profiles_df, np.array(candidates), rate, seed).collect()
        )
        weights, cost = _compute_cluster_sizes_and_cost(
            profiles_df, np.array(candidates)
        )
    return np.array(candidates)[list(weights) or [0]], np.array(
        list(weights.values()) or [1]
    )


def _compute_cluster_sizes_and_cost(
    profiles_df: DataFrame, candidates: np.ndarray
) -> tuple[dict[int, int], float]:
    """Return the size of each non-empty candidate cluster and the sum of squared distances."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(len(candidates), np.int64)
        costs = np.zeros(len(candidates))
        for batch in batches:
            nearest, sq_distances = _find_nearest_candidates(batch, candidates)
            sizes += np.bincount(nearest, minlength=len(candidates))
            costs += np.bincount(nearest, sq_distances, minlength=len(candidates))
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {"candidate": non_empty, "rows": sizes[non_empty], "gaps": costs[non_empty]}
        )

    partials_df = profiles_df.select(*CORE_STATS).mapInArrow(
        aggregate_partition, "candidate long, rows long, gaps double"
    )
    totals = sorted(partials_df.groupBy("candidate").sum("rows", "gaps").collect())
    return {candidate: size for candidate, size, _ in totals}, sum(
        cost for *_, cost in totals
    )


def _sample_by_distance(
    profiles_df: DataFrame, candidates: np.ndarray, rate: float, seed: int
) -> DataFrame:
    """Sample profiles with probability ``rate`` times squared distance to the nearest candidate."""

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sq_distances = _find_nearest_candidates(batch, candidates)
            if (sample_mask := batch["lot"].to_numpy() < sq_distances * rate).any():
                yield batch.filter(sample_mask)

    hashed_df = profiles_df.select(
        *CORE_STATS, uniform_hash(col("creature_id"), seed).alias("lot")
    )
    return hashed_df.mapInArrow(sample_partition, hashed_df.schema).drop("lot")


def _find_nearest_candidates(
    batch: pa.RecordBatch, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each profile's nearest candidate and squared distance. Ties use the lowest index."""
    proportions = [batch[stat].to_numpy() for stat in CORE_STATS]
    nearest = np.zeros(len(batch), np.int64)
    min_sq_distances = np.full(len(batch), np.inf)
    for index, candidate in enumerate(candidates):
        sq_distances = sum(
            (proportion - x) ** 2 for proportion, x in zip(proportions, candidate)
        )
        nearest[sq_distances < min_sq_distances] = index
        np.minimum(min_sq_distances, sq_distances, out=min_sq_distances)
    return nearest, min_sq_distances


def _assign_clusters(
    profiles_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> DataFrame:
    distances_df = profiles_df.withColumn("to_centres", _squared_distances(centroids))
    nearest = array_position("to_centres", array_min("to_centres")) - 1
    return distances_df.withColumn("archetype", nearest)


def _squared_distances(centroids: Sequence[Sequence[float]]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({stat} - {x:.17e}D, 2)" for stat, x in zip(CORE_STATS, centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})")


def _choose_initial_centres(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the centroids of the lowest-cost k-means++ run; fewer if there are too few points."""
    rng = np.random.default_rng(0)

    def compute_sq_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights * compute_sq_distances(centroids).min(axis=1)

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(points, 1, p=weights / weights.sum())
        while (
            len(centroids) < num_clusters
            and (point_costs := compute_costs(centroids)).any()
        ):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=point_costs / point_costs.sum())]
            )
        for _ in range(10):
            nearest = compute_sq_distances(centroids).argmin(axis=1)
            member_weights = (nearest == np.unique(nearest)[:, None]) * weights
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    return min(
        (run_kmeans() for _ in range(STARTS)),
        key=lambda centroids: compute_costs(centroids).sum(),
    )
