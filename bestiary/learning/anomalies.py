"""Detect anomalous stat combinations that a range check on the stat total would miss."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, covar_samp, lit

from bestiary.learning.features import get_complete_stats
from bestiary.plans.models.rollups import CORE_STATS
from bestiary.sources.inputs import Tables
from bestiary.sources.scratch import materialize

# Chi-squared critical value (6 degrees of freedom), exceeded by 0.1% of normally distributed rows.
ANOMALY_THRESHOLD = 22.458

# Stats are treated as collinear if their correlation matrix has an eigenvalue below this.
_SINGULARITY_TOLERANCE = 1e-12


def compute_anomaly_scores(staging: Tables) -> DataFrame:
    """Score creatures that have all six stats by squared Mahalanobis distance from their mean.

    ``score`` and ``is_anomaly`` are null for every row if the covariance matrix is singular.
    """
    stats_df = materialize(get_complete_stats(staging))
    upper_indices = np.triu_indices(len(CORE_STATS))
    row_count, means, cov_entries = stats_df.agg(
        count("*"),
        array(*map(avg, CORE_STATS)),
        array(
            *[covar_samp(CORE_STATS[i], CORE_STATS[j]) for i, j in zip(*upper_indices)]
        ),
    ).first()

    score = lit(None).cast("double")
    if row_count > len(CORE_STATS):
        covariance = np.zeros((len(CORE_STATS), len(CORE_STATS)))
        covariance[upper_indices] = covariance.T[upper_indices] = cov_entries
        whitening = _compute_whitening_matrix(covariance)
        if whitening is not None:
            centred = [col(stat) - mean for stat, mean in zip(CORE_STATS, means)]
            score = sum(
                sum(w * x for w, x in zip(row, centred)) ** 2
                for row in whitening.tolist()
            )
    scored_df = stats_df.select("creature_id", score.alias("score"))
    return scored_df.withColumn("is_anomaly", col("score") > ANOMALY_THRESHOLD)


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray | None:
    """Return a matrix that decorrelates centred values to unit variance, or None if singular."""
    stddevs = np.sqrt(np.diag(covariance))
    if not stddevs.all():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    if eigenvalues.min() < _SINGULARITY_TOLERANCE:
        return None
    return eigenvectors.T / np.sqrt(eigenvalues)[:, None] / stddevs
