"""Toxicity classifier using logistic regression on naive Bayes-scaled character n-grams.

Scaling each feature by its log-count ratio (Wang and Manning, 2012) weakens regularization on the
n-grams that naive Bayes finds discriminative, so only a few labelled toxic examples are needed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from bestiary.llm.char_ngrams import (
    NgramFeatures,
    build_feature_matrix,
    fit_logistic,
    count_labels,
    score_ngram_buckets,
    sigmoid,
    sample_training_data,
)

ORDERS = (3, 4, 5, 6, 7)
MAX_TRAINING_ROWS = 8000
MAX_FEATURES = 2048
# In standard deviations. Among a million n-grams, thousands score nearly this high by chance.
MIN_EVIDENCE = 4.5
PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` in [0, 1] for each untruncated ``text``; 0.5 and above is toxic.

        Null text is treated as empty and scores the same as any text with no selected n-grams.
        Rows are scored independently, with no deduplication or shuffle.
        """

        def to_probs(margins: np.ndarray) -> pa.Array:
            return pa.array(sigmoid(margins[:, 0]))

        scores = self.features.map_margins(
            docs.sparkSession, self.weights, to_probs, "double"
        )
        return docs.withColumn("score", scores)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    orders: Sequence[int] = ORDERS,
) -> ToxicityModel:
    """Train on up to ``max_training_rows`` rows of ``docs`` whose ``doc_id`` is in ``labels``.

    In ``labels``, ``toxic`` is 0 for clean, null for unlabelled and anything else for toxic.
    Class weights are balanced. With only one class, the model always predicts that class; with
    no examples, it always predicts clean. Fitting holds a ``max_training_rows`` by
    ``max_features`` float matrix in memory on the submitting machine.
    """
    labelled = labels.select("doc_id", col("toxic").cast("boolean").alias("label"))
    examples = sample_training_data(docs, labelled, max_training_rows)
    class_counts = count_labels(examples)
    if len(class_counts) < 2:
        intercept = np.array([[np.inf if True in class_counts else -np.inf]])
        return ToxicityModel(NgramFeatures(orders, np.empty(0, np.int64)), intercept)

    scores = score_ngram_buckets(examples, class_counts, orders).where("label")
    candidates = (
        scores.orderBy(desc("evidence"), "bucket").limit(max_features).toPandas()
    )
    # Relax the threshold for small samples, where even the best features have weak evidence.
    selected = candidates[
        candidates.evidence >= min(MIN_EVIDENCE, candidates.evidence.max() / 2)
    ]
    toxic_rate = (selected.inside.to_numpy(float) + 1) / (class_counts[True] + 2)
    clean_rate = (selected.outside.to_numpy(float) + 1) / (class_counts[False] + 2)
    log_ratios = np.append(np.log(toxic_rate / clean_rate), 1.0)

    features = NgramFeatures(orders, selected.bucket.to_numpy(np.int64))
    matrix, is_toxic = build_feature_matrix(examples, features)
    matrix *= log_ratios
    weights = fit_logistic(matrix, np.array(is_toxic)[:, None], is_toxic, PENALTY)
    return ToxicityModel(features, weights * log_ratios[:, None])
