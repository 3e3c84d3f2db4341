"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword, and a binary n-gram classifier predicts each bit. Decoding is
loss-weighted (Escalera, Pujol and Radeiva, 2008): each bit's loss is weighted by its classifier's
accuracy on that language, so predictions are robust to a few wrong or low-confidence bits.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, struct, when

from bestiary.llm.batches import to_struct_array
from bestiary.llm.char_ngrams import (
    NgramFeatures,
    build_feature_matrix,
    fit_logistic,
    count_labels,
    score_ngram_buckets,
    sample_training_data,
)
from bestiary.llm.columns import with_struct_fields
from bestiary.operators.ordering import top_per_group

UNDETERMINED = "und"
ORDERS = (1, 2, 3, 4)
MAX_TRAINING_ROWS = 4000
MAX_FEATURES = 1024
PENALTY = 0.01
# A prediction is ambiguous unless its score exceeds the runner-up's by this much.
MIN_LEAD = 0.8

_LETTER = r"\p{L}"
_MAX_EXHAUSTIVE = 6
_RANDOM_CODES = 100


@dataclass(frozen=True)
class LanguageModel:
    """An ECOC classifier. ``codewords`` and ``reliability`` have shape (n_languages, n_bits)."""

    languages: Sequence[str]
    features: NgramFeatures
    weights: np.ndarray
    codewords: np.ndarray
    reliability: np.ndarray

    def predict(self, docs: DataFrame, min_lead: float = MIN_LEAD) -> DataFrame:
        """Classify each full ``text``, adding ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

        Texts that are null or have no letters are labelled ``und``, scored 0 and marked ambiguous,
        as are all texts if the model has no languages. Ties are broken by language name. Rows are
        scored independently, including duplicates, with no shuffle.
        """
        defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": True}
        prediction = struct(
            *(lit(value).alias(name) for name, value in defaults.items())
        )
        if self.languages:
            decode_fn = partial(
                decode, self.languages, self.codewords, self.reliability, min_lead
            )
            schema = "lang_pred string, score double, ambiguous boolean"
            decoded = self.features.map_margins(
                docs.sparkSession, self.weights, decode_fn, schema
            )
            prediction = when(col("text").rlike(_LETTER), decoded).otherwise(prediction)
        return with_struct_fields(docs, prediction)


def train_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    ngram_orders: Sequence[int] = ORDERS,
) -> LanguageModel:
    """Train on up to ``max_training_rows`` documents with a ``lang`` and at least one letter.

    The row and feature limits are split evenly across languages, so raise both when there are many
    languages. Training holds a ``max_training_rows`` by ``max_features`` float matrix in memory on
    the submitting machine.
    """
    labels_df = docs.select("doc_id", col("lang").alias("label"))
    train_df = sample_training_data(docs, labels_df, max_training_rows)
    train_df = train_df.filter(col("text").rlike(_LETTER))
    label_counts = count_labels(train_df)
    languages = list(label_counts)
    codewords = make_codewords(len(label_counts))
    if len(languages) < 2:
        empty_features = NgramFeatures(ngram_orders, np.empty(0, np.int64))
        return LanguageModel(
            languages, empty_features, np.zeros((1, 0)), codewords, codewords
        )

    sort_cols = [desc("evidence"), "bucket"]
    top_k = max(1, max_features // len(languages))
    top_buckets = top_per_group(
        score_ngram_buckets(train_df, label_counts, ngram_orders),
        ["label"],
        sort_cols,
        top_k,
    )
    features = NgramFeatures(
        ngram_orders, np.unique(top_buckets.toArrow()["bucket"].to_numpy())
    )

    matrix, labels = build_feature_matrix(train_df, features)
    label_ids = np.array([languages.index(label) for label in labels])
    weights = fit_logistic(matrix, codewords[label_ids] > 0, label_ids, PENALTY)
    is_correct = (matrix @ weights) * codewords[label_ids] > 0
    n_correct = np.array(
        [is_correct[label_ids == i].sum(axis=0) + 1 for i in range(len(languages))]
    )
    reliability = n_correct / n_correct.mean(axis=1, keepdims=True)
    return LanguageModel(
        languages, features, weights.astype(float), codewords, reliability
    )


def make_codewords(n_languages: int) -> np.ndarray:
    """Build a +1/-1 code matrix: exhaustive for few languages, else the best of random samples."""
    if n_languages <= _MAX_EXHAUSTIVE:
        splits = np.arange(1, 2**n_languages // 2)
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    balanced = np.resize([1.0, -1.0], n_languages)[:, None].repeat(
        ceil(10 * log2(n_languages)), 1
    )
    candidates = (rng.permuted(balanced, axis=0) for _ in range(_RANDOM_CODES))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def decode(
    languages: Sequence[str],
    codewords: np.ndarray,
    reliability: np.ndarray,
    min_lead: float,
    margins: np.ndarray,
) -> pa.StructArray:
    """Predict the language with the lowest weighted logistic loss, scored by softmin of losses."""
    losses = np.logaddexp(0, -margins) @ (reliability * (codewords > 0)).T
    losses += np.logaddexp(0, margins) @ (reliability * (codewords < 0)).T
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    scores = -np.sort(-odds / odds.sum(axis=1, keepdims=True))
    return to_struct_array(
        lang_pred=[languages[best_index] for best_index in losses.argmin(axis=1)],
        score=scores[:, 0],
        ambiguous=scores[:, 0] - scores[:, 1:2].sum(axis=1) < min_lead,
    )
