"""Character n-gram features and linear classifiers for toxicity and language detection."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    map_from_arrays,
    sqrt,
    try_divide,
    xxhash64,
)

from bestiary.functions.draws import is_sampled
from bestiary.llm.batches import map_batches, map_in_arrow, to_list_array
from bestiary.llm.columns import text_or_empty
from bestiary.sources.scratch import materialize

HASH_BITS = 22
MAX_LABELS = 1000
WINDOW_CHARS = 1 << 16
ROWS_AT_ONCE = 32
FIT_STEPS = 150

_NO_BUCKET = 1 << HASH_BITS


@dataclass(frozen=True)
class NgramFeatures:
    """Selected hash buckets of lowercased n-grams of the given ``orders``.

    Each feature value is the square root of the bucket's count per character, so that neither
    text length nor a single frequently repeated word dominates a score.
    """

    orders: Sequence[int]
    buckets: np.ndarray

    def extractor(self) -> Callable[[pa.Array], Iterator[np.ndarray]]:
        """Return a function that takes texts and yields their feature matrix in row chunks."""
        n_features = len(self.buckets)
        bucket_to_column = np.full(
            _NO_BUCKET + 1, n_features, np.min_scalar_type(n_features)
        )
        bucket_to_column[self.buckets] = np.arange(n_features)

        def extract_features(texts: pa.Array) -> Iterator[np.ndarray]:
            for start in range(0, len(texts), ROWS_AT_ONCE):
                chunk = texts[start : start + ROWS_AT_ONCE].to_pylist()
                counts = np.zeros(len(chunk) * n_features, np.float32)
                for rows, buckets in hash_ngrams(chunk, self.orders):
                    columns = bucket_to_column.take(buckets)
                    selected = np.flatnonzero(columns < n_features)
                    flat_indices = rows.take(selected) * n_features + columns.take(
                        selected
                    )
                    counts += np.bincount(flat_indices, minlength=len(counts))
                lengths = np.array([[len(text) + 1] for text in chunk], np.float32)
                yield np.sqrt(counts.reshape(len(chunk), n_features) / lengths)

        return extract_features

    def map_margins(
        self,
        spark: SparkSession,
        weights: np.ndarray,
        postprocess: Callable[[np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        """Apply ``postprocess`` to the ``text`` margins. ``weights[-1]`` is the intercept."""

        def make_scorer() -> Callable[[pa.Array], pa.Array]:
            extract = self.extractor()
            return lambda texts: postprocess(
                np.concatenate(
                    [matrix @ weights[:-1] + weights[-1] for matrix in extract(texts)]
                )
            )

        return map_batches(spark, text_or_empty(), make_scorer, return_type)


def hash_ngrams(
    texts: list[str], orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index and hash bucket of every n-gram, one character window at a time.

    Each text is padded with a space on both sides, and control characters are treated as spaces.
    """
    padded = [f" {text.lower()} " for text in texts]
    joined = "".join(padded)
    offsets = np.cumsum([0, *map(len, padded)])
    max_order = max(orders)
    for start in range(0, len(joined), WINDOW_CHARS):
        window = joined[start : start + WINDOW_CHARS + max_order - 1]
        code_points = np.frombuffer(window.encode("utf-32-le"), np.uint32).clip(
            ord(" ")
        )
        rows = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + len(window)))
        )
        hashes = np.ones(len(code_points) + 1, np.uint64)
        for order in range(1, max_order + 1):
            hashes = (hashes[:-1] + code_points[order - 1 :]) * 0x9E3779B97F4A7C15
            if order in orders:
                buckets = (hashes[:WINDOW_CHARS] >> (64 - HASH_BITS)).view(np.int64)
                start_rows = rows[: len(buckets)]
                end_rows = rows[order - 1 :][: len(buckets)]
                buckets[start_rows != end_rows] = _NO_BUCKET
                yield start_rows, buckets


def sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample ``label`` and ``text`` for up to ``max_rows`` documents, with equal quotas per label.

    ``labels_df`` has ``doc_id`` and ``label``. Duplicates and rows with a null in either column are
    dropped. Ids are sampled by hash, and only the sampled texts are shuffled.
    """
    sample_df = labels_df.select("doc_id", "label").dropna().distinct()
    label_counts = dict(sample_df.groupBy("label").count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(f"Cannot learn more than {MAX_LABELS} labels")
    if sum(label_counts.values()) > max_rows:
        sample_rate = max_rows / len(label_counts) / _lookup_by_label(label_counts)
        sample_df = sample_df.filter(is_sampled(col("doc_id"), sample_rate))
        sample_df = sample_df.orderBy(xxhash64("doc_id"), "label").limit(max_rows)
    texts_df = docs_df.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample_df), "doc_id"
    )
    return materialize(
        texts_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def count_labels(examples_df: DataFrame) -> dict:
    """Return the number of examples per label, sorted by label."""
    return dict(sorted(examples_df.groupBy("label").count().collect()))


def score_ngram_buckets(
    examples_df: DataFrame, label_counts: Mapping, orders: Sequence[int]
) -> DataFrame:
    """Compute document frequency per ``bucket``, ``inside`` and ``outside`` each ``label``.

    ``evidence`` is the z-score of the bucket's overrepresentation in the label; only positive
    scores are returned. ``label_counts`` is the output of ``count_labels``.
    """
    schema = f"label {dict(examples_df.dtypes)['label']}, bucket bigint, inside bigint"
    batch_counts_df = map_in_arrow(
        examples_df.select("label", "text"),
        partial(_count_document_frequencies, orders),
        schema,
    )
    counts_df = batch_counts_df.groupBy("label", "bucket").agg(
        F.sum("inside").alias("inside")
    )

    observed = col("inside")
    total = F.sum("inside").over(Window.partitionBy("bucket"))
    n_examples = sum(label_counts.values())
    prior = _lookup_by_label(label_counts) / n_examples
    stddev = sqrt(total * (1 - total / n_examples) * prior * (1 - prior))
    z_score = try_divide(observed - total * prior, stddev)
    scored_df = counts_df.withColumns(
        {"outside": total - observed, "evidence": z_score}
    )
    return scored_df.filter("evidence > 0")


def build_feature_matrix(
    examples_df: DataFrame, features: NgramFeatures
) -> tuple[np.ndarray, list]:
    """Collect ``sample_training_data`` output as a feature matrix (bias column last) and labels."""

    def extract_sparse_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        extract = features.extractor()
        for batch in batches:
            rows = [row for matrix in extract(batch["text"]) for row in matrix]
            columns = to_list_array([np.flatnonzero(row) for row in rows], np.int32)
            values = to_list_array([row[row != 0] for row in rows], np.float32)
            sparse_batch = batch.select(["doc_id", "label"]).append_column(
                "columns", columns
            )
            yield sparse_batch.append_column("values", values)

    key_schema = examples_df.select("doc_id", "label").schema.toDDL()
    sparse_df = map_in_arrow(
        examples_df,
        extract_sparse_rows,
        f"{key_schema}, columns array<int>, values array<float>",
    )
    table = sparse_df.toArrow()
    # Sort rows to fix the summation order during fitting, which keeps the model deterministic.
    sorted_indices = pc.sort_indices(
        table, [("doc_id", "ascending"), ("label", "ascending")]
    )
    matrix = np.zeros((len(table), len(features.buckets) + 1), np.float32)
    matrix[:, -1] = 1
    for row, index in zip(matrix, sorted_indices.to_pylist()):
        row[table["columns"][index].values.to_numpy()] = table["values"][
            index
        ].values.to_numpy()
    return matrix, table["label"].take(sorted_indices).to_pylist()


def fit_logistic(
    matrix: np.ndarray, targets: np.ndarray, labels: Sequence, l2_penalty: float
) -> np.ndarray:
    """Fit L2-regularized logistic regression weights for each boolean column of ``targets``.

    Every label gets the same total sample weight. Each iteration is a Newton step with momentum,
    using a fixed Hessian bound (Böhning and Lindsay, 1988) shared by all target columns.
    """
    _, label_indices, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    sample_weights = (len(labels) / len(counts) / counts[label_indices, None]).astype(
        np.float32
    )
    hessian_bound = l2_penalty * np.eye(matrix.shape[1], dtype=np.float32)
    for start in range(0, len(matrix), 1024):
        rows = slice(start, start + 1024)
        hessian_bound += matrix[rows].T @ (matrix[rows] * sample_weights[rows] / 4)
    inverse_hessian = np.linalg.inv(hessian_bound)

    weights = lookahead = np.zeros((matrix.shape[1], targets.shape[1]), np.float32)
    for step in range(FIT_STEPS):
        gradient = (
            matrix.T @ (sample_weights * (sigmoid(matrix @ lookahead) - targets))
            + l2_penalty * lookahead
        )
        prev_weights = weights
        weights = lookahead - inverse_hessian @ gradient
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _lookup_by_label(mapping: Mapping) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[
        col("label")
    ]


def _count_document_frequencies(
    orders: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for label in pc.unique(batch["label"]):
            doc_freqs = np.zeros(_NO_BUCKET + 1, np.int32)
            for text in (
                batch["text"].filter(pc.equal(batch["label"], label)).to_pylist()
            ):
                window_buckets = [
                    buckets.astype(np.int32)
                    for _, buckets in hash_ngrams([text], orders)
                ]
                # Fancy indexing increments each bucket only once, even if its index is repeated.
                doc_freqs[np.concatenate(window_buckets)] += 1
            buckets = np.flatnonzero(doc_freqs[:_NO_BUCKET])
            columns = [
                pa.repeat(label, len(buckets)),
                buckets,
                doc_freqs[buckets].astype(np.int64),
            ]
            yield pa.record_batch(columns, ["label", "bucket", "inside"])
