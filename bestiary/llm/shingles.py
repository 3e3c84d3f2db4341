"""Shingle texts into sorted sets of 64-bit hashes and compute exact pairwise set distances."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from bestiary.llm.batches import splitmix64

COLUMNS_PER_BATCH = 1 << 13


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``width``
    words yields a single shingle, and a text with no words yields an empty set.
    """
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = hashes[encoded.indices.to_numpy()]

    ngram_hashes = _hash_word_ngrams(hashes, width)
    sets = []
    lengths = words.value_lengths().fill_null(0).to_numpy()
    for start, length in zip((np.cumsum(lengths) - lengths).tolist(), lengths.tolist()):
        if length < width:
            sets.append(_hash_word_ngrams(hashes[start : start + length], length))
        else:
            ordered = np.sort(ngram_hashes[start : start + length - width + 1])
            sets.append(ordered[np.concatenate(([True], ordered[1:] != ordered[:-1]))])
    return sets


def unpack(packed: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Deserialize a binary column into one array of uint64 shingle hashes per row."""
    return [np.frombuffer(buffer, np.uint64) for buffer in packed.to_pylist()]


def symmetric_difference_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the symmetric difference size for every pair of left and right sets.

    Intersection sizes are computed as a product of incidence matrices, restricted to shingles
    that occur in at least two sets.
    """
    sets = left if left is right else [*left, *right]
    lengths = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = np.diff(values[order]) != 0
    is_shared = ~(is_first[:-1] & is_first[1:])
    rows = np.repeat(np.arange(len(sets)), lengths)[order[is_shared]]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1

    sizes = lengths[: len(left), None] + lengths[-len(right) :]
    for start in range(0, columns.max(initial=-1) + 1, COLUMNS_PER_BATCH):
        batch = slice(*np.searchsorted(columns, [start, start + COLUMNS_PER_BATCH]))
        incidence = np.zeros((len(sets), columns[batch][-1] - start + 1), np.float32)
        incidence[rows[batch], columns[batch] - start] = 1
        sizes -= 2 * (incidence[: len(left)] @ incidence[-len(right) :].T).astype(
            np.int64
        )
    if left is right:
        np.fill_diagonal(sizes, 0)
    return sizes


def jaccard_distances(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise Jaccard distance matrix. Sets in ``left`` must be non-empty."""
    differences = symmetric_difference_sizes(left, right)
    totals = np.add.outer([len(s) for s in left], [len(s) for s in right])
    return 2 * differences / (totals + differences)


def _hash_word_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    ngram_hashes = splitmix64(word_hashes)
    for offset in range(1, width):
        ngram_hashes = splitmix64(ngram_hashes[:-1] + word_hashes[offset:])
    return ngram_hashes
