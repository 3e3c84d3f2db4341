"""Test multi-index hashing against brute-force Hamming search."""

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bestiary.llm.hamming_search import MultiIndex, find_nearest_codes, binarize_vectors
from bestiary.operators.frames import create_literal_df
from tests.support import collect_row_counts


def distance(left, right):
    return (int.from_bytes(left) ^ int.from_bytes(right)).bit_count()


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 600),
    st.integers(1, 17),
    st.integers(1, 12),
    st.sampled_from([2, 256]),
)
def test_index_finds_nearest_codes(n_codes, n_bytes, k, n_values):
    rng = np.random.default_rng(n_codes)
    codes = rng.integers(n_values, size=(n_codes + 3, n_bytes), dtype="u1")
    queries, items = codes[:4], codes[3:]
    for query, distances, rows in zip(queries, *MultiIndex(items).search(queries, k)):
        expected = sorted(
            (distance(query, item), row) for row, item in enumerate(items)
        )
        assert list(zip(distances, rows)) == expected[:k]


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 600), st.integers(1, 12), st.lists(st.integers(0, 24), min_size=1)
)
def test_search_excludes_only_codes_beyond_distance_bound(n_codes, k, bounds):
    codes = np.random.default_rng(k).integers(
        256, size=(len(bounds) + n_codes, 3), dtype="u1"
    )
    queries, items = np.split(codes, [len(bounds)])
    results = MultiIndex(items).search(queries, k, bounds)
    for query, bound, distances, rows in zip(queries, bounds, *results):
        nearest = sorted(
            (distance(query, item), row) for row, item in enumerate(items)
        )[:k]
        assert list(zip(distances, rows)) == [
            neighbor for neighbor in nearest if neighbor[0] <= bound
        ]


def test_sharded_search_is_exact_with_ties_and_edge_case_rows(spark):
    rng = random.Random(0)
    valid_rows = [(n, b"same" if n % 3 == 0 else rng.randbytes(4)) for n in range(300)]
    valid_rows += [(300, b"longer code"), (301, b"longer cods")]
    rows = [*valid_rows, *valid_rows[:20], (None, b"same"), (310, None), (320, b"")]
    items_df = create_literal_df(spark, rows, "id long, code binary").withColumn(
        "distance", lit(-1)
    )
    unmatched_query_df = create_literal_df(spark, [(330, b"x", 0)], items_df.schema)
    queries_df = items_df.filter("id % 10 = 0").union(unmatched_query_df)
    result_df = find_nearest_codes(
        items_df, queries_df, "id", 5, codes_per_shard=50, queries_per_block=8
    )

    def get_expected_neighbors(code):
        return sorted(
            (distance(code, c), n) for n, c in valid_rows if len(c) == len(code)
        )[:5]

    assert collect_row_counts(result_df) == Counter(
        (query_id, rank, neighbor_id, dist)
        for query_id, code in valid_rows[::10]
        for rank, (dist, neighbor_id) in enumerate(
            get_expected_neighbors(code), start=1
        )
    )


def test_binarize_vectors_encodes_signs(spark):
    vectors = [[1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 3.0], [], None]
    df = create_literal_df(spark, enumerate(vectors), "id long, vector array<float>")
    codes = [row.code for row in binarize_vectors(df, "vector").orderBy("id").collect()]
    assert codes == [bytes([0b10000100, 0b10000000]), None, None]
