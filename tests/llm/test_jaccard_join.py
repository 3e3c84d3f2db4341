"""Test the Jaccard join against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bestiary.llm import voronoi
from bestiary.llm.batches import splitmix64
from bestiary.llm.jaccard_join import drop_near_duplicates, jaccard_join
from bestiary.llm.neighborhoods import get_partition_schemes, hash_parts
from bestiary.llm.shingles import symmetric_difference_sizes, shingle_sets
from bestiary.llm.voronoi import JoinSettings, choose_pivots, join_within_regions
from bestiary.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    replace_random_words,
    make_random_text,
    split_words,
)
from tests.support import collect_row_counts


def shingles(text, width):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))
    } - {()}


def find_connected_components(n_nodes, edges):
    components = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((components[src], components[dst]))
        components = [
            low if component == high else component for component in components
        ]
    return components


def cluster_by_brute_force(sets, threshold):
    """Return the component id and link count of each set by comparing all pairs."""
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and len(a & b) >= threshold * len(a | b)
    ]
    counts = Counter(node for link in links for node in link)
    return find_connected_components(len(sets), links), [
        counts[index] for index in range(len(sets))
    ]


def make_mixed_corpus():
    cluster_text = make_random_text(1, 90)
    shared_prefix = make_random_text(2, 100)
    long_text = make_random_text(3, 20_000)
    chain = [make_random_text(4, 100)]
    for step in range(30):
        chain.append(replace_random_words(chain[-1], step, 1))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "two words", "É", "é"),
        *chain,
        *[cluster_text] * 20,
        *(replace_random_words(cluster_text, seed, 1 + seed % 3) for seed in range(40)),
        *(f"{shared_prefix} {make_random_text(100 + n, n)}" for n in range(1, 60, 3)),
        *(make_random_text(200 + seed, 40) for seed in range(20)),
        *(
            long_text,
            replace_random_words(long_text, 0, 50),
            f"{long_text} {make_random_text(5, 9000)}",
        ),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_components_and_link_counts_match_brute_force(spark):
    texts = make_mixed_corpus()
    docs = documents(spark, texts).withColumns(
        {"component_id": lit(-1), "region": lit("x")}
    )
    actual = collect_by_key(jaccard_join(docs, 3, 0.9, region_docs=12))
    sets = [shingles(text, 3) for text in texts]
    expected = zip(
        range(len(sets)), map(len, sets), *cluster_by_brute_force(sets, Fraction(9, 10))
    )
    assert sorted(map(tuple, actual.values())) == list(expected)


def test_drop_near_duplicates_keeps_one_document_per_component(spark):
    texts = make_mixed_corpus()
    component_ids, _ = cluster_by_brute_force(
        [shingles(text, 5) for text in texts], Fraction(4, 5)
    )
    docs = documents(
        spark, [*texts, texts[0], "no id"], ids=[*range(len(texts)), 0, None]
    )
    deduplicated_df = drop_near_duplicates(docs.withColumn("row", lit(7)))
    assert deduplicated_df.columns == [*docs.columns, "row"]
    expected = [
        (None, "no id"),
        *((doc_id, texts[doc_id]) for doc_id in set(component_ids)),
    ]
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == Counter(expected)


def test_threshold_is_inclusive_and_duplicate_ids_use_max_text(spark):
    words = make_random_text(0, 30).split()
    texts = [
        words[:12],
        words[:11],
        words[15:26],
        words[15:25],
        ["a"],
        ["zebra"],
        ["zebra"],
        ["b"],
    ]
    docs = documents(spark, list(map(" ".join, texts)), ids=[1, 2, 3, 4, 6, 6, 5, None])
    actual = collect_row_counts(
        jaccard_join(docs, 3, 0.9), "doc_id", "n_shingles", "component_id"
    )
    assert actual == Counter(
        [(1, 10, 1), (2, 9, 1), (3, 9, 3), (4, 8, 4), (5, 1, 5), (6, 1, 5)]
    )


def make_overlapping_sets(seed):
    """Generate a chain of clusters so that regions overlap, nest and finally split into rings."""
    rng, sets = random.Random(seed), []
    for start in range(0, 200, 2):
        for _ in range(30 if start % 50 == 0 else 2):
            elements = rng.sample(range(start, start + 60), 60 - rng.randrange(4))
            sets.append({*elements, *rng.sample(range(1000, 1020), rng.randrange(4))})
    return sets


def compute_sorted_hashes(numbers):
    return np.sort(splitmix64(np.array(list(numbers), np.uint64)))


@pytest.mark.parametrize("count_links", [True, False])
def test_regions_split_recursively_and_count_each_pair_once(
    spark, monkeypatch, count_links
):
    divide_spy = Mock(wraps=voronoi._divide)
    monkeypatch.setattr(voronoi, "_divide", divide_spy)
    sets = make_overlapping_sets(0)
    threshold = Fraction(9, 10)
    rows = [
        ("all", n, 1, len(elements), compute_sorted_hashes(elements).tobytes())
        for n, elements in enumerate(sets)
    ]
    members_df = create_literal_df(
        spark,
        rows,
        "region string, doc_id long, copies long, size long, shingles binary",
    )
    links = join_within_regions(
        members_df, JoinSettings(threshold, count_links, region_docs=24)
    ).collect()
    assert divide_spy.call_count >= 3
    components, counts = cluster_by_brute_force(sets, threshold)
    assert (
        find_connected_components(len(sets), [(row.node, row.parent) for row in links])
        == components
    )
    if count_links:
        assert [
            sum(r.n_links for r in links if r.node == n) for n in range(len(sets))
        ] == counts


def test_pivots_split_distinct_clusters_but_not_single_cluster_or_disjoint_sets():
    clustered_sets = [
        compute_sorted_hashes([*range(n % 4 * 100, n % 4 * 100 + 50), 1000 + n])
        for n in range(64)
    ]
    assert len(choose_pivots(clustered_sets, 0.1)) == 4
    assert choose_pivots(clustered_sets[::4], 0.1) == []
    assert (
        choose_pivots(
            [compute_sorted_hashes(range(10 * n, 10 * n + 10)) for n in range(64)], 0.1
        )
        == []
    )


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 900), st.floats(0, 1), st.integers(1, 10), st.integers(0, 10**6))
def test_similar_sets_share_a_partition_hash(
    n_common, split_fraction, threshold_tenths, start
):
    threshold = Fraction(threshold_tenths, 10)
    union_size = int(n_common / threshold)
    n_left_only = round(split_fraction * (union_size - n_common))
    sets = range(start, start + n_left_only + n_common), range(
        start + n_left_only, start + union_size
    )
    left_hashes, right_hashes = (
        {
            part_hash
            for bits, quota in get_partition_schemes(len(elements), threshold)
            for part_hash in hash_parts(compute_sorted_hashes(elements), bits, quota)[
                :quota
            ].tolist()
        }
        for elements in sets
    )
    assert left_hashes & right_hashes


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \n\x0b\xa0", max_size=30), min_size=1, max_size=6
    )
)
def test_shingle_hashing_preserves_symmetric_difference_sizes(texts):
    sets = [shingles(t, 3) for t in texts]
    hashes = shingle_sets(pa.array(texts, pa.string()), 3)
    assert list(map(len, hashes)) == list(map(len, sets))
    expected = [[len(left ^ right) for right in sets] for left in sets]
    assert symmetric_difference_sizes(hashes, hashes).tolist() == expected
    assert symmetric_difference_sizes(hashes[:1], hashes).tolist() == expected[:1]
