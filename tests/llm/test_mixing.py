"""Test source mixing: targets, sampling, and consistency of the usage, block and document views."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from bestiary.llm.mixing import (
    compute_capped_targets,
    draw_source_counts,
    mix_sources,
    permute,
)
from bestiary.llm.queries import rotating_weights
from tests import support
from tests.llm.corpora import collect_by_key, documents

BLOCK_WORDS = 8


def make_numbered_words(doc_id, n_words):
    return " ".join(f"{doc_id}:{n}" for n in range(n_words))


@pytest.fixture(scope="module")
def docs(spark):
    """Create documents in which each word encodes its document id and position."""
    sources = ["hot"] * 60 + ["b"] * 20 + ["B"] * 3 + [None] * 17
    texts = [make_numbered_words(n, 1500 if n == 0 else n % 37) for n in range(100)]
    df = documents(spark, [*texts, None], [*sources, "é"]).withColumn(
        "size", lit("mine")
    )
    return df.union(df.filter("doc_id < 5"))


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, rotating_weights, block_words=BLOCK_WORDS, shard_blocks=50)


@pytest.fixture(scope="module")
def usage(mix):
    return collect_by_key(mix.usage())


def test_caps_targets_and_redistributes_excess():
    assert compute_capped_targets([100, 100], [1, 3], 1.0, 3) == [50, 150]
    assert compute_capped_targets([880, 100, 20, 0], [1, 2, 3, 1], 1.0, 3) == [
        640,
        300,
        60,
        0,
    ]
    assert compute_capped_targets([10, 90], [1, 0], 2.0, 3) == [30, 0]


def test_each_source_meets_target_and_samples_documents_evenly(usage):
    sources = ["B", "b", "hot", "é", None]
    sizes = [
        sum(row.size for row in usage.values() if row.source == source)
        for source in sources
    ]
    assert len(usage) == 101
    for source, size, target in zip(
        sources, sizes, compute_capped_targets(sizes, [1, 2, 3, 1, 2], 1.0, 3)
    ):
        rows = [row for row in usage.values() if row.source == source]
        assert {(row.source_size, row.target) for row in rows} == {(size, target)}
        assert abs(sum(row.taken for row in rows) - target) <= BLOCK_WORDS / 2
        epochs = target / max(size, 1)
        assert all(
            np.floor(epochs) * r.size <= r.taken <= np.ceil(epochs) * r.size
            for r in rows
        )


def test_blocks_fill_every_slot_with_sampled_words(mix, usage):
    blocks = mix.blocks().collect()
    assert sorted((b.shard, b.slot) for b in blocks) == [
        divmod(n, 50) for n in range(len(blocks))
    ]
    partial_block_counts = Counter(
        block.source for block in blocks if len(block.words) != BLOCK_WORDS
    )
    assert max(partial_block_counts.values(), default=0) <= 3
    word_counts = Counter(word for block in blocks for word in block.words)
    words_per_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert words_per_doc == Counter(
        {doc_id: row.taken for doc_id, row in usage.items()}
    )

    rows = mix.documents().collect()
    assert Counter(word for row in rows for word in row.text.split()) == word_counts
    assert {row.size for row in rows} == {"mine"}


def test_mix_is_deterministic_regardless_of_partitioning(spark, docs, usage):
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "11",
    }
    with support.settings(spark, shuffle_conf):
        repartitioned_mix = mix_sources(
            docs.repartition(3), rotating_weights, block_words=BLOCK_WORDS
        )
        assert collect_by_key(repartitioned_mix.usage()) == usage


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(0, 2**63))
def test_permute_returns_each_index_once(size, key):
    shuffled = permute(
        np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
    )
    assert sorted(shuffled) == list(range(size))


@settings(deadline=None)
@given(st.lists(st.integers(0, 200), min_size=1, max_size=6), st.integers(5, 60))
def test_independently_computed_shard_counts_sum_to_quotas(quotas, shard_blocks):
    cumulative_counts = np.zeros(len(quotas), int)
    for shard, first_block in enumerate(range(0, sum(quotas), shard_blocks)):
        counts, offsets = draw_source_counts(
            np.array(quotas), shard, shard_blocks, seed=0
        )
        assert offsets.tolist() == cumulative_counts.tolist() and counts.min() >= 0
        assert counts.sum() == min(shard_blocks, sum(quotas) - first_block)
        cumulative_counts += counts
    assert cumulative_counts.tolist() == quotas
