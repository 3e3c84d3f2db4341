"""Exact set similarity join using recursive Voronoi partitioning.

Two sets are linked if their Jaccard distance is at most a radius r. A region that fits in one task
is joined locally. Larger regions are split by pivots: each member is assigned to its nearest pivot
(its primary region) and replicated to every lower-indexed pivot that is at most 2r farther away.
By the triangle inequality, this window covers all of its matches in lower-indexed regions.
Replicas are flagged in the ``guest`` bitmask, and replicas from the same split are not compared
with each other, so each candidate pair is evaluated exactly once.

A region that pivots cannot split, such as a cluster of near-duplicates, is partitioned into rings
of width r around its centre, and only blocks in the same or adjacent rings are compared. The
innermost ring (the core) is linked without comparisons. Pairs are never materialized as rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from bestiary.llm.batches import map_in_arrow
from bestiary.llm.shingles import symmetric_difference_sizes, jaccard_distances, unpack
from bestiary.operators.frames import union_all
from bestiary.operators.joins import salted_join
from bestiary.operators.ordering import top_per_group
from bestiary.sources.scratch import materialize, materialize_with_counts

REGION_DOCS = 256
REGION_SHINGLES = 1 << 20
PIVOT_SAMPLE = 64
MAX_PIVOTS = 16
MAX_DEPTH = 16
# A split is accepted only if at most this fraction of the sample's pairs still need comparing.
MAX_REMAINING_WORK = 0.75

# Tolerance that widens windows and narrows the core by far more than any rounding error.
_SLACK = 1e-9
_MIN_RING_WIDTH = 0.01
_CORE = 0
# Bit n of ``guest`` flags a replica created at depth n; two high bits identify a tile's blocks.
_FIRST_BLOCK, _SECOND_BLOCK = 1 << 61, 1 << 62
_MEMBER = ("doc_id", "copies", "size", "guest", "shingles")


@dataclass(frozen=True)
class JoinSettings:
    """Join configuration: minimum similarity, whether to count links, and per-task size limits."""

    threshold: Fraction
    count_links: bool = True
    region_docs: int = REGION_DOCS
    region_shingles: int = REGION_SHINGLES

    @property
    def radius(self) -> float:
        return float(1 - self.threshold)


def join_within_regions(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Run a similarity self-join within each ``region``.

    Each row of ``sets`` has a ``doc_id``, its number of ``copies``, and ``size`` sorted hashes
    packed in ``shingles``. Each output row is an edge from a ``node`` to a ``parent`` reachable
    through links; these edges have the same connected components as the full similarity graph.
    If ``count_links`` is set, a node's ``n_links`` values sum to the total copies of its neighbors.
    """
    members = sets.withColumn("guest", lit(0).cast("bigint"))
    members = members.select(col("region").cast("string"), *_MEMBER)
    leaf_dfs, ring_dfs = [], []
    for depth in count():
        loads = members.groupBy("region").agg(
            ceil(F.sum(_task_load_fraction(settings))).alias("n_pieces")
        )
        oversized, n_oversized, _ = materialize_with_counts(
            loads.filter("n_pieces > 1")
        )
        if not n_oversized:
            leaf_dfs.append(members)
            break
        leaf_dfs.append(salted_join(members, oversized, on="region", how="left_anti"))
        members_to_split = salted_join(members, oversized, on="region")
        assigned = materialize(_divide(members_to_split, depth, settings))
        ring_dfs.append(assigned.filter(isnotnull("ring")))
        members = assigned.filter(isnull("ring")).drop("ring")

    tiles = union_all(leaf_dfs).groupBy("region").agg(_collect_members()).drop("region")
    if not ring_dfs:
        return _join_tiles(tiles, settings)
    blocks = _split_rings_into_blocks(union_all(ring_dfs), settings)
    return _join_tiles(tiles.union(_build_ring_tiles(blocks)), settings).unionByName(
        _build_core_links(blocks)
    )


def choose_pivots(sample: Sequence[np.ndarray], radius: float) -> list[np.ndarray]:
    """Greedily select pivots from ``sample`` that are more than ``2 * radius`` apart.

    Return an empty list if splitting on them would prune too few comparisons.
    """
    distances = jaccard_distances(sample, sample)
    selected = [0]
    for candidate in range(1, len(sample) // 2):
        if (
            len(selected) < MAX_PIVOTS
            and distances[candidate, selected].min() > 2 * radius
        ):
            selected.append(candidate)
    holdout = distances[len(sample) // 2 :, selected]
    is_primary, is_replica = voronoi_windows(holdout, radius)
    n_primary = is_primary.sum(axis=0)
    n_replica = is_replica.sum(axis=0)
    should_split = (
        n_primary @ (n_primary + 2 * n_replica)
        <= MAX_REMAINING_WORK * len(holdout) ** 2
    )
    return [sample[index] for index in selected] if should_split else []


def voronoi_windows(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return member-by-pivot boolean masks of primary and replica assignments.

    If x's nearest pivot is p, y's nearest pivot is q, and d(x, y) <= r, then
    d(y, p) <= d(x, p) + r <= d(x, q) + r <= d(y, q) + 2r.
    """
    pivots = np.arange(distances.shape[1])
    nearest = distances.argmin(axis=1, keepdims=True)
    in_window = distances <= distances.min(axis=1, keepdims=True) + 2 * radius + _SLACK
    return pivots == nearest, in_window & (pivots < nearest)


def _task_load_fraction(settings: JoinSettings) -> Column:
    """Return the fraction of task capacity a member uses, capped at 0.5 so any two always fit."""
    shingle_load = col("size") / settings.region_shingles
    return least(greatest(shingle_load, lit(1 / settings.region_docs)), lit(0.5))


def _collect_members(*extra_columns: str) -> Column:
    return collect_list(struct(*_MEMBER, *extra_columns)).alias("members")


def _divide(members: DataFrame, depth: int, settings: JoinSettings) -> DataFrame:
    """Assign members of oversized regions to subregions or to a ``ring``.

    Each region is hash-partitioned into chunks, and its sample is replicated to every chunk.
    """
    doc_hash = xxhash64("doc_id", lit(depth))
    sample = top_per_group(members, ["region"], [doc_hash, "doc_id"], PIVOT_SAMPLE)
    within_budget = (col("place") - 1) * col("size") <= settings.region_shingles
    chunk_ids = explode(sequence(lit(0), col("n_pieces") - 1))
    chunks = members.withColumn("piece", pmod(doc_hash, "n_pieces")).unionByName(
        sample.filter(within_budget).withColumn("piece", chunk_ids),
        allowMissingColumns=True,
    )
    grouped = chunks.groupBy("region", "piece").agg(_collect_members("region", "place"))

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in batch["members"]):
            rows = pa.Table.from_struct_array(chunk.values)
            yield from _partition_members(rows, depth, settings).to_batches()

    schema = "doc_id long, copies long, size long, guest long, shingles binary, region string"
    return map_in_arrow(
        grouped.select("members"), partition_batches, f"{schema}, ring long"
    )


def _partition_members(rows: pa.Table, depth: int, settings: JoinSettings) -> pa.Table:
    sample = unpack(
        rows.filter(pc.is_valid(rows["place"])).sort_by("place")["shingles"]
    )
    members = rows.filter(pc.is_null(rows["place"]))
    sets = unpack(members["shingles"])
    pivots = choose_pivots(sample, settings.radius) if depth < MAX_DEPTH else []
    if not sets:
        updates = {"ring": pa.nulls(0, pa.int64())}
    elif pivots:
        is_primary, is_replica = voronoi_windows(
            jaccard_distances(sets, pivots), settings.radius
        )
        member_idx, pivot_idx = np.nonzero(is_primary | is_replica)
        members, region = members.take(member_idx), rows["region"][0].as_py()
        updates = {
            "region": [f"{region}.{index}" for index in pivot_idx],
            "guest": members["guest"].to_numpy()
            | is_replica[member_idx, pivot_idx] * (1 << depth),
            "ring": pa.nulls(len(members), pa.int64()),
        }
    else:
        updates = _assign_rings(
            sets, members["guest"].to_numpy() != 0, sample, settings
        )
    return pa.table({name: members[name] for name in (*_MEMBER, "region")} | updates)


def _assign_rings(
    sets: list[np.ndarray],
    is_replica: np.ndarray,
    sample: list[np.ndarray],
    settings: JoinSettings,
) -> dict:
    """Assign each set to a ring and encode it as its symmetric difference from the centre.

    The centre is the set of shingles found in a majority of the sample. The encoding preserves
    pairwise symmetric differences and is compact for near-duplicates.
    """
    shingles, doc_freq = np.unique(np.concatenate(sample), return_counts=True)
    centre = shingles[2 * doc_freq > len(sample)]
    # Sets within half the radius of the centre are all linked to each other. When links are not
    # counted, they only need to be linked to the sampled member nearest the centre.
    cutoff = settings.radius / 2
    if not settings.count_links:
        cutoff = max(
            cutoff, settings.radius - jaccard_distances(sample, [centre]).min() - _SLACK
        )
    core_dist = jaccard_distances(sets, [centre])[:, 0] - cutoff + _SLACK
    rings = np.ceil(core_dist / max(settings.radius + _SLACK, _MIN_RING_WIDTH)).astype(
        np.int64
    )
    # Two replicas may be compared elsewhere, so exclude them from the core when counting links.
    min_ring = _CORE + (is_replica & settings.count_links)
    differences = [np.setxor1d(s, centre, assume_unique=True).tobytes() for s in sets]
    return {"shingles": differences, "ring": np.maximum(rings, min_ring)}


def _split_rings_into_blocks(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Split rings into blocks of half a task's capacity and attach per-region ``rings`` stats."""
    rings = members.groupBy("region", "ring").agg(
        struct(
            ceil(2 * F.sum(_task_load_fraction(settings))).alias("n_blocks"),
            F.sum("copies").alias("copies"),
            F.min("doc_id").alias("first"),
        ).alias("summary")
    )
    summaries = map_from_entries(collect_list(struct("ring", "summary"))).alias("rings")
    regions = materialize(rings.groupBy("region").agg(summaries))
    block = pmod(xxhash64("doc_id"), col("rings")[col("ring")]["n_blocks"]).alias(
        "block"
    )
    blocks = salted_join(members, regions, on="region").groupBy("region", "ring", block)
    return salted_join(
        materialize(blocks.agg(_collect_members())), regions, on="region"
    )


def _build_ring_tiles(blocks: DataFrame) -> DataFrame:
    """Build a tile per block and per block pair at most one ring apart, except within the core."""
    ring = col("ring")
    other_ring = col("other_ring")
    n_other_blocks = try_element_at("rings", other_ring)["n_blocks"]
    block_pairs = (
        blocks.withColumn("other_ring", explode(sequence(ring - 1, ring + 1)))
        .filter((ring != _CORE) | (other_ring != _CORE))
        .withColumn("other_block", explode(sequence(lit(0), n_other_blocks - 1)))
    )
    key = array(ring, "block")
    other_key = array(other_ring, "other_block")
    side = (
        when(key < other_key, _FIRST_BLOCK)
        .when(key > other_key, _SECOND_BLOCK)
        .otherwise(0)
    )
    tagged = transform(
        "members", lambda m: m.withField("guest", m["guest"].bitwiseOR(side))
    )
    tiles = block_pairs.groupBy(
        "region", least(key, other_key), greatest(key, other_key)
    )
    return tiles.agg(flatten(collect_list(tagged)).alias("members")).select("members")


def _build_core_links(blocks: DataFrame) -> DataFrame:
    core = col("rings")[col("ring")].alias("core")
    members = blocks.filter(col("ring") == _CORE).select(core, inline("members"))
    return members.select(
        col("doc_id").alias("node"),
        col("core.first").alias("parent"),
        (col("core.copies") - col("copies")).alias("n_links"),
    )


def _join_tiles(tiles: DataFrame, settings: JoinSettings) -> DataFrame:
    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            numeric_columns = [members.field(name).to_numpy() for name in _MEMBER[:-1]]
            columns = [*numeric_columns, unpack(members.field("shingles"))]
            offsets = np.cumsum([0, *batch["members"].value_lengths().to_pylist()])
            results = [
                _join_tile(
                    settings.threshold, *(column[start:end] for column in columns)
                )
                for start, end in pairwise(offsets)
            ]
            yield pa.record_batch(
                list(np.hstack(results)), ["node", "parent", "n_links"]
            )

    return map_in_arrow(
        tiles, join_batches, "node bigint, parent bigint, n_links bigint"
    )


def _join_tile(
    threshold: Fraction,
    ids: np.ndarray,
    copies: np.ndarray,
    sizes: np.ndarray,
    replica_masks: np.ndarray,
    sets: list[np.ndarray],
) -> np.ndarray:
    """Return each linked member's id, minimum reachable id in the tile and neighbor copy count."""
    differences = symmetric_difference_sizes(sets, sets)
    totals = sizes[:, None] + sizes
    twice_intersection = totals - differences
    twice_union = totals + differences
    links = (
        threshold.denominator * twice_intersection >= threshold.numerator * twice_union
    )
    links &= (replica_masks[:, None] & replica_masks) == 0
    np.fill_diagonal(links, False)

    labels, prev_labels = ids, None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(links, labels, labels[:, None]).min(axis=1),
            labels,
        )
    return np.array([ids, labels, links @ copies])[:, links.any(axis=1)]
