"""Exact k-nearest-neighbour search without an all-pairs comparison.

Points are partitioned into spatial cells with roughly equal counts, one task per cell. Each point
first searches its own cell. The distance to the farthest neighbour found becomes its search radius,
and the point is then sent only to the other cells within that radius. No valid candidate is pruned,
so the result matches a brute-force search, up to ties.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, element_at, inline, sqrt

from bestiary.operators.frames import shuffle_partitions, deterministic_sample
from bestiary.operators.kd_tree import KdTree, search_knn
from bestiary.operators.ordering import top_per_group
from bestiary.session import ship_modules_with_tasks
from bestiary.sources.scratch import materialize, materialize_with_counts

POINTS_PER_CELL = range(4_000, 500_000)
SAMPLED_PER_CELL = 64
MAX_CELLS = 2**16

_PAIRS = "id bigint, neighbor_id bigint, squared double"

ship_modules_with_tasks(__name__, KdTree.__module__)


def nearest_neighbors(
    rows: DataFrame, key: str, columns: Sequence[str], count: int
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each row, excluding the row itself.

    Returns ``key``, ``neighbor_id``, ``place`` (the rank) and the Euclidean ``distance``. ``key``
    must be a unique integer column, and ``columns`` a small set of non-null numeric columns.
    """
    axes = [f"x{index}" for index in range(len(columns))]
    coordinates = [col(column).cast("double") for column in columns]
    points = rows.select(col(key).cast("bigint"), *coordinates).toDF("id", *axes)
    points, n_points, _ = materialize_with_counts(points)
    tree = _partition_into_cells(points, axes, n_points)
    local_knn = materialize(_search_own_cells(points, axes, tree, count))
    pairs = local_knn.select("id", inline(arrays_zip("neighbor_id", "squared")))
    if tree.leaves > 1:
        pairs = pairs.unionByName(_search_other_cells(local_knn, axes, tree, count))
    pairs = pairs.filter((col("id") != col("neighbor_id")) & (col("squared") < np.inf))
    pairs = pairs.select(
        col("id").alias(key), "neighbor_id", sqrt("squared").alias("distance")
    )
    nearest = top_per_group(pairs, [key], ["distance", "neighbor_id"], count)
    return nearest.select(key, "neighbor_id", "place", "distance")


def _partition_into_cells(points: DataFrame, axes: list[str], size: int) -> KdTree:
    """Build a k-d tree from a sample, targeting one cell per task within the cell size limits."""
    points_per_task = size // shuffle_partitions(points.sparkSession) + 1
    cell_size = min(max(points_per_task, POINTS_PER_CELL.start), POINTS_PER_CELL.stop)
    depth = min(size // cell_size, MAX_CELLS - 1).bit_length()
    sample = deterministic_sample(
        points, "id", size, max(SAMPLED_PER_CELL * 2**depth, 2_000)
    ).toArrow()
    return KdTree(*_as_arrays(sample, axes), depth)


def _search_own_cells(
    points: DataFrame, axes: list[str], tree: KdTree, count: int
) -> DataFrame:
    """Add each point's ``cell`` and arrays of its nearest points in that cell, including itself."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = tree.leaf_of(*_as_arrays(batch, axes))
            yield batch.append_column("cell", pa.array(cells, pa.int32()))

    def search_cell(cell: pa.Table) -> pa.Table:
        ids, coordinates = _as_arrays(cell, axes)
        results = search_knn(
            ids, coordinates, coordinates, np.full(len(ids), np.inf), count + 1
        )
        offsets = np.arange(len(ids) + 1) * (count + 1)
        for name, values in zip(("neighbor_id", "squared"), results):
            cell = cell.append_column(
                name, pa.ListArray.from_arrays(offsets, values.ravel())
            )
        return cell

    schema = f"{points.schema.toDDL()}, cell int"
    return _group_by_cell(points.mapInArrow(assign_cells, schema), tree).applyInArrow(
        search_cell, f"{schema}, neighbor_id array<bigint>, squared array<double>"
    )


def _search_other_cells(
    local_knn: DataFrame, axes: list[str], tree: KdTree, count: int
) -> DataFrame:
    """Find cross-cell neighbours that are closer than each point's farthest local neighbour."""
    bounds = [array(*map(agg, axes)) for agg in (F.min, F.max)]
    tree.enclose(*map(np.array, zip(*local_knn.groupBy("cell").agg(*bounds).collect())))

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_cells = batch["cell"].to_numpy()
            sq_radii = batch["reach"].to_numpy()
            for cell, rows in tree.leaves_within(_as_arrays(batch, axes)[1], sq_radii):
                queries = batch.drop_columns("cell").take(
                    rows[source_cells[rows] != cell]
                )
                target_cells = pa.array(np.full(len(queries), cell, np.int32))
                yield queries.append_column("cell", target_cells)

    def search_cell(cell: pa.Table, queries: pa.Table) -> pa.Table:
        ids, query_points = _as_arrays(queries, axes)
        sq_radii = queries["reach"].to_numpy()
        neighbor_ids, sq_dists = search_knn(
            *_as_arrays(cell, axes), query_points, sq_radii, count
        )
        rows, ranks = np.nonzero(sq_dists < np.inf)
        return pa.table(
            {
                "id": ids[rows],
                "neighbor_id": neighbor_ids[rows, ranks],
                "squared": sq_dists[rows, ranks],
            }
        )

    queries_df = local_knn.select(
        "id", *axes, element_at("squared", -1).alias("reach"), "cell"
    )
    queries_by_cell = _group_by_cell(
        queries_df.mapInArrow(route_queries, queries_df.schema), tree
    )
    points_by_cell = _group_by_cell(local_knn.select("id", *axes, "cell"), tree)
    return points_by_cell.cogroup(queries_by_cell).applyInArrow(search_cell, _PAIRS)


def _group_by_cell(rows: DataFrame, tree: KdTree) -> GroupedData:
    """Group into one partition per cell. Cells are small but CPU-heavy, so avoid coalescing."""
    return rows.repartitionById(tree.leaves, "cell").groupBy("cell")


def _as_arrays(
    rows: pa.Table | pa.RecordBatch, axes: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), np.column_stack(
        [rows[axis].to_numpy() for axis in axes]
    )
