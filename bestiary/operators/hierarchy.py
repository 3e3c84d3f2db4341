"""Traverse parent-child hierarchies of any depth, including those with cycles.

Edges are rows with integer ``node`` and ``parent`` columns. The operators use pointer jumping to
double the distance covered on each iteration, so a chain of a million edges takes about twenty
joins. Each iteration is materialized to shared storage, and only counts are returned to the driver
to check for convergence.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from bestiary.operators.frames import union_all
from bestiary.operators.joins import salted_join
from bestiary.sources.scratch import materialize, materialize_with_counts


def trace_roots(parents: DataFrame, separator: str | None = None) -> DataFrame:
    """Return each node's ``root``, ``depth`` and, given a separator, its ``path`` from the root.

    ``parents`` must have one row per node, with a null parent for roots, and every parent must
    also be a node. The results are null for nodes in a cycle and their descendants.
    """
    # Each row is a partial path from its node up to ``root``, whose own parent is ``parent``.
    initial_columns = {"root": col("node"), "depth": lit(0).cast("bigint")}
    updated_columns = {
        "parent": col("next.parent"),
        "root": col("next.root"),
        "depth": col("depth") + 1 + col("next.depth"),
    }
    if separator is not None:
        initial_columns["path"] = col("node").cast("string")
        updated_columns["path"] = concat("next.path", lit(separator), "path")
    is_pending = isnotnull("parent")

    paths, n_paths, n_pending = materialize_with_counts(
        parents.withColumns(initial_columns), is_pending
    )
    resolved = []
    # If an iteration resolves no paths, all remaining nodes are in a cycle or descend from one.
    while 0 < n_pending < n_paths:
        extended = _join_next_node(
            paths.filter(is_pending), "parent", union_all([paths, *resolved])
        )
        resolved.append(paths.filter(~is_pending))
        extended = extended.withColumns(updated_columns).drop("next")
        paths, n_paths, n_pending = materialize_with_counts(extended, is_pending)
    result_columns = [
        when(~is_pending, col(name)).alias(name) for name in initial_columns
    ]
    return union_all([paths, *resolved]).select("node", *result_columns)


def cycle_members(parents: DataFrame) -> DataFrame:
    """Return each node that is in a cycle, with the cycle's smallest node id as ``cycle``.

    ``parents`` must have at most one row per node. Each iteration prunes nodes that point outside
    the graph or have no incoming pointer, until only cycles remain. Each node also tracks the
    minimum id along the path it has covered.
    """
    edges = (
        parents.select("node", "parent", "node")
        .toDF("node", "target", "cycle")
        .dropna()
    )
    pointers, n_nodes, _ = materialize_with_counts(edges)
    while n_nodes:
        targets = pointers.select(col("target").alias("node")).distinct()
        extended = _join_next_node(
            pointers.join(targets, "node", "left_semi"), "target", pointers, pointers
        ).select(
            "node",
            col("next.target").alias("target"),
            least("cycle", "next.cycle").alias("cycle"),
            (col("next.cycle") < col("cycle")).alias("has_learned"),
        )
        previous_n_nodes = n_nodes
        pointers, n_nodes, n_updated = materialize_with_counts(
            extended, col("has_learned")
        )
        if n_nodes == previous_n_nodes and not n_updated:
            break
    return pointers.select("node", "cycle")


def ancestors(edges: DataFrame) -> DataFrame:
    """Return the transitive closure: each ``node``, ``ancestor`` and their shortest ``distance``.

    A node may have multiple parents and is never listed as its own ancestor. Any shortest path
    longer than the distance covered so far starts with a shortest path of exactly that length,
    so only those paths need to be extended.
    """
    direct = edges.filter(col("node") != col("parent")).select(
        "node", col("parent").alias("ancestor"), lit(1).cast("bigint").alias("distance")
    )
    new_paths, frontier_size, _ = materialize_with_counts(direct.distinct())
    closure, max_distance = new_paths, 1
    while frontier_size:
        extended = _join_next_node(
            new_paths.filter(col("distance") == max_distance), "ancestor", closure
        ).select(
            "node",
            "next.ancestor",
            (col("next.distance") + max_distance).alias("distance"),
        )
        shortest = (
            extended.filter(col("node") != col("ancestor"))
            .groupBy("node", "ancestor")
            .agg(F.min("distance").alias("distance"))
            .join(closure, ["node", "ancestor"], "left_anti")
        )
        max_distance *= 2
        new_paths, _, frontier_size = materialize_with_counts(
            shortest, col("distance") == max_distance
        )
        closure = closure.unionByName(new_paths)
    return closure


def components(input_edges: DataFrame) -> DataFrame:
    """Find undirected connected components, using the smallest node id of each as ``component``.

    The smallest node of each component is omitted from the result. Each iteration attaches every
    node to its smallest lower-id neighbour, contracts the resulting trees to their roots and
    continues with the edges between roots. Every two iterations at least halve the number of
    nodes that still have edges.
    """
    root_mappings = []
    edges, n_edges, _ = materialize_with_counts(
        _orient_edges(input_edges, "node", "parent")
    )
    while n_edges:
        parent_nodes = edges.select(col("parent").alias("node"))
        by_node = edges.unionByName(parent_nodes, allowMissingColumns=True).groupBy(
            "node"
        )
        roots = trace_roots(by_node.agg(F.min("parent").alias("parent"))).select(
            "node", "root"
        )
        root_mappings.append(roots)
        remapped_edges = _join_next_node(edges, "node", roots).select(
            col("next.root").alias("upper"), "parent"
        )
        contracted_edges = _orient_edges(
            _join_next_node(remapped_edges, "parent", roots, edges),
            "upper",
            "next.root",
        )
        edges, n_edges, _ = materialize_with_counts(contracted_edges)

    # Propagate the final roots back through the mappings, starting from the last and smallest.
    merged = root_mappings.pop() if root_mappings else edges.toDF("node", "root")
    for mapping in reversed(root_mappings):
        joined = _join_next_node(mapping, "root", materialize(merged), how="left")
        merged = joined.select("node", coalesce("next.root", "root").alias("root"))
    return merged.filter(col("node") != col("root")).toDF("node", "component")


def _orient_edges(rows: DataFrame, column: str, other: str) -> DataFrame:
    endpoints = greatest(column, other).alias("node"), least(column, other).alias(
        "parent"
    )
    return rows.filter(col(column) != col(other)).select(*endpoints).distinct()


def _join_next_node(
    rows: DataFrame,
    join_key: str,
    targets: DataFrame,
    keys_like: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join ``join_key`` to ``targets.node``, adding each matching row as the struct ``next``."""
    lookup = targets.select(col("node").alias(join_key), struct("*").alias("next"))
    return salted_join(rows, lookup, on=join_key, how=how, keys_like=keys_like)
