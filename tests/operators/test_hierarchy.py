"""Test the pointer-doubling operators against breadth-first search."""

from collections import defaultdict
from random import Random

import pytest

from bestiary.operators import hierarchy
from bestiary.operators.frames import create_literal_df
from tests.support import collect_row_counts


def make_graph_with_cycles():
    """Build a parent map with shuffled IDs: a long chain, a star, and cycles of varying length with tails."""
    ids = iter(Random(0).sample(range(-500, 500), 1000))
    parents = {}

    def add_chain(length, parent):
        nodes = [next(ids) for _ in range(length)]
        parents.update(zip(nodes, [*nodes[1:], parent]))
        return nodes

    hub = add_chain(70, None)[5]
    for _ in range(80):
        add_chain(1, hub)
    add_chain(1, None)
    for length in (1, 2, 8, 37):
        cycle = add_chain(length, None)
        parents[cycle[-1]] = cycle[0]
        add_chain(11, cycle[0])
    return parents


PARENTS = make_graph_with_cycles()
EXTRA_EDGES = list(
    zip(Random(1).sample(list(PARENTS), 6), Random(2).sample(list(PARENTS), 6))
)
EDGES = [*PARENTS.items(), *EXTRA_EDGES, *EXTRA_EDGES]


def make_edges_df(spark, edges):
    return create_literal_df(spark, edges, "node bigint, parent bigint")


def compute_distances(start, edges):
    adjacency = defaultdict(set)
    for node, parent in edges:
        if node is not None and parent is not None:
            adjacency[node].add(parent)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return distances


def test_trace_roots_returns_root_depth_and_path(spark, as_if_large):
    expected = {}
    for node in PARENTS:
        path = list(compute_distances(node, PARENTS.items()))
        root_info = path[-1], len(path) - 1, "/".join(map(str, reversed(path)))
        expected[node, *(root_info if PARENTS[path[-1]] is None else [None] * 3)] = 1
    assert (
        collect_row_counts(
            hierarchy.trace_roots(make_edges_df(spark, PARENTS.items()), "/")
        )
        == expected
    )


def test_cycle_members_returns_only_nodes_in_cycles(spark):
    paths = {node: list(compute_distances(node, PARENTS.items())) for node in PARENTS}
    expected = {
        (node, min(path)): 1
        for node, path in paths.items()
        if PARENTS[path[-1]] == node
    }
    assert len(expected) == 1 + 2 + 8 + 37
    assert (
        collect_row_counts(
            hierarchy.cycle_members(make_edges_df(spark, PARENTS.items()))
        )
        == expected
    )


def test_ancestors_returns_shortest_distances(spark):
    expected = {
        (node, ancestor, distance): 1
        for node in PARENTS
        for ancestor, distance in compute_distances(node, EDGES).items()
        if ancestor != node
    }
    assert (
        collect_row_counts(hierarchy.ancestors(make_edges_df(spark, EDGES))) == expected
    )


def test_components_are_labeled_by_min_node_id(spark):
    edges = [*PARENTS.items(), *EXTRA_EDGES[:2]]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    component_ids = {
        node: min(compute_distances(node, undirected_edges)) for node in PARENTS
    }
    expected = {
        (node, component_id): 1
        for node, component_id in component_ids.items()
        if node != component_id
    }
    assert (
        collect_row_counts(hierarchy.components(make_edges_df(spark, edges)))
        == expected
    )


@pytest.mark.parametrize(
    "operator", ["trace_roots", "cycle_members", "ancestors", "components"]
)
def test_empty_graph_returns_no_rows(spark, operator):
    assert getattr(hierarchy, operator)(make_edges_df(spark, [])).count() == 0
