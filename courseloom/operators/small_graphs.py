"""In-memory algorithms for graphs that ``operators.graphs`` finds small enough for one task."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, islice

import pyarrow as pa

Edges = list[tuple[tuple, tuple]]
ROWS_PER_BATCH = 10_000


def component_labels(edges: Edges) -> Iterator[tuple]:
    """Yield ``(node, smallest node in its connected component)`` for every node."""
    neighbors = _build_adjacency_list(edges + [(dst, src) for src, dst in edges])
    return iter(_flood_fill(sorted(neighbors), neighbors).items())


def chain_depths(edges: Edges) -> Iterator[tuple]:
    """Yield ``(node, longest path length, on_cycle)``; length is None if a cycle is reachable."""
    successors = _build_adjacency_list(edges)
    postorder = _dfs_postorder(successors)
    scc_labels = _flood_fill(
        postorder[::-1], _build_adjacency_list([(dst, src) for src, dst in edges])
    )
    depths = {}
    for node in postorder:
        successor_depths = [depths.get(successor) for successor in successors[node]]
        depths[node] = (
            None if None in successor_depths else max(successor_depths, default=-1) + 1
        )
        yield node, depths[node], any(
            scc_labels[successor] == scc_labels[node] for successor in successors[node]
        )


def shortest_paths(edges: Edges) -> Iterator[tuple]:
    """Yield ``(source, target, minimum hops)`` for every other node reachable from each source."""
    successors = _build_adjacency_list(edges)
    for source in list(successors):
        frontier, visited, hops = {source}, set(), 0
        while frontier:
            visited |= frontier
            frontier = {
                successor for node in frontier for successor in successors[node]
            } - visited
            hops += 1
            yield from ((source, node, hops) for node in sorted(frontier))


def make_arrow_graph_mapper(
    algorithm: Callable[[Edges], Iterator[tuple]], schema: pa.Schema
) -> Callable:
    """Wrap ``algorithm`` for ``mapInArrow`` over structs ``graph, src, dst``, sorted by ``graph``.

    ``schema`` is ``graph`` followed by the algorithm's output columns. Only one graph is held in
    memory at a time.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            edge
            for batch in batches
            for edge in zip(*map(_structs_to_tuples, batch.columns))
        )
        output_rows = (
            (graph, *result)
            for graph, graph_edges in groupby(edges, key=lambda edge: edge[0])
            for result in algorithm([edge[1:] for edge in graph_edges])
        )
        while rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=schema
            )

    return map_batches


def _structs_to_tuples(structs: pa.StructArray) -> Iterator[tuple]:
    return zip(
        *(field.to_numpy(zero_copy_only=False).tolist() for field in structs.flatten())
    )


def _build_adjacency_list(edges: Edges) -> dict[tuple, list[tuple]]:
    successors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
    return successors


def _flood_fill(
    seeds: list[tuple], neighbors: dict[tuple, list[tuple]]
) -> dict[tuple, tuple]:
    """Label each node with the first seed that reaches it."""
    labels = {}
    for seed in seeds:
        stack = [seed]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = seed
                stack.extend(neighbors[node])
    return labels


def _dfs_postorder(successors: dict[tuple, list[tuple]]) -> list[tuple]:
    """Return the nodes in depth-first postorder."""
    postorder, visited = [], set()
    stack = [(node, False) for node in successors]
    while stack:
        node, finished = stack.pop()
        if finished:
            postorder.append(node)
        elif node not in visited:
            visited.add(node)
            stack.append((node, True))
            stack.extend((successor, False) for successor in successors[node])
    return postorder
