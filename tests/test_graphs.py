"""Compare the single-task and iterative-join graph algorithms with a brute-force search."""

import random
from functools import cache

import pytest

from courseloom.operators import graphs
from tests.support import assert_same_rows

_rng = random.Random(3)
_CHAIN = _rng.sample(range(9), 9)
GRAPHS = {
    "chain": list(zip(_CHAIN, _CHAIN[1:])),
    "diamond": [(0, 1), (0, 2), (1, 3), (2, 4), (4, 3), (7, 8)],
    "between cycles": [
        (0, 1),
        (1, 0),
        (1, 2),
        (2, 3),
        (3, 4),
        (4, 5),
        (5, 3),
        (5, 6),
        (7, 0),
    ],
    "loop": [(1, 1), (2, 1)],
    "tangle": sorted({(_rng.randrange(14), _rng.randrange(14)) for _ in range(20)}),
}

# With a limit of three edges, only "loop" is small enough to be processed in a single task.
local_and_distributed = pytest.mark.parametrize("edges_per_task", [1000, 3])


@pytest.fixture(scope="module")
def edges(spark):
    rows = [
        (name, (src,), (dst,))
        for name, edge_list in GRAPHS.items()
        for src, dst in edge_list
    ]
    return spark.createDataFrame(
        rows, "name string, src struct<n:int>, dst struct<n:int>"
    )


def reference_distances(edge_list):
    distances = dict.fromkeys(edge_list, 1)
    for _ in edge_list:
        for (start, via), length in list(distances.items()):
            for end in [dst for src, dst in edge_list if src == via]:
                distances.setdefault((start, end), length + 1)
    return distances


def get_nodes(edge_list):
    return {node for edge in edge_list for node in edge}


@local_and_distributed
def test_shortest_paths(edges, edges_per_task):
    expected = [
        {"name": name, "src": {"n": src}, "dst": {"n": dst}, "hops": hops}
        for name, edge_list in GRAPHS.items()
        for (src, dst), hops in reference_distances(edge_list).items()
        if src != dst
    ]
    assert_same_rows(graphs.shortest_paths(edges, ["name"], edges_per_task), expected)


@local_and_distributed
def test_connected_components(edges, edges_per_task):
    expected = []
    for name, edge_list in GRAPHS.items():
        reachable = reference_distances(edge_list + [edge[::-1] for edge in edge_list])
        for node in get_nodes(edge_list):
            label = min(dst for src, dst in reachable if src == node)
            expected.append({"name": name, "node": {"n": node}, "label": {"n": label}})
    assert_same_rows(
        graphs.connected_components(edges, ["name"], edges_per_task), expected
    )


# With the middle limit, iterative joins prune "tangle" until the remainder fits in a single task.
@pytest.mark.parametrize("edges_per_task", [1000, len(GRAPHS["tangle"]) - 1, 3])
def test_longest_path_depths(edges, edges_per_task):
    @cache
    def get_depth(name, node):
        if (node, node) in reference_distances(GRAPHS[name]):
            return None
        successor_depths = [
            get_depth(name, dst) for src, dst in GRAPHS[name] if src == node
        ]
        return (
            None if None in successor_depths else 1 + max(successor_depths, default=-1)
        )

    expected = [
        {
            "name": name,
            "node": {"n": node},
            "depth": get_depth(name, node),
            "on_cycle": (node, node) in reference_distances(edge_list),
        }
        for name, edge_list in GRAPHS.items()
        for node in get_nodes(edge_list)
    ]
    assert_same_rows(
        graphs.longest_path_depths(edges, ["name"], edges_per_task), expected
    )
