"""Reachability, depth and connected components for many independent graphs at once.

An edge table has the ``graph`` key columns that identify each graph, plus ``src`` and ``dst``,
which are structs without nulls. Edges are first counted per graph. Nearly all graphs are small and
need one shuffle; those above the limit are solved with iterative joins, never in a single task.
"""

from collections.abc import Callable
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema

from courseloom.operators import small_graphs
from courseloom.operators.skew import (
    repartition_for_compute,
    fan_out_join,
    lookup_join,
    split_hot_keys,
)
from courseloom.workspace import AppendOnlyTable, materialize, stage_as_parquet

cloudpickle.register_pickle_by_value(small_graphs)

EDGES_PER_TASK = 200_000
# All-pairs path output can be quadratic in the edge count: 250,000 rows at this limit.
PATH_EDGES_PER_TASK = 500


def connected_components(
    edges: DataFrame, graph: list[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with ``label``, the smallest node in its weakly connected component."""

    def solve_by_joins(large_edges: DataFrame) -> DataFrame:
        return connected_components_by_joins(large_edges, graph)

    output_exprs = ["src AS node", "src AS label"]
    return _run_graph_algorithm(
        edges,
        graph,
        edges_per_task,
        small_graphs.component_labels,
        solve_by_joins,
        output_exprs,
    )


def connected_components_by_joins(edges: DataFrame, graph: list[str]) -> DataFrame:
    """Compute ``connected_components`` with joins only, for graphs that are usually large.

    Nodes may be of any type. ``edges`` is read repeatedly, so it should be cheap to recompute.
    """
    return _propagate_min_labels(
        edges.unionByName(_reverse_edges(edges)), graph, symmetric=True
    )


def longest_path_depths(
    edges: DataFrame, graph: list[str], edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with the ``depth`` of its longest path and an ``on_cycle`` flag.

    The depth is null for a node from which a cycle is reachable.
    """

    def solve_by_joins(large_edges: DataFrame) -> DataFrame:
        trimmed_depths, remaining_edges, n_passes = _trim_sink_edges(
            large_edges, graph, edges_per_task
        )
        if remaining_edges.count() <= edges_per_task:
            subgraph_depths = longest_path_depths(
                remaining_edges, graph, edges_per_task
            )
            remaining_depths = subgraph_depths.withColumn(
                "depth", col("depth") + n_passes
            )
        else:
            unbounded_nodes = remaining_edges.selectExpr(*graph, "src AS node")
            remaining_depths = unbounded_nodes.unionByName(
                _find_cycle_nodes(remaining_edges, graph), allowMissingColumns=True
            )
        base_depths = (
            _distinct_nodes(large_edges, graph)
            .withColumn("depth", lit(0))
            .unionByName(trimmed_depths)
        )
        all_depths = base_depths.unionByName(remaining_depths, allowMissingColumns=True)
        return all_depths.groupBy(*graph, "node").agg(
            expr("CASE WHEN count(depth) = count(*) THEN max(depth) END AS depth"),
            expr("count_if(on_cycle) > 0 AS on_cycle"),
        )

    output_exprs = ["src AS node", "int(NULL) AS depth", "boolean(NULL) AS on_cycle"]
    return _run_graph_algorithm(
        edges,
        graph,
        edges_per_task,
        small_graphs.chain_depths,
        solve_by_joins,
        output_exprs,
    )


def shortest_paths(
    edges: DataFrame, graph: list[str], edges_per_task: int = PATH_EDGES_PER_TASK
) -> DataFrame:
    """Return the minimum ``hops`` from each ``src`` to every other reachable node ``dst``."""

    def solve_by_joins(large_edges: DataFrame) -> DataFrame:
        return _shortest_paths_by_joins(large_edges, graph)

    output_exprs = ["src", "dst", "int(NULL) AS hops"]
    return _run_graph_algorithm(
        edges,
        graph,
        edges_per_task,
        small_graphs.shortest_paths,
        solve_by_joins,
        output_exprs,
    )


def star_edges(
    members: DataFrame,
    graph: list[str],
    group_keys: list[str],
    having: Column | None = None,
) -> DataFrame:
    """Link each ``node`` to its group's smallest node, connecting the group without all pairs.

    ``having`` is an aggregate condition that a group must meet to be connected.
    """
    members = materialize(members)
    has_multiple_nodes = F.min("node") != F.max("node")
    hub = when(
        has_multiple_nodes if having is None else has_multiple_nodes & having,
        F.min("node"),
    )
    hubs = (
        members.groupBy(*graph, *group_keys)
        .agg(hub.alias("dst"))
        .where("dst IS NOT NULL")
    )
    joined = lookup_join(members, hubs, [*graph, *group_keys])
    return (
        joined.where("node != dst").selectExpr(*graph, "node AS src", "dst").distinct()
    )


def _run_graph_algorithm(
    edges: DataFrame,
    graph: list[str],
    edges_per_task: int,
    solve_in_memory: Callable,
    solve_by_joins: Callable[[DataFrame], DataFrame],
    output_exprs: list[str],
) -> DataFrame:
    """Run ``solve_in_memory`` on each small graph and ``solve_by_joins`` on the large ones.

    ``output_exprs`` are expressions over an edge that define the in-memory output schema.
    """
    edges = materialize(edges.select(*graph, "src", "dst"))
    small_edges, large_edges = split_hot_keys(edges, graph, edges_per_task)
    graph_key = struct(*graph).alias("graph")
    schema = edges.select(graph_key, *map(expr, output_exprs)).schema
    mapper = small_graphs.make_arrow_graph_mapper(
        solve_in_memory, to_arrow_schema(schema)
    )
    sorted_edges = repartition_for_compute(small_edges, *graph).sortWithinPartitions(
        *graph
    )
    mapped = sorted_edges.select(graph_key, "src", "dst").mapInArrow(mapper, schema)
    small_results = mapped.select("graph.*", *schema.names[1:])
    return (
        small_results
        if large_edges is None
        else small_results.unionByName(solve_by_joins(stage_as_parquet(large_edges)))
    )


def _distinct_nodes(edges: DataFrame, graph: list[str]) -> DataFrame:
    return edges.selectExpr(*graph, "explode(array(src, dst)) AS node").distinct()


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"src": col("dst"), "dst": col("src")})


def _shortest_paths_by_joins(edges: DataFrame, graph: list[str]) -> DataFrame:
    """Compute shortest paths by extending the frontier (the longest so far) until it is empty.

    While the frontier has no more rows than there are edges, it is extended by all known paths,
    which doubles the path length: a chain of 1,000 takes ten iterations. A larger frontier is
    extended by single edges, which keeps the join as small as its result.
    """
    one_hop_paths = (
        edges.where("src != dst")
        .selectExpr(*graph, "src", "dst", "1 AS hops")
        .distinct()
    )
    paths = AppendOnlyTable(one_hop_paths)
    frontier = paths.add(one_hop_paths)
    n_edges = frontier_size = frontier.count()
    frontier_hops = 1
    while frontier_size:
        stride = frontier_hops if frontier_size <= n_edges else 1
        known_paths = paths.read()
        prefixes = frontier.selectExpr(*graph, "src", "dst AS via")
        suffixes = known_paths.where(col("hops") <= stride).withColumnRenamed(
            "src", "via"
        )
        new_paths = (
            fan_out_join(prefixes, suffixes, [*graph, "via"])
            .where("src != dst")
            .groupBy(*graph, "src", "dst")
            .agg((F.min("hops") + frontier_hops).alias("hops"))
            .join(known_paths, [*graph, "src", "dst"], "left_anti")
        )
        frontier_hops += stride
        frontier = paths.add(new_paths).where(col("hops") == frontier_hops)
        frontier_size = frontier.count()
    return paths.read()


def _propagate_min_labels(
    edges: DataFrame, graph: list[str], symmetric: bool = False
) -> DataFrame:
    """Return each ``node`` with ``label``, the smallest node reachable from it, including itself.

    Each iteration takes the minimum label of a node's successors and of the node it is labeled
    with (pointer jumping), which shortcuts long paths. In a symmetric graph a node also sends its
    label to the node it was previously labeled with, which merges whole groups at a time.
    """
    labels = stage_as_parquet(
        _distinct_nodes(edges, graph).selectExpr("*", "node AS label", "node AS former")
    )
    while True:
        augmented_edges = edges.unionByName(
            labels.selectExpr(*graph, "node AS src", "label AS dst")
        )
        if symmetric:
            augmented_edges = augmented_edges.unionByName(
                labels.selectExpr(*graph, "former AS src", "node AS dst")
            )
        dst_labels = labels.selectExpr(*graph, "node AS dst", "label")
        candidates = lookup_join(augmented_edges, dst_labels, [*graph, "dst"])
        min_labels = candidates.groupBy(*graph, col("src").alias("node")).agg(
            F.min("label").alias("label")
        )
        previous_labels = labels.selectExpr(*graph, "node", "label AS former")
        labels = stage_as_parquet(min_labels.join(previous_labels, [*graph, "node"]))
        if labels.where("label != former").isEmpty():
            return labels.drop("former")


def _trim_sink_edges(
    edges: DataFrame, graph: list[str], max_edges: int
) -> tuple[DataFrame, DataFrame, int]:
    """Remove edges into sink nodes until at most ``max_edges`` remain or all lead to a cycle.

    Returns each removed edge's source ``node`` with its pass number as ``depth``, the remaining
    edges, and the number of passes.
    """
    pass_results = AppendOnlyTable(edges.selectExpr("*", "true AS waits", "0 AS depth"))
    for depth in count(1):
        non_sinks = edges.selectExpr(*graph, "src AS dst", "true AS waits").distinct()
        flagged_edges = lookup_join(edges, non_sinks, [*graph, "dst"], "left")
        flagged_edges = pass_results.add(flagged_edges.withColumn("depth", lit(depth)))
        edges = flagged_edges.where("waits").select(*edges.columns)
        n_before, n_remaining = flagged_edges.agg(
            F.count("*"), F.count("waits")
        ).first()
        if n_remaining <= max_edges or n_remaining == n_before:
            removed_edges = pass_results.read().where("waits IS NULL")
            return (
                removed_edges.selectExpr(*graph, "src AS node", "depth"),
                edges,
                depth,
            )


def _find_cycle_nodes(edges: DataFrame, graph: list[str]) -> DataFrame:
    """Return the nodes that lie on a cycle.

    Nodes on the same cycle share their smallest descendant and smallest ancestor, so edges whose
    endpoints differ in either are dropped. If both are the same node, a cycle has been found.
    """
    cycle_nodes = AppendOnlyTable(edges.selectExpr(*graph, "src AS node"))
    while not edges.isEmpty():
        min_descendants = _propagate_min_labels(edges, graph).withColumnRenamed(
            "label", "after"
        )
        min_ancestors = _propagate_min_labels(
            _reverse_edges(edges), graph
        ).withColumnRenamed("label", "before")
        labels = min_descendants.join(min_ancestors, [*graph, "node"])
        labeled_edges = lookup_join(
            edges, labels.withColumnRenamed("node", "src"), [*graph, "src"]
        )
        join_keys = [*graph, "dst", "after", "before"]
        same_label_edges = stage_as_parquet(
            lookup_join(
                labeled_edges, labels.withColumnRenamed("node", "dst"), join_keys
            )
        )
        cycle_nodes.add(
            same_label_edges.where("after = before").selectExpr(*graph, "src AS node")
        )
        edges = same_label_edges.where("after != before").select(*edges.columns)
    return cycle_nodes.read().withColumn("on_cycle", lit(True))
