"""Graph algorithms over edge lists ``(a, b)`` with string or integer node IDs.

Each algorithm shrinks the graph with distributed, skew-tolerant aggregations and joins until at most
``MAX_LOCAL_EDGES`` edges remain. The remaining graph is then solved locally in a single task.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct

from samplelake.operators.frames import union_all
from samplelake.operators.joins import join_null_safe
from samplelake.workspace import materialize

MAX_LOCAL_EDGES = 500_000


def star_edges(members: DataFrame, group_cols: Sequence[str], node: str) -> DataFrame:
    """Return edges from the smallest node ``a`` of each group to every other node ``b`` in the group.

    The edge count is linear in the group size, whereas all pairs would be quadratic. Group columns are kept.
    """
    bounds = members.groupBy(*group_cols).agg(
        F.min(node).alias("a"), F.max(node).alias("_last")
    )
    edges = join_null_safe(members, bounds.filter("a != _last"), group_cols).selectExpr(
        "a", f"{node} AS b", *group_cols
    )
    return edges.filter("a != b")


def connected_components(
    edges: DataFrame, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``(node, component, size)`` for every node with an edge. The component ID is its smallest node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbour
    with the lowest hash, which removes a constant fraction of the nodes per iteration, even on a long chain.
    """
    edges = materialize(edges.select("a", "b").distinct())
    label_maps = []
    while edges.count() > local_edges:
        neighbours = edges.selectExpr("explode(array(a, b)) AS node", "a", "b")
        hashes_sql = ", ".join(
            f"struct(xxhash64({len(label_maps)}, {endpoint}) AS hash, {endpoint} AS id)"
            for endpoint in "ab"
        )
        label_maps.append(
            materialize(
                neighbours.groupBy("node").agg(
                    expr(f"min(least({hashes_sql})).id AS label")
                )
            )
        )
        contracted = _relabel_nodes(edges, label_maps[-1], ["a", "b"]).filter("a != b")
        edges = materialize(
            contracted.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
        )

    node_type = edges.schema["a"].dataType.simpleString()
    components = _run_in_single_partition(
        edges, _local_components, f"node {node_type}, component {node_type}, size long"
    )
    if not label_maps:
        return components
    labels = components.selectExpr("node", "component AS label")
    for label_map in reversed(label_maps):
        labels = materialize(_relabel_nodes(label_map, labels, ["label"]))
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return join_null_safe(labels, component_stats, ["label"]).drop("label")


def minimum_spanning_forest(
    edges: DataFrame, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return the distinct edges ``(weight, a, b)`` of the minimum spanning forest, breaking ties by ``a``, then ``b``.

    Uses Borůvka's algorithm: every tree selects its minimum-weight edge, which at least halves the number
    of trees per iteration.
    """
    edges = materialize(
        edges.selectExpr("weight", "a", "b", "a AS tree_a", "b AS tree_b")
    )
    forest = []
    while edges.count() > local_edges:
        candidates = edges.selectExpr(
            "explode(array(tree_a, tree_b)) AS tree", "struct(*) AS edge"
        )
        forest.append(
            materialize(
                candidates.groupBy("tree")
                .agg(F.min("edge").alias("edge"))
                .select("edge.*")
                .distinct()
            )
        )
        components = connected_components(
            forest[-1].selectExpr("tree_a AS a", "tree_b AS b"), local_edges
        )
        tree_labels = materialize(components.selectExpr("node", "component AS label"))
        cross_edges = _relabel_nodes(edges, tree_labels, ["tree_a", "tree_b"]).filter(
            "tree_a != tree_b"
        )
        tree_pair = expr("sort_array(array(tree_a, tree_b))")
        edges = materialize(
            cross_edges.groupBy(tree_pair)
            .agg(F.min(struct(*edges.columns)).alias("edge"))
            .select("edge.*")
        )
    forest.append(_run_in_single_partition(edges, _local_spanning_forest, edges.schema))
    return union_all(forest).select("weight", "a", "b")


def greedily_covered(edges: DataFrame, local_edges: int = MAX_LOCAL_EDGES) -> DataFrame:
    """Return the ``node`` values excluded from the greedy maximal independent set built in node order.

    Edges must have ``a < b``. Each iteration solves the components of at most ``local_edges`` edges in parallel.
    In larger components it selects all nodes without a smaller undecided neighbour at once, which splits them up.
    """
    covered, edges = [], edges.select("a", "b")
    while edges.count() > local_edges:
        components = connected_components(edges).selectExpr("node AS a", "component")
        edges = materialize(join_null_safe(edges, components, ["a"]))
        large_components = (
            edges.groupBy("component").count().filter(col("count") > local_edges)
        )
        small_component_edges = join_null_safe(
            edges, large_components, ["component"], "left_anti"
        )
        covered.append(
            materialize(
                small_component_edges.groupBy("component").applyInArrow(
                    _local_vertex_cover, "node string"
                )
            )
        )
        edges = materialize(
            join_null_safe(edges, large_components, ["component"], "left_semi").select(
                "a", "b"
            )
        )
        edges_from_selected = join_null_safe(
            edges, edges.selectExpr("b AS a").distinct(), ["a"], "left_anti"
        )
        covered.append(
            materialize(edges_from_selected.selectExpr("b AS node").distinct())
        )
        for endpoint in "ab":
            edges = join_null_safe(
                edges, covered[-1].toDF(endpoint), [endpoint], "left_anti"
            )
        edges = materialize(edges)
    return union_all(
        [*covered, _run_in_single_partition(edges, _local_vertex_cover, "node string")]
    )


def _relabel_nodes(
    df: DataFrame, labels: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels. Nodes without a label are left unchanged."""
    for column in columns:
        df = join_null_safe(
            df,
            labels.selectExpr(f"node AS {column}", "label AS _new"),
            [column],
            "left",
        )
        df = df.withColumn(column, coalesce("_new", column)).drop("_new")
    return df


def _run_in_single_partition(
    edges: DataFrame, func: Callable[[pa.Table], pa.Table], schema
) -> DataFrame:
    def process_partition(batches):
        if batches := [batch for batch in batches if batch.num_rows]:
            yield from func(pa.Table.from_batches(batches)).to_batches()

    return edges.coalesce(1).mapInArrow(process_partition, schema)


def _index_nodes(
    src: pa.ChunkedArray, dst: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes, and both endpoints of each edge as indices into them."""
    nodes = pc.unique(pa.chunked_array(src.chunks + dst.chunks)).sort()
    return nodes, pc.index_in(src, nodes).to_numpy(), pc.index_in(dst, nodes).to_numpy()


def _union_find(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, list[bool]]:
    """Return each node's root (the smallest node in its component) and whether each edge merged two sets."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    merged = []
    for u, v in zip(src.tolist(), dst.tolist()):
        u, v = find_root(u), find_root(v)
        parent[max(u, v)] = min(u, v)
        merged.append(u != v)
    return np.array([find_root(node) for node in range(num_nodes)]), merged


def _local_components(edges: pa.Table) -> pa.Table:
    nodes, src, dst = _index_nodes(edges["a"], edges["b"])
    roots, _ = _union_find(len(nodes), src, dst)
    return pa.table(
        {
            "node": nodes,
            "component": nodes.take(roots),
            "size": np.bincount(roots)[roots],
        }
    )


def _local_spanning_forest(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([(name, "ascending") for name in ("weight", "a", "b")])
    trees, src, dst = _index_nodes(edges["tree_a"], edges["tree_b"])
    return edges.filter(_union_find(len(trees), src, dst)[1])


def _local_vertex_cover(edges: pa.Table) -> pa.Table:
    nodes, src, dst = _index_nodes(*edges.select(["a", "b"]).sort_by("a").columns)
    covered = [False] * len(nodes)
    for u, v in zip(src.tolist(), dst.tolist()):
        covered[v] |= not covered[u]
    return pa.table({"node": nodes.filter(covered)})
