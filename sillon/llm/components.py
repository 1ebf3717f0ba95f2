"""Connected components of an undirected graph, each labelled by its minimum node id."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.frames import StepMaterializer
from sillon.operators.keyed import attach


def find_local_roots(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id reachable from each of a task's ``ids``, with edges given as indices into ``ids``.

    One edge from each id to its root preserves connectivity, so a task never has to emit all of its pairs.
    """
    nodes, node_indices = np.unique(ids, return_inverse=True)
    root = np.arange(len(nodes))
    src = node_indices[src]
    dst = node_indices[dst]
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        src, dst = root[src], root[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return nodes[root[node_indices]]


def connected_components(
    edge_list: DataFrame, materializer: StepMaterializer
) -> DataFrame:
    """Map each non-root ``node`` of the two-column ``edge_list`` to its ``root``, the minimum node in its component.

    Alternates large-star and small-star steps until the graph is a star forest (Kiveris et al., 2014). Each step is a
    partial aggregation and a join, so the neighbours of a high-degree node are never collected in a single task. The
    result is a scratch table owned by ``materializer``.
    """
    endpoint_cols = edge_list.columns
    edges = materializer.keep(
        _drop_self_loops_and_duplicates(
            edge_list.select(
                F.greatest(*endpoint_cols).alias("node"),
                F.least(*endpoint_cols).alias("root"),
            )
        )
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materializer.keep(
            _drop_self_loops_and_duplicates(_large_star(_small_star(edges)))
        )
        materializer.release(previous_edges)
    return edges


def _drop_self_loops_and_duplicates(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("node") != F.col("root")).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return attach(edges, _min_neighbours(edges), ["node"]).select(
        new_node.alias("node"), F.col("lowest").alias("root")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to the minimum of that node and its neighbours."""
    joined = attach(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), ["root"]
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    nodes = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("edges")
    )
    return not nodes.where((F.col("has_root") == 1) & (F.col("edges") > 1)).count()
