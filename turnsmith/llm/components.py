"""Distributed connected components for graphs too large for a single machine.

Implements the alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). The small-star step merges all edges buffered in a task at once, which
eliminates most iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnsmith.llm.batches import Batches, group_aligned_batches
from turnsmith.operators.joins import join_keys
from turnsmith.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, root) row per non-root node, where the root is the smallest node in its component.

    ``edges`` is a materialized table with the same schema, in which ``root`` is any smaller neighbour. Edges to
    a high-degree node are aggregated before the shuffle and matched to that node only in a splittable join, so
    very large components are supported.
    """
    while not (
        intermediates := materialize(_find_intermediate_nodes(edges), "relays")
    ).isEmpty():
        relinked = join_keys(edges, intermediates, ["root"], "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )
        merged = (
            relinked.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_merge_stars, EDGE_SCHEMA)
        )
        edges = materialize(merged, "links")
    return edges


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _find_intermediate_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that prevent the graph from being a star forest, each with its smallest neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, node, root, root, CAST(NULL AS bigint)) AS (root, above)"
    )
    degrees = endpoints.groupBy("root").agg(
        F.min("above").alias("above"), F.count("*").alias("degree")
    )
    return degrees.filter("above IS NOT NULL AND degree > 1").drop("degree")


def _merge_stars(batches: Batches) -> Batches:
    for edges in group_aligned_batches(batches, "node", min_rows=1 << 19):
        stars = spanning_stars(edges["node"].to_numpy(), edges["root"].to_numpy())
        yield pa.record_batch(list(stars), ["node", "root"])
