"""Distributed connected components for graphs that need not fit on one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.cluster import MAX_BROADCAST_ROWS, get_parallelism, store
from wardlens.operators.relational import join_hot_keys

_LINKS_PER_TASK = 1_000_000


def local_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of one task's edges and the smallest node in each node's component.

    The result preserves connectivity using one row per node instead of one per edge.
    """
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
    return nodes, nodes[roots]


def connected_components(
    edges: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Given ``(node, root)`` edges, return each ``node`` with the smallest node in its component as ``root``.

    The smallest node of a component has no output row. Each iteration attaches a node to its grandparent,
    where a parent is the smallest neighbour, and moves its other edges up to its parent (based on Liu and
    Tarjan, SOSA 2019). Long paths halve, the edge count never grows, and no adjacency list is collected. Once
    at most ``max_broadcast_rows`` edges remain, the parent table is broadcast instead of shuffled.
    """
    edges = store(_orient_links(edges, "node", "root").distinct())
    num_edges = num_changed = edges.count()
    while num_changed:
        # Shuffle partitions are sized for the documents, which far outnumber the edges.
        num_partitions = max(
            get_parallelism(edges.sparkSession), num_edges // _LINKS_PER_TASK
        )
        parents = (
            edges.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_partitions)
        )
        parents = F.broadcast(parents) if num_edges <= max_broadcast_rows else parents
        grandparents = parents.selectExpr("node as root", "parent as beyond")
        is_parent_edge = F.col("root") == F.col("parent")
        updated_edges = join_hot_keys(
            join_hot_keys(edges, parents, ["node"]), grandparents, ["root"], "left"
        ).select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("beyond", "root").alias("other"),
            (~is_parent_edge | F.col("beyond").isNotNull()).alias("moved"),
        )
        grouped_edges = _orient_links(updated_edges, "one", "other", "moved").groupBy(
            "node", "root"
        )
        edges = store(
            grouped_edges.agg(F.max("moved").alias("moved")).coalesce(num_partitions)
        )
        num_edges, num_changed = edges.agg(F.count("*"), F.count_if("moved")).first()
    return edges.select("node", "root")


def _orient_links(
    edges: DataFrame, src_col: str, dst_col: str, *extra_cols: str
) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("node"), F.least(
        src_col, dst_col
    ).alias("root")
    return edges.filter(F.col(src_col) != F.col(dst_col)).select(
        *endpoints, *extra_cols
    )
