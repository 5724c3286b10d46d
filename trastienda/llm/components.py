"""Connected components for clustering duplicates from pairwise edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import lookup_join
from trastienda.workspace import materialize


class TaskEdgeReducer:
    """Union-find that reduces a task's edges to one per node, preserving connected components."""

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._roots = np.arange(len(nodes))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Add an edge between the nodes at each pair of indices in ``left`` and ``right``."""
        roots = self._roots
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots[roots] != roots).any():
                roots[:] = roots[roots]

    def parents(self) -> np.ndarray:
        """Return the smallest node in each node's component."""
        min_nodes = self._nodes.copy()
        np.minimum.at(min_nodes, self._roots, self._nodes)
        return min_nodes[self._roots]


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to a single ``parent``, the smallest node in its connected component.

    Every edge must point from a ``node`` to a smaller ``parent``. A component's smallest node has
    no output row. Alternates the large-star and small-star steps of Kiveris et al. (2014), and
    converges quickly on edges from :class:`TaskEdgeReducer`, which already form stars.
    """
    while not _is_star_forest(edges):
        grandparents = lookup_join(
            edges, _min_parent_per_node(edges).toDF("parent", "lowest"), ["parent"]
        )
        large_star_edges = materialize(
            grandparents.select("node", F.coalesce("lowest", "parent").alias("parent"))
        )
        relinked_node = F.when(
            F.col("parent") == F.col("lowest"), F.col("node")
        ).otherwise(F.col("parent"))
        small_star_edges = lookup_join(
            large_star_edges, _min_parent_per_node(large_star_edges), ["node"]
        ).select(relinked_node, "lowest")
        edges = materialize(small_star_edges.toDF("node", "parent").distinct())
    return edges


def with_component_ids(duplicate_groups: DataFrame, parents: DataFrame) -> DataFrame:
    """Assign a component ID to each group of exact duplicates.

    ``duplicate_groups`` has a unique ``node`` and the group's smallest ID as ``first_id``, and
    ``parents`` is the output of :func:`find_connected_components`. Adds ``component_id``, the
    smallest ID in the component, and ``leads``, which flags one representative group per
    component: one that holds this ID, if there is any.
    """
    with_parents = lookup_join(duplicate_groups, parents, ["node"]).withColumn(
        "parent", F.coalesce("parent", "node")
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "node")
    representatives = with_parents.groupBy("parent").agg(
        F.min(sort_key).alias("leader")
    )
    return lookup_join(with_parents, representatives, ["parent"]).select(
        *duplicate_groups.columns,
        F.col("leader.first_id").alias("component_id"),
        (F.col("leader.node") == F.col("node")).alias("leads"),
    )


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("uses")
    )
    return degrees.where((F.col("is_child") == 1) & (F.col("uses") > 1)).isEmpty()
