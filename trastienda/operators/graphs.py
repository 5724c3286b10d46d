"""Graph algorithms implemented as iterative joins and aggregations.

Edges are rows of ``source`` and ``target``; a node may be of any orderable type, including structs.
Every loop runs to convergence regardless of graph depth and materializes its state after each
iteration. A node's neighbors are never collected into a single row or task. Every table here grows
with the graph, so none is broadcast: that would send the graph through the driver each iteration.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trastienda.operators.joins import shuffle_lookup_join
from trastienda.operators.picking import top_n_per_key
from trastienda.workspace import materialize, materialize_counting, run_concurrently

_SHORTCUTS_PER_NODE = 4
_TRIM_REPEAT_THRESHOLD = 0.75


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component`` (smallest node) and ``component_size``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    lowest-hash neighbor. The graph shrinks by a constant factor per iteration, even along a chain.
    """
    label_mappings = []
    edges, edge_count = materialize_counting(_simplify_edges(edges))
    while edge_count or not label_mappings:
        mapping = materialize(_label_by_min_neighbor(edges, draw=len(label_mappings)))
        label_mappings.append(mapping)
        contracted = _with_labels(edges, mapping).select("source_label", "target_label")
        edges, edge_count = materialize_counting(
            _simplify_edges(contracted.toDF("source", "target"))
        )

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        resolved = shuffle_lookup_join(
            mapping, labels.toDF("label", "final"), ["label"]
        )
        labels = resolved.select("node", F.coalesce("final", "label").alias("label"))
    return _labels_to_components(labels)


def find_min_cost_reachable(
    edges: DataFrame, initial_costs: DataFrame, link_cost: int = 1
) -> DataFrame:
    """Find the lowest-cost origin that each node can reach along the edges, per ``topic``.

    ``initial_costs`` has one row per ``node`` and ``topic``, with a ``cost``. Each edge traversed
    adds ``link_cost``. The result has ``node``, ``topic``, the minimum ``cost`` and the ``origin``
    node that provides it. Ties go to the smallest origin.

    Each iteration also follows a few shortcuts per node that double in length (pointer jumping), so
    a chain converges in a logarithmic number of iterations. Shortcuts do not affect the result.
    """
    initial_state = initial_costs.select(
        "node", "topic", F.col("cost").cast("long"), F.col("node").alias("origin")
    )
    (distinct_edges, edge_count), best_costs = run_concurrently(
        edges.sparkSession,
        partial(materialize_counting, edges.select("source", "target").distinct()),
        partial(materialize, initial_state),
    )
    candidate_costs = _propagate_one_hop(best_costs, distinct_edges, link_cost)
    shortcuts = _limit_edges_per_source(distinct_edges)
    shortcut_length = 1
    while True:
        (best_costs, improved_count), shortcuts = run_concurrently(
            edges.sparkSession,
            partial(
                materialize_counting,
                _relax_costs(best_costs, candidate_costs),
                F.col("improved"),
            ),
            partial(materialize, _double_shortcuts(shortcuts)),
        )
        if not improved_count:
            return best_costs.drop("improved")
        shortcut_length *= 2
        # Unchanged rows have already been propagated along the edges.
        updates = _propagate_one_hop(
            best_costs.where("improved"), distinct_edges, link_cost
        )
        candidate_costs = updates.union(
            _propagate_one_hop(best_costs, shortcuts, shortcut_length * link_cost)
        )
        if shortcut_length > edge_count:
            shortcuts = _limit_edges_per_source(distinct_edges)
            shortcut_length = 1


def cycles(edges: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle, with its strongly connected ``component`` and its size.

    Each node gets a random priority and is labeled with its minimum-priority descendant and
    ancestor. If these are the same node, it belongs to that node's component. Edges between nodes
    with different labels are on no cycle and are dropped; the rest repeat with new priorities.
    """
    label_dfs = []
    edges = edges.select("source", "target")
    while True:
        edges, edge_count = _prune_acyclic_edges(edges)
        if label_dfs and not edge_count:
            return _labels_to_components(reduce(DataFrame.union, label_dfs).distinct())
        same_label_edges = materialize(
            _with_labels(edges, _label_by_min_reachable(edges, draw=len(label_dfs)))
            .where(F.col("source_label") == F.col("target_label"))
            .select("source", "target", "source_label.*")
        )
        is_resolved = F.col("ahead") == F.col("behind")
        label_dfs.append(
            same_label_edges.where(is_resolved)
            .select("source", "ahead")
            .toDF("node", "label")
        )
        edges = same_label_edges.where(~is_resolved).select("source", "target")


def _label_by_min_neighbor(edges: DataFrame, draw: int) -> DataFrame:
    """Label each node with the minimum-priority node among itself and its neighbors."""
    endpoints = ("source", "target")
    priorities = (
        F.struct(
            _random_priority(endpoint, draw).alias("lot"),
            F.col(endpoint).alias("label"),
        )
        for endpoint in endpoints
    )
    return (
        edges.select(
            F.explode(F.array(*endpoints)).alias("node"),
            F.least(*priorities).alias("lowest"),
        )
        .groupBy("node")
        .agg(F.min("lowest")["label"].alias("label"))
    )


def _random_priority(node_column: str, draw: int) -> Column:
    """Return a pseudorandom priority seeded by ``draw``, deterministic across task retries."""
    return F.xxhash64(F.lit(draw), node_column)


def _label_by_min_reachable(edges: DataFrame, draw: int) -> DataFrame:
    """Label each node with its minimum-priority descendant (``ahead``) and ancestor (``behind``)."""

    def tag_direction(is_forward: bool, column: str) -> Column:
        return F.struct(F.lit(is_forward).alias("forward"), F.col(column).alias("id"))

    bidirectional_edges = (
        edges.select(tag_direction(True, "source"), tag_direction(True, "target"))
        .union(
            edges.select(tag_direction(False, "target"), tag_direction(False, "source"))
        )
        .toDF("source", "target")
    )
    priorities = (
        bidirectional_edges.select(F.explode(F.array("source", "target")).alias("node"))
        .distinct()
        .withColumns({"topic": F.lit(0), "cost": _random_priority("node.id", draw)})
    )
    is_forward = F.col("node.forward")
    origin = F.col("origin.id")
    label = F.struct(
        F.max(F.when(is_forward, origin)).alias("ahead"),
        F.max(F.when(~is_forward, origin)).alias("behind"),
    )
    min_reachable = find_min_cost_reachable(
        bidirectional_edges, priorities, link_cost=0
    )
    return min_reachable.groupBy("node.id").agg(label).toDF("node", "label")


def _propagate_one_hop(costs: DataFrame, edges: DataFrame, hop_cost: int) -> DataFrame:
    """Propagate ``costs`` from each edge's target to its source, adding ``hop_cost``."""
    joined = shuffle_lookup_join(
        edges, costs.withColumnRenamed("node", "target"), ["target"], "inner"
    )
    return joined.select(
        "source", "topic", F.col("cost") + hop_cost, "origin", F.lit(True)
    )


def _relax_costs(best_costs: DataFrame, candidate_costs: DataFrame) -> DataFrame:
    """Keep the minimum cost per node and topic, flagging the rows that ``improved``."""
    current_costs = best_costs.select(
        "node", "topic", "cost", "origin", F.lit(False).alias("improved")
    )
    cheapest = F.min(F.struct("cost", "origin", "improved")).alias("cheapest")
    relaxed = (
        current_costs.union(candidate_costs).groupBy("node", "topic").agg(cheapest)
    )
    return relaxed.select("node", "topic", "cheapest.*")


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    next_hops = shortcuts.select("source", "target").toDF("target", "end")
    joined = shuffle_lookup_join(shortcuts, next_hops, ["target"], "inner")
    return _limit_edges_per_source(
        joined.select("source", F.col("end").alias("target"))
    )


def _limit_edges_per_source(edges: DataFrame) -> DataFrame:
    order_by = [F.xxhash64("source", "target")]
    return top_n_per_key(edges, ["source"], order_by, _SHORTCUTS_PER_NODE, "rank").drop(
        "rank"
    )


def _prune_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized edges that may lie on a cycle, and their count.

    Dropping dangling edges exposes new ones. Pruning repeats only while the graph shrinks quickly,
    because a long chain would need one iteration for every two edges.
    """
    edges, edge_count = materialize_counting(_drop_dangling_edges(edges))
    while edge_count:
        previous_count = edge_count
        edges, edge_count = materialize_counting(_drop_dangling_edges(edges))
        if edge_count >= previous_count * _TRIM_REPEAT_THRESHOLD:
            break
    return edges, edge_count


def _drop_dangling_edges(edges: DataFrame) -> DataFrame:
    """Keep the distinct edges whose source has an incoming edge and target has an outgoing edge."""
    nodes_with_incoming = edges.select(F.col("target").alias("source")).distinct()
    nodes_with_outgoing = edges.select(F.col("source").alias("target")).distinct()
    pruned = shuffle_lookup_join(edges, nodes_with_incoming, ["source"], "left_semi")
    pruned = shuffle_lookup_join(pruned, nodes_with_outgoing, ["target"], "left_semi")
    return pruned.select("source", "target").distinct()


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Normalize to undirected edges, removing self-loops and duplicates."""
    endpoints = ("source", "target")
    non_loop_edges = edges.where(F.col("source") != F.col("target"))
    return (
        non_loop_edges.select(F.least(*endpoints), F.greatest(*endpoints))
        .toDF(*endpoints)
        .distinct()
    )


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = shuffle_lookup_join(
            edges, labels.toDF(endpoint, f"{endpoint}_label"), [endpoint], "inner"
        )
    return edges


def _labels_to_components(labels: DataFrame) -> DataFrame:
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return shuffle_lookup_join(labels, components, ["label"], "inner").drop("label")
