"""Graph algorithms implemented as iterative joins. Node IDs can be of any orderable type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadwatch.operators.joins import lookup_join, prepare_lookup_join
from roadwatch.sources.workspace import IterationCheckpointer, checkpoint_to_table


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with the minimum node in its ``component``.

    Each ``keys`` group is a separate graph, and self-loops are not allowed. Uses the alternating
    large-star/small-star algorithm of Kiveris et al. (2014): it takes a logarithmic number of
    iterations even on a long chain, never grows the edge count, and never collects adjacency lists.
    """
    checkpointer = IterationCheckpointer(edges.sparkSession)
    oriented_edges = edges.select(
        *keys, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    oriented_edges = checkpointer.store(oriented_edges)
    while not _is_star_forest(oriented_edges, keys):
        oriented_edges = checkpointer.store(
            _small_star(_large_star(oriented_edges, keys), keys)
        )
    roots = oriented_edges.select(
        *keys, F.col("component").alias("node"), "component"
    ).distinct()
    return oriented_edges.unionByName(roots)


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(*keys, "node").agg(F.min("component").alias("least"))
    return lookup_join(
        edges,
        min_neighbours.withColumnRenamed("node", "component"),
        [*keys, "component"],
        "left",
    ).select(*keys, "node", F.coalesce("least", "component").alias("component"))


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(*keys, "node").agg(F.min("component").alias("least"))
    source_node = F.coalesce(F.nullif("component", "least"), "node")
    return (
        lookup_join(edges, min_neighbours, [*keys, "node"])
        .select(*keys, source_node.alias("node"), F.col("least").alias("component"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        *keys, F.posexplode(F.array("component", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy(*keys, "end").agg(
        F.count("*").alias("n_edges"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("n_edges") > 1)).isEmpty()


def find_tree_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent`` in a forest.

    Uses pointer jumping: each iteration doubles the number of ancestors skipped.
    """
    checkpointer = IterationCheckpointer(parents.sparkSession)
    initial_paths = parents.select("node", "parent", F.lit(1).cast("long")).toDF(
        "node", "root", "depth"
    )
    paths = checkpointer.store(initial_paths)
    stride = 1
    # A node whose depth is less than the stride has already reached its root.
    while not paths.filter(F.col("depth") == stride).isEmpty():
        extended_paths = lookup_join(
            paths, paths.toDF("root", "higher", "more"), ["root"], "left"
        ).select(
            "node",
            F.coalesce("higher", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )
        paths = checkpointer.store(extended_paths)
        stride = 2 * stride
    return paths


def find_reachable_nodes(start_nodes: DataFrame, successors: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``start_nodes`` by following ``successor`` pointers.

    Paths must be acyclic and disjoint. Each iteration doubles the length of path traversed.
    """
    visited_checkpointer = IterationCheckpointer(start_nodes.sparkSession)
    jump_checkpointer = IterationCheckpointer(start_nodes.sparkSession)
    visited = visited_checkpointer.store(start_nodes)
    jumps = jump_checkpointer.store(successors)
    while True:
        new_nodes = jumps.join(visited, "node", "left_semi").select("successor")
        if new_nodes.isEmpty():
            return visited
        visited = visited_checkpointer.store(visited.union(new_nodes))
        doubled_jumps = lookup_join(
            jumps, jumps.toDF("successor", "beyond"), ["successor"]
        )
        jumps = jump_checkpointer.store(
            doubled_jumps.select("node", F.col("beyond").alias("successor"))
        )


def page_rank(edges: DataFrame, n_iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` and weighted in-degree ``weight_in`` of each ``node``.

    Edges are directed, with ``source``, ``target`` and ``weight`` columns. Scores start uniform and
    sum to 1; the score of a dangling node is redistributed across all nodes.
    """
    edges = checkpoint_to_table(edges)
    outgoing = edges.select("source", "weight", F.lit(0))
    incoming = edges.select("target", F.lit(0), "weight")
    endpoints = outgoing.union(incoming).toDF("node", "weight_out", "weight_in")
    nodes = checkpoint_to_table(
        endpoints.groupBy("node").agg(
            *(F.sum(c).alias(c) for c in endpoints.columns[1:])
        )
    )
    n_nodes = max(nodes.count(), 1)
    transitions = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, ["node"]
    )
    transitions = transitions.select(
        "node", "target", (F.col("weight") / F.col("weight_out")).alias("share")
    )
    # Add zero-weight self-loops so that nodes with no incoming edges are not dropped.
    transitions = checkpoint_to_table(
        transitions.union(nodes.select("node", "node", F.lit(0.0)))
    )

    checkpointer = IterationCheckpointer(edges.sparkSession)
    contributions = nodes.select("node", F.lit(0.0).alias("received"))
    score = F.lit(1 / n_nodes)
    join_transitions = prepare_lookup_join(transitions, n_nodes, ["node"])
    for _ in range(n_iterations):
        by_target = join_transitions(contributions).groupBy(
            F.col("target").alias("node")
        )
        contributions = checkpointer.store(
            by_target.agg(F.sum(score * F.col("share")).alias("received"))
        )
        # Rank mass that was not propagated along an edge is redistributed uniformly.
        propagated_mass = contributions.agg(F.sum("received")).first()[0] or 0.0
        score = damping * F.col("received") + (1 - damping * propagated_mass) / n_nodes
    return nodes.join(contributions, "node").select(
        "node", "weight_in", score.alias("score")
    )
