"""Iterative, join-based graph algorithms. Each iteration is written to shared storage to truncate lineage."""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from layover.operators.frames import Workspace, cached, materialized


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct non-loop edges in both directions, plus a self-loop on each of their endpoints."""
    endpoint_pairs = [
        F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a in "ab" for b in "ab"
    ]
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.inline(F.array(*endpoint_pairs)))
        .distinct()
    )


def _find_representatives(
    workspace: Workspace, edges: DataFrame, seed: int
) -> DataFrame:
    """Map each node to its representative: the node within two hops that has the lowest seeded hash."""

    def min_by_hash(node_col: str) -> Column:
        return F.min_by(node_col, F.xxhash64(F.lit(seed), node_col)).alias("leader")

    # Materialize this side so Spark's skew join can replicate it across the splits of a high-degree node's edges.
    one_hop_minima = workspace.keep(
        edges.groupBy("a").agg(min_by_hash("b")).toDF("b", "leader")
    )
    return workspace.keep(
        edges.join(one_hop_minima, "b")
        .groupBy(F.col("a").alias("node"))
        .agg(min_by_hash("leader")),
        replacing=one_hop_minima,
    )


def connected_components(
    edges: DataFrame, store: Callable[[DataFrame], DataFrame] = materialized
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` (both longs) with a ``component``, the ID of one of its members.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): nodes merge into their representatives until no
    edges remain. A star takes one iteration, a chain shrinks by a constant factor per iteration, and no component is
    collected into one task. ``store`` materializes the result, so callers can write it to their own workspace.
    """
    with Workspace(edges.sparkSession) as workspace:
        remaining_edges = workspace.keep(_symmetrise_edges(edges))
        mappings = []
        for seed in count():
            representatives = _find_representatives(workspace, remaining_edges, seed)
            mappings.append(representatives)
            canonical_edges = remaining_edges.filter(F.col("a") < F.col("b"))
            contracted = canonical_edges.join(representatives.toDF("a", "x"), "a").join(
                representatives.toDF("b", "y"), "b"
            )
            remaining_edges = workspace.keep(
                _symmetrise_edges(contracted.select("x", "y").toDF("a", "b")),
                replacing=remaining_edges,
            )
            if remaining_edges.isEmpty():
                break

        components = mappings.pop().toDF("node", "component")
        for representatives in reversed(mappings):
            joined = representatives.join(
                components.toDF("leader", "component"), "leader", "left"
            )
            components = joined.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        return store(components)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Dangling nodes distribute their score uniformly. Scores sum to 1, so the dangling and teleport mass together equal
    the mass not propagated along edges: one scalar per iteration, derived from an ``Observation`` on the write.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    normalised_edges = edges.join(out_weights, "source").select(
        "source", "target", (F.col("weight") / F.col("outgoing")).alias("share")
    )
    # Zero-weight self-loops keep nodes with no incoming edges in the result, avoiding a second join.
    self_loops = nodes.select(
        F.col("node").alias("source"),
        F.col("node").alias("target"),
        F.lit(0.0).alias("share"),
    )

    with (
        Workspace(nodes.sparkSession) as workspace,
        cached(
            workspace.keep(normalised_edges.unionByName(self_loops)).repartition(
                "source"
            )
        ) as transitions,
    ):
        checkpoint = workspace.keep(
            transitions.select(F.col("source").alias("node")).distinct()
        )
        num_nodes = max(checkpoint.count(), 1)
        scores = checkpoint.withColumn("score", F.lit(1 / num_nodes))
        for _ in range(iterations):
            observation = Observation()
            propagated_scores = (
                transitions.join(scores, F.col("source") == F.col("node"))
                .groupBy(F.col("target").alias("node"))
                .agg((damping * F.sum(F.col("score") * F.col("share"))).alias("score"))
            )
            checkpoint = workspace.keep(
                propagated_scores.observe(observation, F.sum("score").alias("total")),
                replacing=checkpoint,
            )
            scores = checkpoint.withColumn(
                "score",
                F.col("score")
                + (1 - (observation.get.get("total") or 0.0)) / num_nodes,
            )
        return materialized(scores)
