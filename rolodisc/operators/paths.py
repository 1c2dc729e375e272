"""Shortest paths in graphs with long chains, in far fewer iterations than the paths have hops.

A low-degree node can be contracted, that is, replaced by shortcut edges between its neighbours,
without changing any distance. Each iteration contracts an independent set of such nodes, which
shortens every chain by a constant fraction. Distances are computed on the remaining core graph,
and the contracted nodes are then restored in reverse order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.joins import union_all
from rolodisc.sources.scratch import release, stage, stage_and_count

# Up to this degree, contracting a node adds no more shortcuts than it removes edges.
MAX_CONTRACTION_DEGREE = 3


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its minimum ``distance``; ties take the lowest ``source``.

    ``edges`` has ``node``, ``other`` and a positive ``length``, in both directions. ``sources``
    lists the nodes where paths begin and has the same columns as the result.
    """
    edges = stage(edges)
    sources = stage(sources)
    contractions = []
    while True:
        incident_edges, edge_count = stage_and_count(
            _find_contractible_edges(edges, sources, seed=len(contractions))
        )
        if not edge_count:
            break
        contractions.append(incident_edges)
        previous_edges = edges
        edges = stage(_bypass(edges, incident_edges))
        release(previous_edges)

    distances = _relax_until_converged(edges, sources)
    for incident_edges in reversed(contractions):
        incoming_edges = incident_edges.selectExpr(
            "other AS node", "node AS other", "length"
        )
        previous_distances = distances
        distances = stage(
            union_all(
                [
                    distances,
                    _select_min_distances(
                        _propagate_distances(incoming_edges, distances)
                    ),
                ]
            )
        )
        release(previous_distances, incident_edges)
    return distances.select("node", "distance", "source")


def _find_contractible_edges(
    edges: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return the edges of low-degree, non-source nodes that hash lower than all such neighbours."""
    degrees = edges.groupBy("node").count().join(sources, "node", "left_anti")
    low_degree_nodes = degrees.filter(F.col("count") <= MAX_CONTRACTION_DEGREE).select(
        "node"
    )
    incident_edges = edges.join(low_degree_nodes, "node")
    excluded = incident_edges.join(low_degree_nodes.toDF("other"), "other").filter(
        f"xxhash64(other, {seed}) <= xxhash64(node, {seed})"
    )
    return incident_edges.join(excluded.select("node"), "node", "left_anti")


def _bypass(edges: DataFrame, incident_edges: DataFrame) -> DataFrame:
    shortcuts = (
        incident_edges.join(incident_edges.toDF("node", "beyond", "further"), "node")
        .filter("other != beyond")
        .selectExpr("other AS node", "beyond AS other", "length + further AS length")
    )
    contracted_nodes = incident_edges.select("node")
    remaining_edges = edges.join(contracted_nodes, "node", "left_anti").join(
        contracted_nodes.toDF("other"), "other", "left_anti"
    )
    return (
        remaining_edges.unionByName(shortcuts)
        .groupBy("node", "other")
        .agg(F.expr("min(length) AS length"))
    )


def _relax_until_converged(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Relax the edges of updated nodes until no distance improves (Bellman-Ford)."""
    distances, updated_count = stage_and_count(
        sources.withColumn("is_new", F.lit(True))
    )
    while updated_count:
        candidates = _propagate_distances(edges, distances.filter("is_new")).withColumn(
            "is_new", F.lit(True)
        )
        min_distances = _select_min_distances(
            distances.withColumn("is_new", F.lit(False)).unionByName(candidates)
        )
        previous_distances, (distances, updated_count) = distances, stage_and_count(
            min_distances, "is_new"
        )
        release(previous_distances)
    return distances


def _propagate_distances(edges: DataFrame, distances: DataFrame) -> DataFrame:
    outgoing_edges = edges.join(distances, "node")
    return outgoing_edges.selectExpr(
        "other AS node", "distance + length AS distance", "source"
    )


def _select_min_distances(candidates: DataFrame) -> DataFrame:
    best = F.min(F.struct(*candidates.drop("node").columns)).alias("best")
    return candidates.groupBy("node").agg(best).select("node", "best.*")
