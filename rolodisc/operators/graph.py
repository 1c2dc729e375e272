"""Graph algorithms on *memberships*: rows of ``node`` and ``group_id``.

Nodes are neighbours if they share a group. Values are propagated from nodes to groups and back by
aggregation, so the cost is linear in group size rather than quadratic.
Iterations are staged to truncate lineage and let a job recover from executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.components import component_labels
from rolodisc.operators.joins import skew_join, union_all, with_group_size
from rolodisc.operators.paths import shortest_paths
from rolodisc.operators.reach import count_reachable
from rolodisc.sources.scratch import release, stage, stage_and_count

BREADTH_FIRST_HOPS = 8
PAGE_RANK_ITERATIONS_PER_STAGE = 5


def shared_groups(memberships: DataFrame) -> DataFrame:
    """Stage the distinct memberships of groups with multiple nodes, with their ``group_size``."""
    with_sizes = with_group_size(memberships.distinct(), "group_id", "group_size")
    return stage(with_sizes.filter("group_size > 1"))


def star_edges(memberships: DataFrame) -> DataFrame:
    """Link each ``node`` to its group's minimum (``other``), preserving connectivity without all pairs."""
    hubs = memberships.groupBy("group_id").agg(
        F.expr("min(node) other"), F.expr("max(node) last")
    )
    edges = skew_join(memberships, hubs.filter("other < last"), "group_id")
    return edges.filter("node != other").select("node", "other").distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum node as ``label``, and the component ``size``."""
    return name_groups(nodes, component_labels(edges))


def name_groups(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each label with its minimum ``node`` and add ``size``. Unlabelled nodes are singletons."""
    label_stats = labels.groupBy("label").agg(
        F.expr("min(node) AS lowest"), F.expr("count(*) AS size")
    )
    labelled_nodes = nodes.join(skew_join(labels, label_stats, "label"), "node", "left")
    return labelled_nodes.selectExpr(
        "node", "coalesce(lowest, node) AS label", "coalesce(size, 1) AS size"
    )


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest source (lowest id on ties) and ``hops`` to it.

    A few hops of breadth-first search cover the dense part of the graph. The remainder consists of
    long paths, which are contracted instead of being traversed hop by hop.
    """
    frontier, frontier_size = stage_and_count(
        sources.selectExpr("node", "0 AS hops", "node AS source")
    )
    layers = [frontier]
    while frontier_size and len(layers) <= BREADTH_FIRST_HOPS:
        min_source = F.expr("min(source) AS source")
        groups = memberships.join(frontier, "node").groupBy("group_id").agg(min_source)
        reached = (
            skew_join(memberships, groups, "group_id").groupBy("node").agg(min_source)
        )
        unvisited = reached.join(union_all(layers[-2:]), "node", "left_anti")
        frontier, frontier_size = stage_and_count(
            unvisited.selectExpr("node", f"{len(layers)} AS hops", "source")
        )
        layers.append(frontier)
    if frontier_size:
        remaining_memberships = stage(
            memberships.join(union_all(layers[:-1]), "node", "left_anti")
        )
        layers[-1] = _search_chains(
            _filter_to_components(remaining_memberships, frontier), frontier
        )
    return union_all(layers)


def page_rank(
    memberships: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the number of ``neighbours`` and the PageRank ``score`` of each ``node``.

    Expects the output of ``shared_groups``. A node splits its score evenly across every
    neighbour in every group, so an edge's weight is the number of groups its nodes share. Each
    node receives the sum of the contributions to its groups minus its own, which is subtracted
    through a negatively weighted private group per node.
    """
    nodes, node_count = stage_and_count(
        memberships.groupBy("node").agg(
            F.expr("sum(group_size - 1) parts"), F.expr("count(*) groups")
        )
    )
    shared_edges = skew_join(memberships, nodes, "node").selectExpr(
        "node", "group_id", "false AS private", "1 / parts AS gives", "1L AS takes"
    )
    edges = stage(
        shared_edges.union(
            nodes.selectExpr("node", "node", "true", "1 / parts", "-groups")
        )
    )

    uniform_score = 1 / max(node_count, 1)
    group_key = ["group_id", "private"]
    scores = nodes.selectExpr("node", f"{uniform_score}D AS score")
    last_staged = nodes
    score_expr = (
        f"{(1 - damping) * uniform_score}D + {damping}D * sum(pool * takes) AS score"
    )
    for iteration in range(iterations):
        if iteration and iteration % PAGE_RANK_ITERATIONS_PER_STAGE == 0:
            scores = stage(scores)
            release(last_staged)
            last_staged = scores
        contributions = skew_join(edges, scores, "node").groupBy(group_key)
        group_totals = contributions.agg(F.expr("sum(score * gives) AS pool"))
        scores = (
            skew_join(edges, group_totals, group_key)
            .groupBy("node")
            .agg(F.expr(score_expr))
        )

    neighbours = memberships.withColumnRenamed("node", "other")
    reachable_counts = count_reachable(
        memberships, neighbours, ("node", "group_id", "other")
    )
    return reachable_counts.join(scores, "node").selectExpr(
        "node", "reached - 1 AS neighbours", "score"
    )


def _filter_to_components(memberships: DataFrame, nodes: DataFrame) -> DataFrame:
    """Filter memberships to the connected components that contain any of ``nodes``."""
    components = connected_components(
        memberships.select("node").distinct(), star_edges(memberships)
    )
    matched_labels = (
        components.join(nodes, "node", "left_semi").select("label").distinct()
    )
    return skew_join(
        memberships, skew_join(components, matched_labels, "label"), "node", "left_semi"
    )


def _search_chains(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Find shortest paths from the frontier in the bipartite node-group graph (two edges per hop)."""
    node_expr = "struct(node AS id, false AS is_group)"
    group_expr = "struct(group_id AS id, true AS is_group)"
    edges_expr = f"stack(2, {node_expr}, {group_expr}, {group_expr}, {node_expr}) AS (node, other)"
    initial_distances = frontier.selectExpr(
        f"{node_expr} AS node", "2L * hops AS distance", "source"
    )
    distances = shortest_paths(
        memberships.selectExpr(edges_expr, "1L AS length"), initial_distances
    )
    return distances.filter("NOT node.is_group").selectExpr(
        "node.id AS node", "int(distance DIV 2) AS hops", "source"
    )
