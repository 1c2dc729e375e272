"""Detect communities of nodes with overlapping group memberships by agglomerative clustering.

The *affinity* of two communities is the weight of the edges between them divided by the geometric
mean of their total edge weights, including internal edges. A hub connected to every node has a low
affinity to each, so it does not cause separate communities to merge. Unlike modularity, the measure
is local: what counts as a community does not change as the rest of the graph grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.components import follow_merges
from rolodisc.operators.joins import skew_join, with_group_size
from rolodisc.sources.scratch import release, stage, stage_and_count


def find_communities(memberships: DataFrame, min_affinity: float) -> DataFrame:
    """Assign a community ``label`` to each ``node`` from ``graph.shared_groups``.

    In each iteration, every community selects its nearest neighbour by affinity. Mutual nearest
    neighbours merge, along with every community that selected either of them. This repeats until
    no pair reaches ``min_affinity``.
    """
    ties = stage(_ties(memberships))
    labels, merged_count = stage_and_count(
        _merge_closest(ties, min_affinity), "node != label"
    )
    label_mappings = [labels]
    while merged_count:
        previous_ties = ties
        ties = stage(_contract(ties, labels))
        release(previous_ties)
        labels, merged_count = stage_and_count(
            _merge_closest(ties, min_affinity), "node != label"
        )
        label_mappings.append(labels)
    return follow_merges(label_mappings)


def _ties(memberships: DataFrame) -> DataFrame:
    """Connect each group's members to its most representative one, the member in the fewest groups.

    Edges are emitted in both directions. Their count is linear in group size, not quadratic.
    """
    by_group = with_group_size(memberships, "node", "groups").groupBy("group_id")
    representatives = by_group.agg(F.expr("min(struct(groups, node)).node AS other"))
    return (
        skew_join(memberships, representatives, "group_id")
        .filter("node != other")
        .selectExpr("stack(2, node, other, other, node) AS (node, other)")
        .groupBy("node", "other")
        .agg(F.expr("count(*) AS weight"))
    )


def _merge_closest(ties: DataFrame, min_affinity: float) -> DataFrame:
    volumes = ties.groupBy("node").agg(F.expr("double(sum(weight)) AS volume"))
    affinity = "weight / sqrt(volume * other_volume)"
    # Both endpoints rank an edge the same way, so a locally best edge is always selected by both.
    rank = f"struct({affinity}, xxhash64(least(node, other), greatest(node, other)), other)"
    is_candidate = f"node != other AND {affinity} >= {min_affinity}"
    nearest_neighbours = stage(
        skew_join(ties, volumes, "node")
        .transform(skew_join, volumes.toDF("other", "other_volume"), "other")
        .groupBy("node")
        .agg(
            F.expr(
                f"coalesce(max(if({is_candidate}, {rank}, NULL)).other, node) AS choice"
            )
        )
    )
    mutual_pairs = (
        nearest_neighbours.groupBy(
            F.expr("least(node, choice) AS low"), F.expr("greatest(node, choice) high")
        )
        .count()
        .filter("count = 2")
        .selectExpr("explode(array(low, high)) AS choice", "low AS label")
    )
    joined = skew_join(nearest_neighbours, mutual_pairs, "choice", "left")
    return joined.selectExpr("node", "coalesce(label, node) AS label")


def _contract(ties: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        ties.join(labels.toDF("node", "one"), "node")
        .join(labels.toDF("other", "two"), "other")
        .groupBy("one", "two")
        .sum("weight")
        .toDF("node", "other", "weight")
    )
