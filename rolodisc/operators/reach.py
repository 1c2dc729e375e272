"""Count the nodes reachable in two hops, such as the compilations of an artist's albums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.functions.text import multiset_fingerprint
from rolodisc.operators.joins import skew_join
from rolodisc.sources.scratch import stage

# A middle node is a hub if both its in-degree and out-degree exceed this. It also bounds the join
# fan-out through any other middle node.
HUB_SIZE = 64


def count_reachable(
    first_hop: DataFrame,
    second_hop: DataFrame,
    path: tuple[str, str, str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Count the distinct end nodes reachable from each start node, as ``reached``.

    ``path`` names the start, middle and end columns; the two hops join on the middle one.
    ``group_by`` names end node attributes to group by. Start nodes that reach nothing are omitted.

    To avoid a join explosion at hubs, start and end nodes are each grouped by their set of hubs
    (``start_kind``, ``end_kind``). It is then enough to find which groups share a hub and the size
    of each end group. Other middle nodes are joined directly, excluding the pairs already counted
    through a hub.
    """
    start, middle, end = path
    first_hop = first_hop.select(start, middle)
    second_hop = stage(second_hop.select(middle, end, *group_by).distinct())
    hubs = stage(
        _find_hubs(first_hop, middle).join(_find_hubs(second_hop, middle), middle)
    )
    start_groups, start_group_hubs = _kinds(first_hop, hubs, [start], "start_kind")
    end_groups, end_group_hubs = _kinds(second_hop, hubs, [end, *group_by], "end_kind")
    connected_groups = stage(
        skew_join(start_group_hubs, end_group_hubs, middle).drop(middle).distinct()
    )

    group_counts = (
        skew_join(
            connected_groups,
            end_groups.groupBy("end_kind", *group_by).count(),
            "end_kind",
        )
        .groupBy("start_kind", *group_by)
        .agg(F.expr("sum(count) AS count"))
    )
    via_hubs = skew_join(start_groups, group_counts, "start_kind")
    via_non_hubs = (
        skew_join(skew_join(first_hop, hubs, middle, "left_anti"), second_hop, middle)
        .drop(middle)
        .distinct()
        .join(start_groups, start, "left")
        .join(end_groups.drop(*group_by), end, "left")
        .transform(skew_join, connected_groups, ["start_kind", "end_kind"], "left_anti")
    )
    return (
        via_hubs.select(start, *group_by, "count")
        .union(via_non_hubs.select(start, *group_by, F.lit(1)))
        .groupBy(start, *group_by)
        .agg(F.expr("sum(count) AS reached"))
    )


def _find_hubs(edges: DataFrame, middle: str) -> DataFrame:
    return (
        edges.groupBy(middle).count().filter(F.col("count") > HUB_SIZE).select(middle)
    )


def _kinds(
    edges: DataFrame, hubs: DataFrame, node_columns: list[str], name: str
) -> tuple[DataFrame, DataFrame]:
    """Return the hub set fingerprint of each node linked to a hub, and the hubs in each set."""
    (middle,) = hubs.columns
    hub_edges = skew_join(edges, hubs, middle, "left_semi").distinct()
    groups = hub_edges.groupBy(node_columns).agg(
        multiset_fingerprint(middle).alias(name)
    )
    return (
        groups,
        skew_join(hub_edges, groups, node_columns[0]).select(name, middle).distinct(),
    )
