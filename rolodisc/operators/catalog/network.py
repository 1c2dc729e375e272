"""Analyse the collaboration graph of artists credited on the same albums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators import graph
from rolodisc.operators.communities import find_communities
from rolodisc.operators.joins import pairs_within_groups, skew_join
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage


def artist_collaborations(tables: Tables) -> DataFrame:
    """Return each pair of collaborators with their shared album count and first and last year."""
    albums = tables["albums"].selectExpr(
        "album_id", "struct(album_id, release_year) AS album"
    )
    credits = stage(skew_join(tables["artist_album"].distinct(), albums, "album_id"))
    return (
        pairs_within_groups(credits, "album", "artist_id")
        .groupBy(F.expr("low AS artist_id"), F.expr("high AS partner_id"))
        .agg(
            F.expr("count(*) AS shared_albums"),
            F.expr("min(album.release_year) AS first_year"),
            F.expr("max(album.release_year) AS last_year"),
        )
    )


def artist_components(tables: Tables) -> DataFrame:
    """Return each artist's connected component in the collaboration graph, and its size."""
    components = graph.connected_components(
        _artists(tables), graph.star_edges(_credits(tables))
    )
    return components.toDF("artist_id", "component_id", "component_size")


def artist_distance(tables: Tables, artist: str) -> DataFrame:
    """Return each reachable artist's hops to the nearest one named ``artist``, ignoring case."""
    sources = tables["artists"].filter(F.lower("name") == F.lower(F.lit(artist)))
    memberships = graph.shared_groups(_credits(tables))
    distances = graph.nearest_sources(
        memberships, sources.selectExpr("artist_id AS node")
    )
    return distances.toDF("artist_id", "hops", "source_id")


def artist_influence(
    tables: Tables, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for every artist with collaborators, weighted by shared albums."""
    credits = tables["artist_album"].selectExpr(
        "artist_id AS node", "album_id AS group_id"
    )
    ranks = graph.page_rank(graph.shared_groups(credits), iterations, damping)
    return ranks.toDF("artist_id", "collaborator_count", "score")


def artist_communities(tables: Tables, min_affinity: float = 0.1) -> DataFrame:
    """Assign each artist to a community of artists who frequently collaborate with each other.

    A community's id is its lowest artist id. A higher ``min_affinity`` gives smaller communities.
    """
    labels = find_communities(graph.shared_groups(_credits(tables)), min_affinity)
    communities = graph.name_groups(_artists(tables), labels)
    return communities.toDF("artist_id", "community_id", "community_size")


def _artists(tables: Tables) -> DataFrame:
    return tables["artists"].selectExpr("artist_id AS node")


def _credits(tables: Tables) -> DataFrame:
    valid_credits = tables["artist_album"].join(
        tables["artists"], "artist_id", "left_semi"
    )
    return valid_credits.selectExpr("artist_id AS node", "album_id AS group_id")
