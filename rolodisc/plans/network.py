"""Analyse the collaboration graph of artists who share albums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolodisc.operators.catalog import network
from rolodisc.plans import FEATURED_ARTIST
from rolodisc.sources.tables import TableFolder


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List artist pairs that share albums, with how often and when they collaborated."""
    return network.artist_collaborations(TableFolder(spark, data_dir))


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the collaboration graph."""
    return network.artist_components(TableFolder(spark, data_dir))


def artist_distance(
    spark: SparkSession, data_dir: str, artist: str = FEATURED_ARTIST
) -> DataFrame:
    """Compute the shortest-path distance in hops from ``artist`` to every other artist."""
    return network.artist_distance(TableFolder(spark, data_dir), artist)


def artist_influence(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Score each collaborating artist by PageRank."""
    return network.artist_influence(TableFolder(spark, data_dir), **options)


def artist_communities(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Detect communities of artists who mostly collaborate with each other."""
    return network.artist_communities(TableFolder(spark, data_dir), **options)
