"""Data quality checks for incomplete, implausible or duplicate catalog rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolodisc.operators.catalog import duplicates, quality
from rolodisc.sources.tables import TableFolder


def catalog_unlinked_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artists, genres, albums and compilations with missing relationships."""
    return quality.unlinked_rows(TableFolder(spark, data_dir))


def compilation_year_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find compilations that seem to predate one of their tracks."""
    return quality.compilation_year_conflicts(TableFolder(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Flag track durations that are invalid or far from their album's median."""
    return quality.duration_outliers(TableFolder(spark, data_dir), **options)


def duplicate_tracks(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Group duplicates of the same recording and select a canonical track per group."""
    return duplicates.duplicate_tracks(TableFolder(spark, data_dir), **options)


def album_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find albums with the same track list as an earlier one."""
    return duplicates.album_reissues(TableFolder(spark, data_dir))


def similar_artist_names(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find pairs of artist names with an edit distance of one."""
    return duplicates.similar_artist_names(TableFolder(spark, data_dir), **options)


def similar_compilations(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Find compilations with identical or near-duplicate track sets."""
    return duplicates.similar_compilations(TableFolder(spark, data_dir), **options)
