"""Summaries, rankings, indexes and estimates over the whole catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolodisc.operators.catalog import estimates, summaries, words
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse


def track_catalog_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one denormalized row per track to ``track_export``, partitioned by release year."""
    denormalized = summaries.wide_tracks(TableFolder(spark, data_dir))
    return Warehouse(spark, output_dir).save(
        "track_export", denormalized, partition_by="release_year"
    )


def title_word_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``word_index`` of all track titles and return usage statistics for each word."""
    index = words.build_word_index(TableFolder(spark, data_dir))
    return words.word_statistics(Warehouse(spark, output_dir).save("word_index", index))


def artist_discography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each artist's albums, tracks, playing time, years and compilations."""
    return summaries.artist_discography(TableFolder(spark, data_dir))


def compilation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each compilation's tracks, playing time, artists and genres."""
    return summaries.compilation_summary(TableFolder(spark, data_dir))


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate albums, tracks and mean duration by genre and year, with subtotals."""
    return summaries.genre_year_rollup(TableFolder(spark, data_dir))


def longest_tracks_per_genre(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Rank each genre's longest tracks (top ten by default)."""
    return summaries.longest_tracks_per_genre(TableFolder(spark, data_dir), **options)


def top_compiled_artists_per_year(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Rank artists by compilation appearances per year (top ten ranks by default)."""
    return summaries.top_compiled_artists_per_year(
        TableFolder(spark, data_dir), **options
    )


def genre_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the artist overlap between each pair of genres."""
    return summaries.genre_overlap(TableFolder(spark, data_dir))


def artist_release_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps, in years, between each artist's album releases."""
    return summaries.artist_release_gaps(TableFolder(spark, data_dir))


def approx_genre_reach(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Estimate how many of each genre's tracks appear on compilations, per year and overall."""
    return estimates.genre_reach(TableFolder(spark, data_dir), **options)


def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Estimate the median and tail quantiles of each genre's track durations."""
    return estimates.duration_quantiles(TableFolder(spark, data_dir), **options)


def approx_frequent_title_words(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Find the frequent words in each release year's track titles."""
    return estimates.frequent_title_words(TableFolder(spark, data_dir), **options)
