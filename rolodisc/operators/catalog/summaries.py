"""Summaries and rankings of tracks, artists, compilations and genres.

Tracks are aggregated by album before joining the link tables. This shrinks the largest table first
and prevents join fan-out from duplicating tracks with multiple artists or genres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.catalog.links import (
    album_genres,
    compiled_tracks,
    duration_totals,
)
from rolodisc.operators.joins import pairs_within_groups, skew_join
from rolodisc.operators.ordering import top_per_group
from rolodisc.operators.reach import count_reachable
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage


def wide_tracks(tables: Tables) -> DataFrame:
    """Return one row per track with its album, artist names, genre names and compilation count."""
    credits = skew_join(
        tables["artist_album"].distinct(), tables["artists"], "artist_id"
    )
    artist_names = credits.groupBy("album_id").agg(
        _concat_names_ordered_by("artist_id").alias("artist_names")
    )
    known_genres = album_genres(
        {"artist_album": credits, "artist_genre": tables["artist_genre"]}
    )
    genre_names = (
        known_genres.join(tables["genres"], "genre_id")
        .groupBy("album_id")
        .agg(_concat_names_ordered_by("genre_id").alias("genre_names"))
    )
    albums = (
        tables["albums"]
        .withColumnRenamed("title", "album_title")
        .join(artist_names, "album_id", "left")
        .join(genre_names, "album_id", "left")
    )
    compilation_counts = tables["compilation_track"].groupBy("track_id").count()
    tracks = tables["tracks"].join(compilation_counts, "track_id", "left")
    return skew_join(tracks, albums, "album_id").selectExpr(
        "track_id",
        "title AS track_title",
        "duration_seconds",
        "album_id",
        "album_title",
        "release_year",
        "coalesce(artist_names, '') AS artist_names",
        "coalesce(genre_names, '') AS genre_names",
        "coalesce(count, 0) AS compilation_count",
    )


def artist_discography(tables: Tables) -> DataFrame:
    """Return each artist's album, track and compilation counts, total duration and active years."""
    albums = tables["albums"].select("album_id", "release_year")
    album_totals = albums.join(
        duration_totals(tables["tracks"], "album_id"), "album_id", "left"
    )
    release_stats = (
        skew_join(tables["artist_album"].distinct(), album_totals, "album_id")
        .groupBy("artist_id")
        .agg(
            F.expr("count(*) AS album_count"),
            F.expr("sum(tracks) AS track_count"),
            F.expr("sum(seconds) AS total_seconds"),
            F.expr("min(release_year) AS first_year"),
            F.expr("max(release_year) AS last_year"),
        )
    )
    compilation_albums = skew_join(
        _compiled_albums(tables), albums, "album_id", "left_semi"
    )
    compilation_counts = _compilations_per_artist(tables, compilation_albums)
    return (
        tables["artists"]
        .join(release_stats, "artist_id", "left")
        .join(compilation_counts, "artist_id", "left")
        .fillna(0, ["album_count", "track_count", "total_seconds", "compilation_count"])
    )


def compilation_summary(tables: Tables) -> DataFrame:
    """Return each compilation's track counts, duration and distinct artist and genre counts."""
    compilation_tracks = skew_join(
        tables["compilation_track"].distinct(), tables["tracks"], "track_id"
    )
    albums = stage(duration_totals(compilation_tracks, "compilation_id", "album_id"))
    totals = albums.groupBy("compilation_id").agg(
        F.expr("sum(tracks) AS track_count"),
        F.expr("sum(tracks - timed) AS untimed_count"),
        F.expr("sum(seconds) AS total_seconds"),
    )
    credits = tables["artist_album"]
    path_prefix = ("compilation_id", "album_id")
    artist_counts = count_reachable(albums, credits, (*path_prefix, "artist_id"))
    genre_counts = count_reachable(
        albums, album_genres(tables), (*path_prefix, "genre_id")
    )
    return (
        tables["compilations"]
        .select("compilation_id", "title")
        .join(totals, "compilation_id", "left")
        .join(
            artist_counts.toDF("compilation_id", "artist_count"),
            "compilation_id",
            "left",
        )
        .join(
            genre_counts.toDF("compilation_id", "genre_count"), "compilation_id", "left"
        )
        .fillna(0)
    )


def genre_year_rollup(tables: Tables) -> DataFrame:
    """Roll up album count, track count and mean duration by genre and year.

    An album has one year but may have several genres. To avoid double counting in subtotals, it
    gets one row per genre plus one with a null genre, and only the year is rolled up.
    """
    genres = (
        tables["artist_album"]
        .join(tables["artist_genre"], "artist_id")
        .selectExpr("album_id", "explode(array(genre_id, NULL)) AS genre_id")
        .distinct()
    )
    albums = duration_totals(tables["tracks"], "album_id").join(
        tables["albums"], "album_id"
    )
    grain_expr = """CASE WHEN genre_id IS NULL THEN if(release_year IS NULL, 'all', 'year')
                    ELSE if(release_year IS NULL, 'genre', 'genre_year') END AS grain"""
    return (
        genres.join(albums, "album_id")
        .groupingSets(
            [["genre_id", "release_year"], ["genre_id"]], "genre_id", "release_year"
        )
        .agg(
            F.expr("count(*) AS album_count"),
            F.expr("sum(tracks) AS track_count"),
            F.expr("try_divide(sum(seconds), sum(timed)) AS average_duration"),
        )
        .selectExpr(grain_expr, "*")
    )


def longest_tracks_per_genre(tables: Tables, count: int = 10) -> DataFrame:
    """Return the ``count`` longest tracks per genre, prefiltering to each album's top ``count``."""
    order_by = "duration_seconds DESC, track_id"
    timed_tracks = tables["tracks"].filter("duration_seconds IS NOT NULL")
    candidates = top_per_group(timed_tracks, "album_id", order_by, count)
    genre_candidates = candidates.join(album_genres(tables), "album_id")
    top_tracks = top_per_group(genre_candidates, "genre_id", order_by, count)
    return top_tracks.select(
        "genre_id", "place", "track_id", "title", "duration_seconds"
    )


def top_compiled_artists_per_year(tables: Tables, max_rank: int = 10) -> DataFrame:
    """Return each year's top artists by compilation count, including ties.

    Ranks are computed from a histogram of the counts, since most of a year's artists may be tied.
    """
    years = tables["compilations"].select("compilation_id", "release_year")
    albums = skew_join(_compiled_albums(tables), years, "compilation_id")
    counts = _compilations_per_artist(tables, albums, "release_year")
    counts = stage(counts.join(tables["artists"], "artist_id"))
    running_total_expr = (
        "sum(count) OVER (PARTITION BY release_year ORDER BY compilation_count DESC)"
    )
    ranks = (
        counts.groupBy("release_year", "compilation_count")
        .count()
        .withColumn("place", F.expr(f"{running_total_expr} - count + 1"))
        .filter(F.col("place") <= max_rank)
    )
    return skew_join(counts, ranks, ["release_year", "compilation_count"]).selectExpr(
        "release_year",
        "CAST(place AS INT) AS place",
        "artist_id",
        "name",
        "compilation_count",
    )


def genre_overlap(tables: Tables) -> DataFrame:
    """Compute shared artist count, confidence and lift for each ordered pair of overlapping genres."""
    artist_genres = stage(tables["artist_genre"].distinct())
    artist_counts = artist_genres.groupBy("genre_id").count()
    total_artists = artist_genres.agg(F.count_distinct("artist_id")).scalar()
    symmetric_pairs_expr = (
        "stack(2, low, high, high, low) AS (genre_id, other_genre_id)"
    )
    return (
        pairs_within_groups(artist_genres, "artist_id", "genre_id")
        .groupBy("low", "high")
        .count()
        .selectExpr(symmetric_pairs_expr, "count AS shared_artists")
        .join(artist_counts.toDF("genre_id", "artists"), "genre_id")
        .join(artist_counts.toDF("other_genre_id", "other_artists"), "other_genre_id")
        .withColumn("confidence", F.expr("shared_artists / artists"))
        .withColumn(
            "lift", F.col("confidence") / (F.col("other_artists") / total_artists)
        )
        .select("genre_id", "other_genre_id", "shared_artists", "confidence", "lift")
    )


def artist_release_gaps(tables: Tables) -> DataFrame:
    """Return the year ranges with no release between each artist's consecutive albums."""
    credits = skew_join(tables["artist_album"], tables["albums"], "album_id")
    active_years = credits.select("artist_id", "release_year").distinct()
    previous_year_expr = "lag(release_year) OVER (PARTITION BY artist_id ORDER BY release_year) AS previous"
    return (
        active_years.selectExpr("*", previous_year_expr)
        .selectExpr(
            "artist_id",
            "previous + 1 AS gap_start",
            "release_year - 1 AS gap_end",
            "CAST(release_year AS BIGINT) - previous - 1 AS gap_years",
        )
        .filter("gap_years > 0")
    )


def _compiled_albums(tables: Tables) -> DataFrame:
    return compiled_tracks(tables).select("album_id", "compilation_id").distinct()


def _compilations_per_artist(
    tables: Tables, compilation_albums: DataFrame, *group_cols: str
) -> DataFrame:
    credits = tables["artist_album"]
    path = ("artist_id", "album_id", "compilation_id")
    counts = count_reachable(credits, compilation_albums, path, group_cols)
    return counts.withColumnRenamed("reached", "compilation_count")


def _concat_names_ordered_by(sort_key: str) -> Column:
    return F.expr(
        f"array_join(sort_array(collect_list(struct({sort_key}, name))).name, '|')"
    )
