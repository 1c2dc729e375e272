"""Data quality checks for catalogue rows that satisfy all constraints but still distort reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.catalog.links import compiled_tracks
from rolodisc.operators.joins import skew_join, union_all
from rolodisc.schema import Tables

# Maps each finding to (table, key column, table that should reference that key).
EXPECTED_LINKS = {
    "artist_without_genre": ("artists", "artist_id", "artist_genre"),
    "genre_without_artist": ("genres", "genre_id", "artist_genre"),
    "artist_without_album": ("artists", "artist_id", "artist_album"),
    "album_without_artist": ("albums", "album_id", "artist_album"),
    "album_without_track": ("albums", "album_id", "tracks"),
    "compilation_without_track": (
        "compilations",
        "compilation_id",
        "compilation_track",
    ),
}


def unlinked_rows(tables: Tables) -> DataFrame:
    """Find rows with no match in an expected child table, which reports joining on it omit."""
    return union_all(
        tables[table]
        .join(tables[child_table].select(key).distinct(), key, "left_anti")
        .selectExpr(f"'{finding}' AS finding", f"{key} AS entity_id")
        for finding, (table, key, child_table) in EXPECTED_LINKS.items()
    )


def compilation_year_conflicts(tables: Tables) -> DataFrame:
    """Find distinct compilation-track pairs where the compilation predates the track's album."""
    albums = tables["albums"].selectExpr("album_id", "release_year AS album_year")
    years = tables["compilations"].selectExpr(
        "compilation_id", "release_year AS compilation_year"
    )
    return (
        compiled_tracks(tables)
        .join(albums, "album_id")
        .join(years, "compilation_id")
        .filter("compilation_year < album_year")
        .select(
            "compilation_id", "track_id", "album_id", "compilation_year", "album_year"
        )
        .distinct()
    )


def duration_outliers(
    tables: Tables, factor: float = 5, min_tracks: int = 5
) -> DataFrame:
    """Find tracks whose duration is non-positive or over ``factor`` times off the album median.

    Medians are computed only for albums with at least ``min_tracks`` positive durations.
    """
    tracks = tables["tracks"].filter("duration_seconds IS NOT NULL")
    finding = f"""CASE WHEN duration_seconds <= 0 THEN 'not_positive'
                       WHEN duration_seconds > {float(factor)}D * album_median THEN 'too_long'
                       WHEN {float(factor)}D * duration_seconds < album_median THEN 'too_short'
                  END AS finding"""
    medians = _album_medians(tracks.filter("duration_seconds > 0"), min_tracks)
    return (
        skew_join(tracks, medians, "album_id", "left")
        .selectExpr("track_id", "album_id", "duration_seconds", "album_median", finding)
        .filter("finding IS NOT NULL")
    )


def _album_medians(tracks: DataFrame, min_tracks: int) -> DataFrame:
    """Compute exact medians from histograms, reducing large albums to their distinct durations."""
    histogram = tracks.groupBy("album_id", "duration_seconds").count()
    return (
        histogram.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY album_id ORDER BY duration_seconds) AS up_to_here",
            "sum(count) OVER (PARTITION BY album_id) AS total",
        )
        .filter(F.col("total") >= min_tracks)
        .filter("total BETWEEN 2 * (up_to_here - count) AND 2 * up_to_here")
        .groupBy("album_id")
        .agg(F.expr("avg(duration_seconds) AS album_median"))
    )
