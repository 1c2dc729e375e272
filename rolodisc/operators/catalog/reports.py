"""Standard reports on the music catalogue."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.functions import text
from rolodisc.operators.joins import skew_join
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage


def longest_track(tables: Tables, count: int = 1) -> DataFrame:
    """Return the top ``count`` tracks by descending duration, with nulls first."""
    sorted_tracks = tables["tracks"].orderBy(
        F.desc_nulls_first("duration_seconds"), "track_id"
    )
    return sorted_tracks.limit(count).select("title", "duration_seconds")


def longest_timed_track(tables: Tables, count: int = 1) -> DataFrame:
    """Return the ``count`` longest tracks, excluding null durations."""
    return longest_track(
        {"tracks": tables["tracks"].filter("duration_seconds IS NOT NULL")}, count
    )


def tracks_at_least(tables: Tables, seconds: int = 210) -> DataFrame:
    """Return the titles of tracks with a duration of at least ``seconds``."""
    return tables["tracks"].filter(F.col("duration_seconds") >= seconds).select("title")


def compilations_between(
    tables: Tables, start_year: int = 2018, end_year: int = 2020
) -> DataFrame:
    """Return the titles of compilations released in the given year range, inclusive."""
    return (
        tables["compilations"]
        .filter(F.col("release_year").between(start_year, end_year))
        .select("title")
    )


def single_word_artists(tables: Tables) -> DataFrame:
    """Return single-word artist names as stored. Only spaces separate words, not tabs or hyphens."""
    return tables["artists"].filter("NOT contains(trim(name), ' ')").select("name")


def tracks_matching(
    tables: Tables, patterns: Sequence[str] = ("Мой%", "%my%")
) -> DataFrame:
    """Return track titles that match any of the LIKE patterns, ignoring case."""
    matches = _any_of(F.col("title").ilike(pattern) for pattern in patterns)
    return tables["tracks"].filter(matches).select("title")


def tracks_with_word(tables: Tables, words: Sequence[str] = ("мой", "my")) -> DataFrame:
    """Return track titles that contain any of ``words`` as a whole word, ignoring case."""
    search_terms = [F.lower(F.lit(word)) for word in words]
    # Prefilter with a cheap substring check to avoid tokenizing most titles.
    has_substring = _any_of(F.lower("title").contains(word) for word in search_terms)
    matches = F.when(
        has_substring, F.arrays_overlap(text.words("title"), F.array(*search_terms))
    )
    return tables["tracks"].filter(matches).select("title")


def tracks_outside_compilations(tables: Tables) -> DataFrame:
    """Return the titles of tracks that do not appear on any compilation."""
    compilation_track_ids = tables["compilation_track"].select("track_id").distinct()
    unmatched_tracks = tables["tracks"].join(
        compilation_track_ids, "track_id", "left_anti"
    )
    return unmatched_tracks.selectExpr("title AS track_title")


def artists_per_genre(tables: Tables) -> DataFrame:
    """Return artist counts per genre in descending order, including genres with no artists."""
    counts = tables["artist_genre"].groupBy("genre_id").count()
    return (
        tables["genres"]
        .join(counts, "genre_id", "left")
        .selectExpr("name AS genre_name", "coalesce(count, 0) AS artist_count")
        .orderBy(F.desc("artist_count"), "genre_name")
    )


def album_totals(tables: Tables) -> DataFrame:
    """Aggregate tracks by ``album_id`` into a ``count`` and the ``mean`` and ``least`` duration.

    Pass the result as ``totals`` to reports that run together so they share one scan of the tracks.
    """
    by_album = tables["tracks"].groupBy("album_id")
    return by_album.agg(
        F.expr("count(*) AS count"),
        F.expr("avg(duration_seconds) AS mean"),
        F.expr("min(duration_seconds) AS least"),
    )


def track_count_between(
    tables: Tables,
    start_year: int = 2019,
    end_year: int = 2020,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Return one row counting the tracks on albums released in the given year range, inclusive."""
    totals = album_totals(tables) if totals is None else totals
    in_range = totals.join(_albums_between(tables, start_year, end_year), "album_id")
    return in_range.agg(
        F.expr("coalesce(sum(count), 0)").alias(f"total_tracks_{start_year}_{end_year}")
    )


def album_average_duration(
    tables: Tables, totals: DataFrame | None = None
) -> DataFrame:
    """Return the mean non-null track duration for each album with tracks, ordered by title."""
    totals = album_totals(tables) if totals is None else totals
    return (
        totals.join(tables["albums"], "album_id")
        .selectExpr("title AS album_title", "mean AS average_duration")
        .orderBy("album_title")
    )


def artists_without_same_id_album(tables: Tables, year: int = 2020) -> DataFrame:
    """Return artists whose id does not match the id of any album released in ``year``.

    This legacy report ignores album credits. It is kept to reconcile previously published
    figures; ``artists_without_release`` implements the intended logic.
    """
    album_ids = _albums_between(tables, year, year).toDF("artist_id")
    return tables["artists"].join(album_ids, "artist_id", "left_anti").select("name")


def artists_without_release(tables: Tables, year: int = 2020) -> DataFrame:
    """Return artists with no album released in ``year``, including those with no albums at all."""
    albums = _albums_between(tables, year, year)
    active_artists = (
        tables["artist_album"].join(albums, "album_id").select("artist_id").distinct()
    )
    return (
        tables["artists"].join(active_artists, "artist_id", "left_anti").select("name")
    )


def compilations_with_artist(tables: Tables, artist_pattern: str) -> DataFrame:
    """Return the distinct titles of compilations containing a track by a matching artist.

    ``artist_pattern`` is a case-insensitive LIKE pattern matched against the full name.
    """
    matched_artists = tables["artists"].filter(F.col("name").ilike(artist_pattern))
    credits = tables["artist_album"].join(matched_artists, "artist_id", "left_semi")
    # Staging tells Spark how small one artist's data is, so the two largest tables aren't shuffled.
    albums = stage(credits.select("album_id").distinct())
    tracks = stage(
        tables["tracks"].join(albums, "album_id", "left_semi").select("track_id")
    )
    links = tables["compilation_track"].join(tracks, "track_id", "left_semi")
    return (
        tables["compilations"]
        .join(links.select("compilation_id").distinct(), "compilation_id", "left_semi")
        .selectExpr("title AS compilation_title")
        .distinct()
    )


def multi_genre_albums(tables: Tables, threshold: int = 1) -> DataFrame:
    """Return the distinct titles of albums by an artist with more than ``threshold`` genres."""
    artists = (
        tables["artist_genre"]
        .groupBy("artist_id")
        .count()
        .filter(F.col("count") > threshold)
    )
    credits = skew_join(tables["artist_album"], artists, "artist_id", "left_semi")
    return (
        tables["albums"]
        .join(credits.select("album_id").distinct(), "album_id", "left_semi")
        .selectExpr("title AS album_title")
        .distinct()
    )


def shortest_track_artists(
    tables: Tables, totals: DataFrame | None = None
) -> DataFrame:
    """Return the artists of all tracks tied for the shortest duration, ordered by name.

    The minimum is taken over all tracks, so the result is empty if no shortest track has an artist.
    """
    source_df, duration_col = (
        (tables["tracks"], "duration_seconds") if totals is None else (totals, "least")
    )
    min_duration = source_df.agg(F.min(duration_col)).scalar()
    shortest_tracks = (
        tables["tracks"]
        .filter(F.col("duration_seconds") == min_duration)
        .selectExpr("album_id", "title AS track_title", "duration_seconds")
        .distinct()
        .join(tables["albums"].select("album_id"), "album_id")
    )
    return (
        skew_join(shortest_tracks, tables["artist_album"], "album_id")
        .join(tables["artists"], "artist_id")
        .selectExpr("name AS artist_name", "track_title", "duration_seconds")
        .distinct()
        .orderBy("artist_name")
    )


def albums_with_fewest_tracks(
    tables: Tables, totals: DataFrame | None = None
) -> DataFrame:
    """Return all non-empty albums tied for the lowest track count, ordered by title."""
    totals = album_totals(tables) if totals is None else totals
    # The join implies this filter; making it explicit lets the min subquery reuse the same shuffle.
    track_counts = totals.filter("album_id IS NOT NULL")
    return (
        track_counts.filter(F.col("count") == track_counts.agg(F.min("count")).scalar())
        .join(tables["albums"], "album_id")
        .selectExpr("title AS album_title", "count AS track_count")
        .orderBy("album_title")
    )


def standard_reports(tables: Tables, artist_pattern: str) -> dict[str, DataFrame]:
    """Build the fourteen reports of a full run with their default settings, keyed by name."""
    totals = stage(album_totals(tables))
    return {
        "longest_track": longest_track(tables),
        "tracks_at_least": tracks_at_least(tables),
        "compilations_between": compilations_between(tables),
        "single_word_artists": single_word_artists(tables),
        "tracks_matching": tracks_matching(tables),
        "artists_per_genre": artists_per_genre(tables),
        "track_count_between": track_count_between(tables, totals=totals),
        "album_average_duration": album_average_duration(tables, totals),
        "artists_without_same_id_album": artists_without_same_id_album(tables),
        "compilations_with_artist": compilations_with_artist(tables, artist_pattern),
        "multi_genre_albums": multi_genre_albums(tables),
        "tracks_outside_compilations": tracks_outside_compilations(tables),
        "shortest_track_artists": shortest_track_artists(tables, totals),
        "albums_with_fewest_tracks": albums_with_fewest_tracks(tables, totals),
    }


def _albums_between(tables: Tables, start_year: int, end_year: int) -> DataFrame:
    return (
        tables["albums"]
        .filter(F.col("release_year").between(start_year, end_year))
        .select("album_id")
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
