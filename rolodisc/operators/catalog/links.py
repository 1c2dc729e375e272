"""Derived relations that several catalogue operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.joins import skew_join
from rolodisc.schema import Tables


def duration_totals(tracks: DataFrame, *keys: str) -> DataFrame:
    """Return the track count, non-null duration count and total seconds for each group."""
    return tracks.groupBy(*keys).agg(
        F.expr("count(*) AS tracks"),
        F.expr("count(duration_seconds) AS timed"),
        F.expr("coalesce(sum(duration_seconds), 0) AS seconds"),
    )


def album_genres(tables: Tables) -> DataFrame:
    """Return distinct (``album_id``, ``genre_id``) pairs, derived from each album's artists."""
    credits = tables["artist_album"].join(tables["artist_genre"], "artist_id")
    return credits.select("album_id", "genre_id").distinct()


def compiled_tracks(tables: Tables) -> DataFrame:
    """Join ``compilation_track`` to ``tracks``, dropping entries with no matching track."""
    return skew_join(tables["compilation_track"], tables["tracks"], "track_id")
