"""Predict an artist's genre from the features its albums share with those of labelled artists.

An album's features are the words in its track titles, its bucketed mean track duration and its id,
a proxy for its collaborators. Each feature votes for a genre with the square of that genre's share
of the labelled albums that have the feature, so features spread across all genres carry little
weight. Working at album level avoids duplicating an album's words for each of its artists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.functions import text
from rolodisc.operators.joins import skew_join, union_all, with_group_size
from rolodisc.operators.models.durations import IS_PLAUSIBLE_DURATION
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage

# Pseudo-count of genreless albums added to each feature's total, to down-weight rare features.
SMOOTHING = 2
# Minimum share of a feature that a genre needs to receive its vote.
MIN_SHARE = 0.05
# Width of a track duration bucket on the natural log scale: about 20%.
LENGTH_BAND = 0.2


def predict_genres(
    tables: Tables, labels_df: DataFrame, artists_df: DataFrame
) -> DataFrame:
    """Add ``predicted_genre_id`` to ``artists_df``, training only on the labels in ``labels_df``.

    Artists with no informative features fall back to the most common genre.
    """
    credits_df = tables["artist_album"]
    features_df = stage(_features(tables))
    votes_df = stage(_learn_votes(features_df, _album_labels(credits_df, labels_df)))
    target_credits_df = skew_join(
        with_group_size(credits_df, "album_id", "members"), artists_df, "artist_id"
    )
    album_votes_df = (
        skew_join(
            features_df, target_credits_df.select("album_id").distinct(), "album_id"
        )
        .transform(skew_join, votes_df, "feature")
        .groupBy("album_id", "genre_id")
        .agg(F.expr("sum(vote) AS votes"))
        .selectExpr("*", "sum(votes) OVER (PARTITION BY album_id) AS total")
    )
    # Scale votes so that very long or many-artist albums do not dominate an artist's other albums.
    predictions_df = (
        skew_join(target_credits_df, album_votes_df, "album_id")
        .groupBy("artist_id", "genre_id")
        .agg(F.expr("sum(bigint(1e3 * votes / sqrt(total) / members)) AS votes"))
        .groupBy("artist_id")
        .agg(F.expr("min(struct(-votes, genre_id)).genre_id AS predicted_genre_id"))
    )
    return artists_df.join(predictions_df, "artist_id", "left").withColumn(
        "predicted_genre_id",
        F.coalesce("predicted_genre_id", _most_common_genre(labels_df)),
    )


def evaluate_genres(
    tables: Tables,
    predictions_df: DataFrame,
    holdout_df: DataFrame,
    labels_df: DataFrame,
) -> DataFrame:
    """Return one row with the model and baseline hit rates for held-out artists that have tracks.

    A hit is a prediction that matches any of the artist's genres. The baseline always predicts the
    most common genre in ``labels_df``.
    """
    albums_with_tracks_df = tables["tracks"].select("album_id").distinct()
    artists_with_tracks_df = (
        tables["artist_album"]
        .join(albums_with_tracks_df, "album_id")
        .select("artist_id")
        .distinct()
    )
    return (
        holdout_df.join(artists_with_tracks_df, "artist_id")
        .join(predictions_df, "artist_id")
        .withColumn("commonest", _most_common_genre(labels_df))
        .groupBy("artist_id")
        .agg(
            F.expr("any(genre_id <=> predicted_genre_id) AS model_hit"),
            F.expr("any(genre_id <=> commonest) AS baseline_hit"),
        )
        .selectExpr(
            "count(*) AS held_out_artists",
            "avg(int(model_hit)) AS model_hit_rate",
            "avg(int(baseline_hit)) AS baseline_hit_rate",
        )
    )


def _features(tables: Tables) -> DataFrame:
    """Return each album's distinct features, hashed to 64 bits."""
    tracks_df = tables["tracks"]
    words_df = tracks_df.select(
        "album_id", F.explode_outer(text.words("title")).alias("word")
    ).dropna()
    bucket_expr = F.expr(f"floor(ln(avg(duration_seconds)) / {LENGTH_BAND}) AS band")
    duration_buckets_df = (
        tracks_df.filter(IS_PLAUSIBLE_DURATION).groupBy("album_id").agg(bucket_expr)
    )
    feature_sources = {
        "word": words_df,
        "band": duration_buckets_df,
        "album_id": tables["artist_album"],
    }
    return union_all(
        df.selectExpr(
            "album_id", f"xxhash64('{feature_col}', {feature_col}) AS feature"
        )
        for feature_col, df in feature_sources.items()
    ).distinct()


def _album_labels(credits_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the ``weight`` of each genre per album, down-weighting artists with many albums."""
    artist_labels_df = with_group_size(labels_df, "artist_id", "genres")
    return (
        skew_join(
            with_group_size(credits_df, "artist_id", "albums"),
            artist_labels_df,
            "artist_id",
        )
        .groupBy("album_id", "genre_id")
        .agg(F.expr("sum(1 / genres / sqrt(albums)) AS share"))
        .selectExpr(
            "*",
            "share / greatest(sum(share) OVER (PARTITION BY album_id), 1) AS weight",
        )
    )


def _learn_votes(features_df: DataFrame, album_labels_df: DataFrame) -> DataFrame:
    """Return each feature's ``vote`` per genre, in integer millionths for deterministic sums."""
    smoothed_total = f"sum(support) OVER (PARTITION BY feature) + {SMOOTHING}"
    return (
        skew_join(features_df, album_labels_df, "album_id")
        .groupBy("feature", "genre_id")
        .agg(F.expr("sum(weight) AS support"))
        .selectExpr("*", f"support / ({smoothed_total}) AS share")
        .filter(f"share >= {MIN_SHARE}")
        .selectExpr("feature", "genre_id", "bigint(1e6 * share * share) AS vote")
    )


def _most_common_genre(labels_df: DataFrame) -> Column:
    genre_counts_df = labels_df.groupBy("genre_id").count()
    return genre_counts_df.selectExpr("min(struct(-count, genre_id)).genre_id").scalar()
