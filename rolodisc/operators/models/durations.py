"""Estimate track durations with a hierarchical model of log durations.

An album's estimate is the mean of its tracks, shrunk towards the mean of its artists' albums, which
is in turn shrunk towards the genre and global means. Fewer observations mean stronger shrinkage,
so an album with no known durations still gets an estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.joins import skew_join
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage

MIN_SECONDS, MAX_SECONDS = 1, 3600
IS_PLAUSIBLE_DURATION = f"duration_seconds BETWEEN {MIN_SECONDS} AND {MAX_SECONDS}"
DEFAULT_DURATION_SECONDS = 210
# Shrinkage strength: the observations an artist or genre needs to weigh as much as its prior.
ARTIST_PULL, GENRE_PULL = 2, 5


def fit_album_durations(tables: Tables, train_df: DataFrame) -> DataFrame:
    """Return the per-track ``predicted_seconds`` for each ``album_id`` in the tracks table.

    Only the plausible durations in ``train_df`` are used.
    """
    log_durations_df = train_df.filter(IS_PLAUSIBLE_DURATION).selectExpr(
        "album_id", "ln(duration_seconds) AS log"
    )
    album_stats_df = stage(
        log_durations_df.union(tables["tracks"].selectExpr("album_id", "NULL"))
        .groupBy("album_id")
        .agg(
            F.expr("count(log) AS n"),
            F.expr("avg(log) AS mean"),
            F.expr("var_samp(log) spread"),
        )
    )
    observed_df = album_stats_df.filter("n > 0")
    # Album shrinkage strength is the ratio of within-album to between-album variance.
    global_mean, shrinkage = observed_df.selectExpr(
        f"coalesce(avg(mean), ln({DEFAULT_DURATION_SECONDS}))",
        "greatest(try_divide(avg(spread), var_samp(mean)), 0.1D)",
    ).first()

    priors_df = _artist_priors(tables, observed_df, global_mean)
    estimate = f"exp((nvl(n * mean, 0) + {shrinkage}D * nvl(prior, {global_mean}D)) / (n + {shrinkage}D))"
    return album_stats_df.join(priors_df, "album_id", "left").selectExpr(
        "album_id",
        f"least(greatest({estimate}, {MIN_SECONDS}), {MAX_SECONDS}) predicted_seconds",
    )


def predict_durations(model_df: DataFrame, tracks_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to tracks."""
    return skew_join(tracks_df, model_df, "album_id")


def evaluate_durations(
    predictions_df: DataFrame, holdout_df: DataFrame, train_df: DataFrame
) -> DataFrame:
    """Return one row with the holdout mean absolute error of the model and the training median."""
    median = (
        train_df.filter(IS_PLAUSIBLE_DURATION)
        .agg(F.median("duration_seconds"))
        .scalar()
    )
    scored_df = holdout_df.join(
        predictions_df.select("track_id", "predicted_seconds"), "track_id"
    )
    return scored_df.withColumn("median", median).selectExpr(
        "count(*) AS held_out_tracks",
        "avg(abs(duration_seconds - predicted_seconds)) AS model_error",
        "avg(abs(duration_seconds - median)) AS baseline_error",
    )


def _artist_priors(
    tables: Tables, observed_df: DataFrame, global_mean: float
) -> DataFrame:
    """Return each credited album's ``prior`` log duration, averaged over its artists."""
    credits_df = tables["artist_album"]
    artist_genres_df = tables["artist_genre"]
    artist_stats_df = stage(
        credits_df.join(observed_df, "album_id", "left")
        .groupBy("artist_id")
        .agg(F.expr("count(mean) AS n"), F.expr("coalesce(sum(mean), 0) AS total"))
    )
    genre_mean = f"(sum(total / n) + {GENRE_PULL * global_mean}D) / (count(*) + {GENRE_PULL}) AS mean"
    grouped_by_genre = artist_genres_df.join(
        artist_stats_df.filter("n > 0"), "artist_id"
    ).groupBy("genre_id")
    genre_priors_df = (
        skew_join(
            artist_genres_df, grouped_by_genre.agg(F.expr(genre_mean)), "genre_id"
        )
        .groupBy("artist_id")
        .agg(F.expr("avg(mean) AS prior"))
    )
    artist_mean = f"(total + {ARTIST_PULL} * coalesce(prior, {global_mean}D)) / (n + {ARTIST_PULL})"
    return (
        skew_join(
            credits_df,
            artist_stats_df.join(genre_priors_df, "artist_id", "left"),
            "artist_id",
        )
        .groupBy("album_id")
        .agg(F.expr(f"avg({artist_mean}) AS prior"))
    )
