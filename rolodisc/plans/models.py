"""Fit models, save their predictions and evaluate them on held-out data.

Where labels exist, one in ``NUM_FOLDS`` rows is held out of training. The split is based on ids, so
it is deterministic across runs. The job then writes the metrics for the model and a naive baseline
to a single-row ``..._evaluation`` table and logs them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rolodisc.operators.models import durations, genres, linkage, recommendations
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse

NUM_FOLDS = 5

logger = logging.getLogger(__name__)


def predict_track_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict track durations that are null or held out."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    is_held_out = f"({durations.IS_PLAUSIBLE_DURATION} AND track_id % {NUM_FOLDS} = 0) IS TRUE AS is_held_out"
    tracks = source["tracks"].selectExpr("*", is_held_out)
    training = tracks.filter("NOT is_held_out")
    held_out = tracks.filter("is_held_out")

    model = durations.fit_album_durations(source, training)
    to_predict = tracks.filter("is_held_out OR duration_seconds IS NULL")
    predictions = durations.predict_durations(model, to_predict)
    predictions = predictions.select("track_id", "is_held_out", "predicted_seconds")
    predictions = warehouse.save("predicted_durations", predictions)
    metrics = durations.evaluate_durations(predictions, held_out, training)
    _save_and_log_metrics(warehouse, "duration_evaluation", metrics)
    return predictions


def predict_artist_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a genre for each unlabelled or held-out artist."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    is_held_out = f"artist_id % {NUM_FOLDS} = 0"
    links = source["artist_genre"]
    labels = links.filter(f"NOT {is_held_out}")
    held_out = links.filter(is_held_out)

    unlabelled = source["artists"].join(labels, "artist_id", "left_anti")
    to_predict = unlabelled.selectExpr("artist_id", f"{is_held_out} AS is_held_out")
    predictions = warehouse.save(
        "predicted_genres", genres.predict_genres(source, labels, to_predict)
    )
    metrics = genres.evaluate_genres(source, predictions, held_out, labels)
    _save_and_log_metrics(warehouse, "genre_evaluation", metrics)
    return predictions


def recommend_compilation_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend additional tracks for each compilation based on track co-occurrence."""
    links = TableFolder(spark, data_dir)["compilation_track"]
    is_held_out = f"pmod(compilation_id, {NUM_FOLDS}) = pmod(track_id, {NUM_FOLDS})"
    training = links.filter(f"NOT {is_held_out}")
    held_out = links.filter(is_held_out)

    warehouse = Warehouse(spark, output_dir)
    predictions = warehouse.save(
        "recommendations", recommendations.recommend_tracks(training, count)
    )
    metrics = recommendations.evaluate_recommendations(
        predictions, held_out, training, count
    )
    _save_and_log_metrics(warehouse, "recommendation_evaluation", metrics)
    return predictions


def client_record_linkage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Resolve each client record to a person and write the match evidence to ``record_links``."""
    people, links = linkage.link_clients(TableFolder(spark, data_dir), **options)
    return Warehouse(spark, output_dir).replace(
        {"people": people, "record_links": links}
    )["people"]


def _save_and_log_metrics(
    warehouse: Warehouse, table_name: str, metrics: DataFrame
) -> None:
    logger.info(
        "%s: %s", table_name, warehouse.save(table_name, metrics).first().asDict()
    )
