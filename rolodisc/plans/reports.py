"""Run the standard catalog reports, individually or as a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.operators.catalog import reports
from rolodisc.operators.joins import union_all
from rolodisc.plans import FEATURED_ARTIST
from rolodisc.schema import CATALOG, Tables
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse


def catalog_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artist: str = FEATURED_ARTIST,
) -> DataFrame:
    """Write the fourteen standard reports, each to its own folder; return their control totals."""
    source = TableFolder(spark, data_dir)
    step = (
        f"report on {source.fingerprint(*(spec.name for spec in CATALOG))} for {artist}"
    )
    snapshot = Warehouse(spark, output_dir).apply(
        step, lambda _: Changes(replace=reports.standard_reports(source, artist))
    )
    return control_totals(snapshot).withColumnRenamed("name", "report_name")


def control_totals(outputs: Tables) -> DataFrame:
    """Compute each output's row count, total string length in code points and numeric sum."""
    metric_dfs = []
    for name, df in outputs.items():
        length_exprs = [
            f"nvl(length({column}), 0)"
            for column, dtype in df.dtypes
            if dtype == "string"
        ]
        numeric_exprs = [
            f"nvl({column}, 0)" for column, dtype in df.dtypes if dtype != "string"
        ]
        metric_dfs.append(
            df.selectExpr(
                f"'{name}' AS name",
                f"{' + '.join(['0L', *length_exprs])} AS text_length",
                f"{' + '.join(['0D', *numeric_exprs])} AS number_sum",
            )
        )
    # Add a placeholder row of nulls per output so empty outputs still appear in the result.
    names = F.explode(F.lit(list(outputs))).alias("name")
    metric_dfs.append(
        metric_dfs[0].sparkSession.range(1, numPartitions=1).select(names)
    )
    return (
        union_all(metric_dfs)
        .groupBy("name")
        .agg(
            F.expr("count(text_length) AS row_count"),
            F.expr("coalesce(sum(text_length), 0) AS text_length"),
            F.expr("coalesce(sum(number_sum), 0) AS number_sum"),
        )
    )


def longest_track(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the first track by descending duration, with nulls first."""
    return reports.longest_track(TableFolder(spark, data_dir), **options)


def longest_timed_track(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Return the longest track with a non-null duration."""
    return reports.longest_timed_track(TableFolder(spark, data_dir), **options)


def tracks_at_least(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List tracks that meet a minimum duration, by default 3.5 minutes."""
    return reports.tracks_at_least(TableFolder(spark, data_dir), **options)


def compilations_between(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List compilations released in a range of years, by default 2018 to 2020."""
    return reports.compilations_between(TableFolder(spark, data_dir), **options)


def single_word_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List artists with a one-word name."""
    return reports.single_word_artists(TableFolder(spark, data_dir))


def tracks_matching(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List track titles that match LIKE patterns, ignoring case."""
    return reports.tracks_matching(TableFolder(spark, data_dir), **options)


def tracks_with_word(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List track titles that contain any search term as a whole word, ignoring case."""
    return reports.tracks_with_word(TableFolder(spark, data_dir), **options)


def tracks_outside_compilations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List tracks that do not appear on any compilation."""
    return reports.tracks_outside_compilations(TableFolder(spark, data_dir))


def artists_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists per genre, sorted by descending count."""
    return reports.artists_per_genre(TableFolder(spark, data_dir))


def track_count_between(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Count tracks on albums released in a range of years, by default 2019 to 2020."""
    return reports.track_count_between(TableFolder(spark, data_dir), **options)


def album_average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each album's mean track duration, by album title."""
    return reports.album_average_duration(TableFolder(spark, data_dir))


def artists_without_same_id_album(
    spark: SparkSession, data_dir: str, **options
) -> DataFrame:
    """Run the legacy no-release report, which compares artist ids with album ids."""
    return reports.artists_without_same_id_album(
        TableFolder(spark, data_dir), **options
    )


def artists_without_release(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List artists with no album released in a given year, by default 2020."""
    return reports.artists_without_release(TableFolder(spark, data_dir), **options)


def compilations_with_artist(
    spark: SparkSession, data_dir: str, artist: str = FEATURED_ARTIST
) -> DataFrame:
    """List compilations on which an artist appears."""
    return reports.compilations_with_artist(TableFolder(spark, data_dir), artist)


def multi_genre_albums(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """List albums with an artist who has multiple genres."""
    return reports.multi_genre_albums(TableFolder(spark, data_dir), **options)


def shortest_track_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """List artists who recorded the shortest tracks, including ties."""
    return reports.shortest_track_artists(TableFolder(spark, data_dir))


def albums_with_fewest_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List albums with the fewest tracks, including ties."""
    return reports.albums_with_fewest_tracks(TableFolder(spark, data_dir))
