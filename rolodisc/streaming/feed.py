"""Streaming validation, aggregation and matching of catalogue feed lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.functions.rules import stored_column_exprs, value_violation_expr
from rolodisc.operators import integrity
from rolodisc.operators.catalog.links import duration_totals
from rolodisc.operators.joins import anti_join_large_table, skew_join, union_all
from rolodisc.schema import CATALOG, CATALOG_FEED, Tables
from rolodisc.sources.scratch import stage
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Snapshot
from rolodisc.streaming import runner

MATCH_WINDOW = "1 HOUR"
TRACK_VERSION_COLUMNS = ["line_id", "album_id", "duration_seconds"]


def stream_feed_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Route each insert to ``staged_<table>`` or to ``quarantine``; return every line's verdict.

    Each line is checked independently for an unknown target table, invalid values and a primary
    key conflict with the stored tables.
    """
    warehouse = runner.open_warehouse(spark, output_dir)
    lines = runner.read_log_stream(spark, data_dir, CATALOG_FEED, files_per_batch)
    route_fn = partial(_route_lines, TableFolder(spark, data_dir))
    snapshot = runner.merge_stream(
        lines.filter("verb = 'insert'"), warehouse, "quarantine", route_fn
    )
    valid_dfs = [
        snapshot[f"staged_{spec.name}"].selectExpr(
            "line_id", f"'{spec.name}' AS target_table", "'passed' AS verdict"
        )
        for spec in CATALOG
    ]
    return union_all(
        [
            *valid_dfs,
            snapshot["quarantine"].select("line_id", "target_table", "verdict"),
        ]
    )


def stream_album_average_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``album_summary``: each album's track count and average track duration."""
    tracks = TableFolder(spark, data_dir)["tracks"].drop("title")
    warehouse = runner.open_warehouse(spark, output_dir)
    summary = _with_average_duration(duration_totals(tracks, "album_id"))
    warehouse.apply(
        "start album summary", lambda _: Changes(replace={"album_summary": summary})
    )
    lines = (
        runner.read_log_stream(spark, data_dir, CATALOG_FEED, files_per_batch)
        .filter("target_table = 'tracks' AND track_id IS NOT NULL")
        .filter("verb = 'delete' OR verb = 'insert' AND album_id IS NOT NULL")
        .withColumn("album_id", F.expr("if(verb = 'insert', album_id, NULL)"))
        .select("track_id", *TRACK_VERSION_COLUMNS)
    )
    snapshot = runner.merge_stream(
        lines, warehouse, "album_summary", partial(_merge_tracks, tracks)
    )
    return snapshot["album_summary"].selectExpr(
        "album_id", "tracks track_count", "average_duration"
    )


def stream_track_album_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``track_matches``: new albums' tracks joined to an album line sent within an hour.

    A track stays 'unmatched' until such a line arrives, with no limit on lateness.
    """
    lines = (
        runner.read_log_stream(spark, data_dir, CATALOG_FEED, files_per_batch)
        .filter("verb = 'insert' AND target_table IN ('albums', 'tracks')")
        .select("line_id", "album_id", "sent_at", "target_table")
        .dropna()
    )
    merge_fn = partial(_merge_matches, TableFolder(spark, data_dir)["albums"])
    warehouse = runner.open_warehouse(spark, output_dir)
    snapshot = runner.merge_stream(lines, warehouse, "track_matches", merge_fn)
    return snapshot["track_matches"].select(
        "line_id", "album_id", "album_line_id", "status"
    )


def _route_lines(stored: Tables, tables: Snapshot, batch: DataFrame) -> Changes:
    lines = runner.first_deliveries(batch, tables, "screened_lines", "line_id")
    keys = integrity.marks(batch, CATALOG, ["primary_key"], "line_id")
    key_conflicts = integrity.with_holders(
        keys, stored, CATALOG, ["primary_key"]
    ).filter("is_stored")
    known_tables = ", ".join(repr(spec.name) for spec in CATALOG)
    verdict_expr = f"""coalesce(if(target_table IN ({known_tables}), NULL, 'unknown_table'),
                           {value_violation_expr(CATALOG)},
                           if(is_stored, 'primary_key', 'passed')) AS verdict"""
    checked_lines = lines.join(
        key_conflicts.select("line_id", "is_stored").distinct(), "line_id", "left"
    )
    checked_lines = stage(checked_lines.selectExpr(*batch.columns, verdict_expr))

    changes = Changes()
    changes.append["screened_lines"] = checked_lines.select("line_id", "received_at")
    changes.append["quarantine"] = checked_lines.filter("verdict != 'passed'")
    for spec in CATALOG:
        valid_lines = checked_lines.filter(
            f"verdict = 'passed' AND target_table = '{spec.name}'"
        )
        changes.append[f"staged_{spec.name}"] = valid_lines.selectExpr(
            "line_id", *stored_column_exprs(spec)
        )
    return changes


def _merge_tracks(stored: DataFrame, tables: Snapshot, batch: DataFrame) -> Changes:
    """Subtract each changed track from its old album's totals and add it to its new album's.

    ``track_versions`` records the applied lines, so that stale, out-of-order updates are ignored.
    A deleted track's version has a null ``album_id``.
    """
    incoming = _newest_versions(batch).toDF("track_id", "new")
    history = stored.selectExpr("*", "bigint(NULL) AS line_id")
    if "track_versions" in tables:
        history = history.unionByName(tables["track_versions"])
    current = _newest_versions(history.join(incoming, "track_id", "left_semi")).toDF(
        "track_id", "old"
    )
    updates = incoming.join(current, "track_id", "left")
    updates = stage(updates.filter("old.line_id IS NULL OR new.line_id > old.line_id"))

    additions = duration_totals(updates.select("new.*"), "album_id")
    retractions = duration_totals(updates.select("old.*"), "album_id")
    affected_albums = updates.selectExpr(
        "explode(array(old.album_id, new.album_id)) AS album_id"
    )
    affected_albums = affected_albums.dropna().distinct()
    totals = (
        additions.union(
            retractions.selectExpr("album_id", "-tracks", "-timed", "-seconds")
        )
        .union(
            tables["album_summary"]
            .join(affected_albums, "album_id")
            .select(additions.columns)
        )
        .groupBy("album_id")
        .sum("tracks", "timed", "seconds")
        .toDF(*additions.columns)
        .filter("album_id IS NOT NULL AND tracks > 0")
    )
    return Changes(
        remove={"album_summary": affected_albums},
        append={
            "album_summary": _with_average_duration(totals),
            "track_versions": updates.select("track_id", "new.*"),
        },
    )


def _newest_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy("track_id").agg(F.max(F.struct(*TRACK_VERSION_COLUMNS)))


def _with_average_duration(totals: DataFrame) -> DataFrame:
    return totals.selectExpr("*", "try_divide(seconds, timed) AS average_duration")


def _merge_matches(
    stored_albums: DataFrame, tables: Snapshot, batch: DataFrame
) -> Changes:
    """Match a batch's track lines, and rematch earlier tracks whose album has a new line."""
    new_lines = stage(
        anti_join_large_table(batch, stored_albums, "album_id").distinct()
    )
    new_albums = albums = new_lines.filter("target_table = 'albums'").drop(
        "target_table"
    )
    tracks = new_lines.filter("target_table = 'tracks'").drop("target_table")
    if "track_matches" in tables:
        new_album_ids = new_albums.select("album_id").distinct()
        tracks_to_rematch = skew_join(
            tables["track_matches"], new_album_ids, "album_id", "left_semi"
        )
        tracks = stage(
            tracks.union(tracks_to_rematch.select(tracks.columns)).distinct()
        )
        track_album_ids = tracks.select("album_id").distinct()
        previous_albums = skew_join(
            tables["album_lines"], track_album_ids, "album_id", "left_semi"
        )
        albums = new_albums.unionByName(previous_albums)
    status_expr = "if(album_line_id IS NULL, 'unmatched', 'matched') AS status"
    matches = skew_join(
        tracks, _first_album_lines(tracks, albums), ["album_id", "sent_at"]
    )
    return Changes(
        remove={"track_matches": tracks.select("line_id")},
        append={
            "track_matches": matches.selectExpr("*", status_expr),
            "album_lines": new_albums,
        },
    )


def _first_album_lines(tracks: DataFrame, albums: DataFrame) -> DataFrame:
    """Find the lowest album line ID within ``MATCH_WINDOW`` for each track's album and timestamp.

    A range join would be quadratic for a skewed album, so time is bucketed by ``MATCH_WINDOW``
    instead. Within a bucket, a line from the same or the next bucket matches from some timestamp
    onwards, and a line from the previous bucket matches up to some timestamp. Two running minima
    per bucket cover both cases.
    """
    interval = f"INTERVAL {MATCH_WINDOW}"
    bucket = F.window("sent_at", MATCH_WINDOW).start.alias("slot")
    album_lines = albums.groupBy("album_id", "sent_at").agg(
        F.expr("min(line_id) AS line_id")
    )
    match_bounds = album_lines.select(
        "album_id", "sent_at", "line_id", bucket
    ).selectExpr(
        "album_id",
        f"""stack(3, slot - {interval}, sent_at - {interval}, line_id, NULL,
                     slot, sent_at - {interval}, line_id, NULL,
                     slot + {interval}, sent_at + {interval}, NULL, line_id)
            AS (slot, sent_at, from_now, until_now)""",
    )
    track_times = tracks.select("album_id", "sent_at", bucket).distinct()
    window_spec = "PARTITION BY album_id, slot ORDER BY sent_at"
    min_line_id = f"least(min(from_now) OVER ({window_spec}), min(until_now) OVER ({window_spec} DESC))"
    return (
        union_all([match_bounds, track_times])
        .selectExpr("*", f"{min_line_id} AS album_line_id")
        .filter("from_now IS NULL AND until_now IS NULL")
        .select("album_id", "sent_at", "album_line_id")
    )
