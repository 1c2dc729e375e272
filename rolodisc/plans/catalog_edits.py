"""Apply the catalogue feed: load, merge and delete rows.

Each job updates the warehouse in ``output_dir``, whose tables are initialized from ``data_dir``.
Jobs are idempotent: a rerun on the same feed files returns the first run's result and changes
nothing. Loads are incremental: if the feed has grown, only the new data is validated and returned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.operators import cascade, loading, replay
from rolodisc.operators.catalog import duplicates, reports
from rolodisc.operators.integrity import feed_lines
from rolodisc.operators.upsert import upsert
from rolodisc.plans import FEATURED_ARTIST
from rolodisc.plans.reports import control_totals
from rolodisc.plans.storage import fill_tables
from rolodisc.schema import (
    ALBUMS,
    ARTIST_ALBUM,
    ARTIST_GENRE,
    ARTISTS,
    CATALOG,
    TRACKS,
    Tables,
    TableSpec,
)
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Snapshot, Warehouse


def catalog_bulk_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each of the feed's insert statements atomically; return their outcomes."""
    warehouse = Warehouse(spark, output_dir)
    snapshot = _apply_feed(
        warehouse, data_dir, loading.load_new_statements, "insert", CATALOG
    )
    return snapshot.written("statement_outcomes")


def catalog_load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed's valid insert lines and quarantine the rest; return each line's outcome."""
    warehouse = Warehouse(spark, output_dir)
    snapshot = _apply_feed(
        warehouse, data_dir, loading.load_sound_lines, "insert", CATALOG
    )
    return snapshot.written("line_outcomes")


def catalog_load_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artist: str = FEATURED_ARTIST,
) -> DataFrame:
    """Create the catalogue, load the feed and write the reports; return their control totals."""
    warehouse = Warehouse(spark, output_dir)
    fill_tables(warehouse, TableFolder(spark, data_dir), CATALOG)
    snapshot = _apply_feed(
        warehouse, data_dir, loading.load_new_statements, "insert", CATALOG
    )
    tables = {spec.name: snapshot[spec.name] for spec in CATALOG}
    report_snapshot = Warehouse(spark, f"{warehouse.root}/reports").apply(
        f"report on version {snapshot.version} for {artist}",
        lambda _: Changes(replace=reports.standard_reports(tables, artist)),
    )
    output_kind = F.when(F.col("name").isin(list(tables)), "table").otherwise("report")
    return control_totals({**tables, **report_snapshot}).select(
        F.expr("name AS output_name"),
        output_kind.alias("kind"),
        "row_count",
        "text_length",
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's deletes, cascading to child rows; return every deleted row."""
    warehouse = Warehouse(spark, output_dir)
    snapshot = _apply_feed(
        warehouse, data_dir, cascade.cascade_delete, "delete", CATALOG
    )
    return snapshot.written("removed_rows")


def catalog_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts and deletes in statement order; return the remaining rows."""
    warehouse = Warehouse(spark, output_dir)
    snapshot = _apply_feed(warehouse, data_dir, replay.replay_statements, None, CATALOG)
    return replay.get_row_lineage(snapshot, snapshot.written("inserted_rows"), CATALOG)


def tracks_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's albums and tracks by key; return all tracks with their outcomes."""
    snapshot = _apply_feed(
        Warehouse(spark, output_dir), data_dir, upsert, "insert", [ALBUMS, TRACKS]
    )
    outcomes = snapshot.written("tracks_upserts")
    return (
        snapshot["tracks"]
        .join(outcomes, "track_id", "left")
        .fillna("unchanged", ["outcome"])
    )


def merge_duplicate_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate artists whose names differ only in case or spacing; return the surviving rows."""
    warehouse = Warehouse(spark, output_dir)
    specs = [ARTISTS, ARTIST_GENRE, ARTIST_ALBUM]
    warehouse.create_tables(specs, start_from=TableFolder(spark, data_dir))
    snapshot = warehouse.apply_if_changed(
        "merge artists", duplicates.merge_duplicate_artists
    )

    def count_by_artist(table: str, artist_column: str, count_column: str) -> DataFrame:
        return (
            snapshot[table]
            .groupBy(artist_column)
            .count()
            .toDF("artist_id", count_column)
        )

    return (
        snapshot["artists"]
        .join(
            count_by_artist("artist_merges", "survivor_id", "absorbed"),
            "artist_id",
            "left",
        )
        .join(
            count_by_artist("artist_genre", "artist_id", "genre_count"),
            "artist_id",
            "left",
        )
        .join(
            count_by_artist("artist_album", "artist_id", "album_count"),
            "artist_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "artist_id",
            "name",
            "absorbed + 1 merged_count",
            "genre_count",
            "album_count",
        )
    )


def _apply_feed(
    warehouse: Warehouse,
    data_dir: str,
    operator: Callable[[Tables, DataFrame, Sequence[TableSpec]], Changes],
    verb: str | None,
    specs: Sequence[TableSpec],
) -> Snapshot:
    source = TableFolder(warehouse.spark, data_dir)
    warehouse.create_tables(specs, start_from=source)
    lines = (
        feed_lines(source["catalog_feed"], verb, specs)
        if verb
        else source["catalog_feed"]
    )
    step = f"{operator.__name__} {source.fingerprint('catalog_feed')}"
    return warehouse.apply(step, lambda tables: operator(tables, lines, specs))
