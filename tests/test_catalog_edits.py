"""Catalog loads, merges and deletes match relational database semantics.

All names, addresses and numbers in these tests are synthetic.
"""

import os
from collections import Counter
from random import Random

import pytest

from rolodisc.jobs import expected_sql
from rolodisc.operators import integrity, joins, loading, replay
from rolodisc.operators.cascade import delete_rows
from rolodisc.operators.catalog import reports
from rolodisc.operators.catalog.duplicates import merge_duplicate_artists
from rolodisc.operators.upsert import upsert
from rolodisc.plans import catalog_edits
from rolodisc.schema import ALBUMS, CATALOG, DIRECTORY, GENRES, TRACKS
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse
from tests import awkward, one_at_a_time
from tests.support import (
    assert_rows,
    files_read_by_writes,
    max_rows_per_task,
    make_feed_line,
    count_file_scans,
    read_tables,
    collect_rows,
    run_sql,
    write_table,
    write_tables,
)


def statement_outcomes(results):
    return [
        (statement_id, table, len(lines), "rejected" if reason else "loaded", reason)
        for statement_id, table, lines, reason in results
    ]


def refused_lines(results):
    return [
        {**row, "reason": reason}
        for _, _, lines, reason in results
        if reason
        for row in lines
    ]


def test_bulk_load_applies_each_statement_atomically(spark, data_dir, tmp_path):
    tables, results = one_at_a_time.load(read_tables(data_dir), "statement_id")
    outcomes_df = catalog_edits.catalog_bulk_load(spark, data_dir, tmp_path)
    assert_rows(outcomes_df, statement_outcomes(results))
    assert_rows(catalog_edits.catalog_bulk_load(spark, data_dir, tmp_path), outcomes_df)

    published = Warehouse(spark, tmp_path).latest()
    for name, rows in {**tables, "rejected_lines": refused_lines(results)}.items():
        assert_rows(published[name], rows)


def test_invalid_lines_are_quarantined_individually(spark, data_dir, tmp_path):
    tables, results = one_at_a_time.load(read_tables(data_dir), "line_id")
    assert_rows(
        catalog_edits.catalog_load_quarantine(spark, data_dir, tmp_path),
        [
            (key, table, "quarantined" if reason else "loaded", reason)
            for key, table, _, reason in results
        ],
    )
    published = Warehouse(spark, tmp_path).latest()
    for name, rows in {**tables, "quarantined_lines": refused_lines(results)}.items():
        assert_rows(published[name], rows)


@pytest.mark.parametrize(
    ("job", "outcomes"),
    [
        (catalog_edits.catalog_bulk_load, "statement_outcomes"),
        (catalog_edits.catalog_load_quarantine, "line_outcomes"),
    ],
)
def test_incremental_load_skips_processed_lines(
    spark, make_tables, tmp_path, job, outcomes
):
    feed = [
        make_feed_line(n, n, "artists", artist_id=key, name="Echo")
        for n, key in enumerate([7, 8, 7])
    ]
    source = make_tables(catalog_feed=feed[:1])
    job(spark, source.folder, tmp_path)
    write_table(source.path("catalog_feed"), "catalog_feed", feed)
    assert job(spark, source.folder, tmp_path).count() == 2
    os.utime(source.path("catalog_feed"), (0, 0))
    assert job(spark, source.folder, tmp_path).isEmpty()

    published = Warehouse(spark, tmp_path).latest()
    assert_rows(
        published[outcomes].select("reason"), [(None,), (None,), ("primary_key",)]
    )
    assert_rows(published["artists"], [(7, "Echo"), (8, "Echo")])


def assert_replay_matches_reference(spark, folder, output_dir):
    final_tables, reasons = one_at_a_time.replay(read_tables(folder))
    expected = [
        (
            name,
            ",".join(map(str, key)),
            row.get("line_id"),
            row.get("name", row.get("title")),
        )
        for name, rows in final_tables.items()
        for key, row in rows.items()
    ]
    for _ in range(2):
        assert_rows(catalog_edits.catalog_replay(spark, folder, output_dir), expected)
    published = Warehouse(spark, output_dir).latest()
    assert_rows(published["refused_lines"].select("line_id", "reason"), reasons.items())
    tracks = [
        [row[column] for column in TRACKS.columns]
        for row in final_tables["tracks"].values()
    ]
    assert_rows(published["tracks"], tracks)


def test_replay_applies_inserts_and_deletes_in_order(spark, data_dir, tmp_path):
    assert_replay_matches_reference(spark, data_dir, tmp_path)


def test_large_replay_limits_rows_per_task(spark, make_tables, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    feed = [
        make_feed_line(n, n, "tracks", track_id=2900 + n, title="New", album_id=n)
        for n in range(400)
    ]
    feed += [
        make_feed_line(400 + n, 200, "albums", "delete", album_id=n)
        for n in range(0, 400, 7)
    ]
    tables = make_tables(
        albums=[(n, "Album", 2020) for n in range(350)],
        tracks=[(n, "Old", 60, n % 350) for n in range(3000)],
        catalog_feed=feed,
    )
    assert_replay_matches_reference(spark, tables.folder, tmp_path)
    assert (
        max_rows_per_task(catalog_edits.catalog_replay(spark, tables.folder, tmp_path))
        < 300
    )


def test_replay_handles_repeated_reuse_of_keys_and_names(spark, make_tables, tmp_path):
    rng, feed = Random(12), []

    def make_row(spec, scenario):
        ids = {
            c: 10 * scenario + rng.randrange(2)
            for c in spec.columns
            if c.endswith("_id")
        }
        return {
            **ids,
            "name": f"{scenario} {rng.randrange(3)}",
            "title": "",
            "release_year": 2020,
        }

    existing = {
        spec.name: [make_row(spec, scenario) for scenario in range(50)]
        for spec in CATALOG
    }
    for statement_id in rng.sample(range(10**6), 6000):
        scenario, spec = rng.randrange(100), rng.choice(CATALOG)
        for op in rng.choices(["insert", "delete"], [3, 1], k=rng.choice([1, 1, 2])):
            feed.append(
                make_feed_line(
                    len(feed), statement_id, spec.name, op, **make_row(spec, scenario)
                )
            )
    assert_replay_matches_reference(
        spark, make_tables(**existing, catalog_feed=feed).folder, tmp_path
    )


def test_replay_validation_scans_each_table_once(spark, awkward_dir):
    source = TableFolder(spark, awkward_dir)
    with files_read_by_writes() as scans:
        replay.replay_statements(source, source["catalog_feed"], CATALOG)
    assert [count_file_scans(scans, f"/{spec.name}.parquet") for spec in CATALOG] == [
        1
    ] * len(CATALOG)


def test_replay_handles_null_and_duplicate_keys(spark, make_tables, tmp_path):
    source = make_tables(
        albums=[(1, "Ebb", 2020), (2, "Ash", 2020), (3, None, 2020), (3, None, 2020)],
        genres=[(None, "Dub")],
        tracks=[
            (7, "A", 1, 1),
            (7, "B", 1, 3),
            (8, "C", 1, 1),
            (8, "D", 1, 2),
            (None, "E", 1, 1),
        ],
        compilation_track=[(1, 7), (1, 8), (None, 8), (1, None)],
        catalog_feed=[
            make_feed_line(1, 1, "albums", "delete", album_id=1),
            make_feed_line(2, 2, "tracks", track_id=7, title="Free again", album_id=3),
            make_feed_line(3, 3, "tracks", track_id=8, title="Still held", album_id=3),
            make_feed_line(4, 4, "albums", "delete", album_id=2),
            make_feed_line(5, 5, "genres", genre_id=1, name="Dub"),
            make_feed_line(6, 6, "tracks", "delete"),
            make_feed_line(7, None, "artists", artist_id=1, name="Echo"),
        ],
    )
    expected = [
        ("albums", "3", None, None),
        ("artists", "1", 7, "Echo"),
        ("genres", "", None, "Dub"),
        ("tracks", "", None, "E"),
        ("tracks", "7", 2, "Free again"),
        ("compilation_track", "1", None, None),
        ("compilation_track", "8", None, None),
    ]
    assert_rows(catalog_edits.catalog_replay(spark, source.folder, tmp_path), expected)
    rejected_df = Warehouse(spark, tmp_path).latest()["refused_lines"]
    assert_rows(
        rejected_df.select("line_id", "reason"), [(3, "primary_key"), (5, "unique")]
    )


def test_reports_reflect_loaded_data(spark, data_dir, tmp_path):
    tables, _ = one_at_a_time.load(read_tables(data_dir), "statement_id")
    loaded_dir = write_tables(tmp_path, tables)
    totals = collect_rows(catalog_edits.catalog_load_and_report(spark, data_dir))
    assert Counter(kind for _, kind, _, _ in totals) == {"table": 8, "report": 14}
    for name, kind, row_count, text_length in totals:
        rows = collect_rows(
            tables[name]
            if kind == "table"
            else run_sql(loaded_dir, expected_sql()[name])
        )
        strings = [value for row in rows for value in row if isinstance(value, str)]
        assert (row_count, text_length) == (len(rows), len("".join(strings))), name


def test_album_reports_share_one_tracks_scan(spark, awkward_dir):
    source = TableFolder(spark, awkward_dir)
    with files_read_by_writes() as scans:
        report_dfs = reports.standard_reports(source, "Echo")
    album_reports = [
        "track_count_between",
        "album_average_duration",
        "albums_with_fewest_tracks",
    ]
    assert (
        count_file_scans(
            [report_dfs[name].inputFiles() for name in album_reports], "/tracks.parquet"
        )
        == 0
    )
    # One scan aggregates by album, and the other finds the featured artist's tracks.
    assert count_file_scans(scans, "/tracks.parquet") == 2


@pytest.mark.parametrize(("stray", "shortest"), [(20, [("Echo", "A", 10)]), (5, [])])
def test_album_reports_handle_nulls_and_duplicate_rows(make_tables, stray, shortest):
    source = make_tables(
        artists=[(1, "Echo")],
        artist_album=[(1, 1), (1, 1), (None, 1)],
        albums=[
            (1, "Ebb", 2020),
            (2, None, 2019),
            (3, "Empty", 2020),
            (None, "Lost", 2020),
        ],
        tracks=[
            *[(1, "A", 10, 1), (1, "A", 10, 1), (2, None, 40, 1)],
            *[(3, "B", None, 2), (None, "C", None, 2), (4, "D", stray, None)],
        ],
    )
    report_dfs = reports.standard_reports(source, "Echo")
    expected = {
        "track_count_between": [(5,)],
        "album_average_duration": [("Ebb", 20.0), (None, None)],
        "shortest_track_artists": shortest,
        "albums_with_fewest_tracks": [(None, 2)],
    }
    for name, rows in expected.items():
        assert_rows(report_dfs[name], rows)
        assert_rows(getattr(reports, name)(source), rows)


def test_distributed_load_resolves_dense_conflicts(spark, as_if_large, tmp_path):
    folder = write_tables(tmp_path, awkward.tables(seed=2))
    _, results = one_at_a_time.load(read_tables(folder), "statement_id")
    assert_rows(
        catalog_edits.catalog_bulk_load(spark, folder), statement_outcomes(results)
    )


def test_chained_key_conflicts_reject_every_other_statement(as_if_large, make_tables):
    feed = [
        make_feed_line(2 * n + offset, n, "artists", artist_id=n + offset, name="Echo")
        for n in range(30)
        for offset in (0, 1)
    ]
    source = make_tables(catalog_feed=feed)
    changes = loading.load_statements(source, source["catalog_feed"], CATALOG)
    assert_rows(
        changes.append["statement_outcomes"].select("statement_id", "reason"),
        [(n, "primary_key" if n % 2 else None) for n in range(30)],
    )


def test_rejected_genre_does_not_reserve_key_or_name(make_tables):
    genres = [(1, "Pop"), (1, "Dub"), (2, "Pop"), (2, "Dub")]
    genres += [(3, "x" * 50), (4, "x" * 50 + " "), (4, "pop")]
    feed = [
        make_feed_line(n, n, "genres", genre_id=key, name=name)
        for n, (key, name) in enumerate(genres)
    ]
    source = make_tables(catalog_feed=feed)
    changes = loading.load_sound_lines(source, source["catalog_feed"], [GENRES])
    reasons = [
        row.reason
        for row in changes.append["line_outcomes"].orderBy("line_id").collect()
    ]
    assert reasons == [None, "primary_key", "unique", None, None, "unique", None]


def test_loader_supports_directory_tables(make_tables):
    existing = make_tables(directory_clients=[(1, "Ann", "Lee", "a@x.test")])
    incoming = make_tables(
        directory_clients=[
            (2, "Bo", "Ng", "a@x.test"),
            (3, "Cy", "Ng", None),
            (4, "Di", "", None),
        ],
        phones=[(10, 1, "555"), (11, 2, "555"), (12, 3, "5" * 21), (13, 4, "")],
    )
    clients_df, phones_df = (
        integrity.as_lines(incoming[s.name], s, s.key[0]) for s in DIRECTORY
    )
    lines_df = clients_df.unionByName(phones_df, allowMissingColumns=True)
    quarantined_df = loading.load_sound_lines(existing, lines_df, DIRECTORY).append[
        "quarantined_lines"
    ]
    expected = [(2, "unique"), (11, "foreign_key"), (12, "length")]
    assert_rows(quarantined_df.select("line_id", "reason"), expected)


def test_catalog_supports_inserts_and_deletes_from_dataframes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create_tables(CATALOG)

    def insert(spec, values):
        def build_changes(tables):
            last_key = tables.last_keys.get(spec.name)
            return loading.insert_rows(
                tables, spec, spark.sql(f"VALUES {values}"), last_key
            )

        return (
            warehouse.apply(values, build_changes)
            .written("statement_outcomes")
            .first()
            .reason
        )

    assert (
        insert(ALBUMS, "('Tide', 2020), ('Dust', 2019) AS t(title, release_year)")
        is None
    )
    assert (
        insert(TRACKS, "('Ebb', 2), ('Lost', 3) AS t(title, album_id)") == "foreign_key"
    )
    assert (
        insert(TRACKS, "('Ebb', 2), ('Ash', 1), ('Ash', 1) AS t(title, album_id)")
        is None
    )
    assert (
        insert(GENRES, "(1, 'Dub'), (1, 'Dub') AS t(genre_id, name)") == "primary_key"
    )

    keys_df = spark.sql("SELECT 2 AS album_id")
    snapshot = warehouse.apply(
        "drop", lambda tables: delete_rows(tables, ALBUMS, keys_df, CATALOG)
    )
    assert_rows(snapshot["albums"], [(1, "Dust", 2019)])
    assert_rows(snapshot["tracks"], [(3, "Ash", None, 1), (4, "Ash", None, 1)])
    assert_rows(
        snapshot["removed_rows"],
        [("albums", "2", "direct"), ("tracks", "5", "cascade")],
    )


def test_cascade_delete_removes_exactly_the_reported_rows(spark, data_dir, tmp_path):
    deleted = {
        row[:2]
        for row in collect_rows(catalog_edits.cascade_delete(spark, data_dir, tmp_path))
    }
    tables = read_tables(data_dir)
    published = Warehouse(spark, tmp_path).latest()
    for spec in CATALOG:
        remaining = [
            row
            for row in tables[spec.name]
            if (spec.name, ",".join(str(row[column]) for column in spec.key))
            not in deleted
        ]
        assert_rows(published[spec.name], remaining)


def test_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    catalog_edits.tracks_upsert(spark, awkward_dir, tmp_path)
    merged = Warehouse(spark, tmp_path).latest()
    specs = [ALBUMS, TRACKS]
    reasons = {row.reason for row in merged["unusable_lines"].collect()}
    assert reasons == {"not_null", "length", "foreign_key"}

    lines_df = integrity.feed_lines(
        TableFolder(spark, awkward_dir)["catalog_feed"], "insert", specs
    )
    rerun_changes = upsert(merged, lines_df, specs)
    assert (
        rerun_changes.append["albums"].isEmpty()
        and rerun_changes.append["tracks"].isEmpty()
    )


def test_upsert_rejects_tables_with_unique_constraints(make_tables):
    source = make_tables()
    with pytest.raises(ValueError, match="unique"):
        upsert(source, source["catalog_feed"], [GENRES])


def test_artist_merge_reassigns_and_deduplicates_links(make_tables):
    source = make_tables(
        artists=[
            (3, "The Lamps"),
            (2, " the  LAMPS"),
            (9, "the lamps"),
            (4, ""),
            (5, " "),
        ],
        artist_genre=[(2, 1), (3, 1), (3, 2), (9, 2)],
        artist_album=[(9, 7), (5, 7), (404, 7)],
    )
    merged = merge_duplicate_artists(source).applied_to(source)
    assert_rows(merged["artists"], [(2, " the  LAMPS"), (4, ""), (5, " ")])
    assert_rows(merged["artist_genre"], [(2, 1), (2, 2)])
    assert_rows(merged["artist_album"], [(2, 7), (5, 7), (404, 7)])
    assert_rows(merged["artist_merges"], [(3, 2), (9, 2)])
    assert merge_duplicate_artists(merged).append["artist_merges"].isEmpty()
