"""Test storage round trips, atomic multi-table commits and overwrite protection."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rolodisc.changes import Changes
from rolodisc.jobs import all_jobs
from rolodisc.plans import analytics, reports, storage
from rolodisc.schema import ALBUMS, ARTISTS, CLIENTS, GENRES, TRACKS
from rolodisc.sources.csv import export_csv, import_csv
from rolodisc.sources.scratch import release, scratch_scope, stage
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse
from tests.awkward import TEXTS
from tests.support import Stop, assert_rows, crash_at_commit, write_table


@pytest.fixture
def artists(make_tables):
    return lambda *rows: make_tables(artists=rows)["artists"]


def test_create_tables_preserves_definitions_and_existing_rows(
    spark, artists, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create_tables([ARTISTS])
    warehouse.apply("fill", lambda _: Changes(append={"artists": artists((1, "Echo"))}))
    tables = Warehouse(spark, tmp_path).create_tables([ARTISTS, TRACKS])
    assert_rows(tables["artists"], [(1, "Echo")])
    assert tables["tracks"].dtypes == [
        (field.name, field.data_type) for field in TRACKS.fields
    ]
    assert warehouse.latest().definition("tracks") == TRACKS
    assert warehouse.create_tables([ARTISTS, TRACKS]).version == tables.version


def test_create_tables_job_skips_populated_table(spark, make_tables, tmp_path):
    Warehouse(spark, tmp_path).create_tables(
        [ARTISTS], make_tables(artists=[(1, "Echo")])
    )
    new_source = make_tables(artists=[(2, "Marlow")], genres=[(1, "Dub")])
    for _ in range(2):
        storage.create_tables(spark, new_source.folder, tmp_path)
    tables = Warehouse(spark, tmp_path).latest()
    assert_rows(tables["artists"], [(1, "Echo")])
    assert_rows(tables["genres"], [(1, "Dub")])


def test_failed_write_commits_no_tables(spark, make_tables, tmp_path):
    source = make_tables(artists=[(1, "Echo")])
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create_tables([ARTISTS, GENRES])
    failing_df = source["artists"].selectExpr(
        "artist_id genre_id", "string(raise_error('full')) name"
    )
    changes = Changes(append={"artists": source["artists"], "genres": failing_df})
    with pytest.raises(PySparkException, match="full"):
        warehouse.apply("fill", lambda _: changes)
    assert warehouse.latest()["artists"].isEmpty()

    changes.append["genres"] = source["genres"]
    assert_rows(warehouse.apply("fill", lambda _: changes)["artists"], [(1, "Echo")])


def test_second_concurrent_commit_fails(spark, artists, tmp_path):
    def simulate_commit_conflict(_):
        Warehouse(spark, tmp_path).save("artists", artists((1, "Winner")))
        return Changes(replace={"artists": artists((2, "Loser"))})

    with pytest.raises(FileExistsError):
        Warehouse(spark, tmp_path).apply("slow", simulate_commit_conflict)
    assert_rows(Warehouse(spark, tmp_path).latest()["artists"], [(1, "Winner")])


def test_append_rejects_schema_mismatch(spark, make_tables, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.create_tables([ARTISTS])
    with pytest.raises(ValueError, match="artists has columns"):
        warehouse.apply(
            "fill", lambda _: Changes(append={"artists": make_tables()["genres"]})
        )


@pytest.mark.parametrize("deferred_removals", [0, 2])
def test_deleted_keys_can_be_reinserted(spark, artists, tmp_path, deferred_removals):
    warehouse, expected = Warehouse(spark, tmp_path, deferred_removals), {}
    edits = [([], [1, 2, 3]), ([1, 2], [2]), ([3], [1]), ([2], [3]), ([1], [])]
    for batch, (deleted_keys, inserted_keys) in enumerate(edits):
        changes = Changes(
            remove={
                "artists": artists(*((key, "") for key in deleted_keys)).select(
                    "artist_id"
                )
            },
            append={
                "artists": artists(*((key, f"batch {batch}") for key in inserted_keys))
            },
        )
        expected = {
            key: name for key, name in expected.items() if key not in deleted_keys
        }
        expected.update(dict.fromkeys(inserted_keys, f"batch {batch}"))
        tables = warehouse.apply("edit", lambda _, changes=changes: changes, batch)
        assert_rows(tables["artists"], expected.items())


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("catalog_report_run", 1),
        ("catalog_load_and_report", 3),
        ("directory_session", 3),
    ],
)
def test_resumed_job_matches_uninterrupted_run(
    spark, awkward_dir, tmp_path, name, commit
):
    def list_version_dirs(root):
        return sorted(path.relative_to(root) for path in root.glob("**/v0*"))

    job = all_jobs()[name]
    with crash_at_commit(commit), pytest.raises(Stop):
        job(spark, awkward_dir, tmp_path / "stopped")
    resumed_df = job(spark, awkward_dir, tmp_path / "stopped")
    assert_rows(resumed_df, job(spark, awkward_dir, tmp_path / "straight"))
    assert list_version_dirs(tmp_path / "stopped") == list_version_dirs(
        tmp_path / "straight"
    )


def test_export_replaces_all_previous_partitions(spark, make_tables, tmp_path):
    for year in (1999, 2020):
        source = make_tables(albums=[(1, "Tide", year)], tracks=[(year, "Ebb", 60, 1)])
        analytics.track_catalog_export(spark, source.folder, tmp_path)
    export_df = Warehouse(spark, tmp_path).latest()["track_export"]
    assert_rows(export_df.select("track_id", "release_year"), [(2020, 2020)])
    assert all("release_year=2020" in file for file in export_df.inputFiles())


def test_scan_table_does_not_overwrite_existing_table(spark, make_tables, tmp_path):
    source = make_tables(albums=[(1, "Tide", 2020), (2, "", -5)])
    with pytest.raises(FileExistsError, match="is being read"):
        storage.scan_table(spark, source.folder, source.folder)
    storage.scan_table(spark, source.folder, tmp_path)
    with pytest.raises(FileExistsError, match="exists already"):
        storage.scan_table(spark, source.folder, tmp_path)
    assert (tmp_path / "albums.parquet" / "release_year=-5").is_dir()
    assert_rows(TableFolder(spark, tmp_path)["albums"], source["albums"])


def test_read_error_identifies_missing_table_or_column(spark, make_tables, tmp_path):
    folder = TableFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="no table albums"):
        folder[ALBUMS.name]
    make_tables()["albums"].drop("title").write.parquet(folder.path("albums"))
    with pytest.raises(ValueError, match="lacks title"):
        folder[ALBUMS.name]


def test_jobs_reject_table_with_missing_column(spark, make_tables, tmp_path):
    make_tables()["tracks"].drop("duration_seconds").write.parquet(
        f"{tmp_path}/tracks.parquet"
    )
    with pytest.raises(ValueError, match="lacks duration_seconds"):
        reports.longest_track(spark, tmp_path)
    with pytest.raises(ValueError, match="lacks duration_seconds"):
        Warehouse(spark).create_tables([TRACKS], TableFolder(spark, tmp_path))


def test_read_fails_after_source_files_change(spark, make_tables, artists):
    source = make_tables(artists=[(1, "Echo"), (2, "Marlow")])
    warehouse = Warehouse(spark)
    assert warehouse.create_tables([ARTISTS], source)["artists"].count() == 2
    write_table(source.path("artists"), "artists", [(1, "Other")])
    with pytest.raises(RuntimeError, match="artists.parquet, which has changed"):
        warehouse.latest()["artists"]
    assert_rows(warehouse.save("artists", artists((3, "Own"))), [(3, "Own")])


def test_latest_version_uses_highest_numbered_manifest(spark, tmp_path):
    root = tmp_path / "odd [name]"
    warehouse = Warehouse(spark, root)
    for spec in (ARTISTS, GENRES, TRACKS):
        warehouse.create_tables([spec])
    for unrelated_file in ("notes.txt", "000009.json.bak"):
        (root / "_versions" / unrelated_file).touch()
    (root / "_versions" / "000001.json").unlink()
    assert (warehouse.latest().version, len(warehouse.latest())) == (3, 3)


def test_csv_round_trip_preserves_nulls_empty_strings_and_special_characters(
    spark, make_tables, tmp_path
):
    edge_cases = [
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "\n\r",
        "a\r",
        "#x",
        "\\N",
        "007",
        "\0",
        "﻿x",
        "\t",
    ]
    rows = [
        (n, text or "", " x ", text)
        for n, text in enumerate([None, *TEXTS, *edge_cases])
    ]
    export_csv(
        make_tables(directory_clients=rows)[CLIENTS.name], CLIENTS, f"{tmp_path}/csv"
    )
    imported = import_csv(spark, CLIENTS, f"{tmp_path}/csv")
    assert_rows(imported.rows, rows)
    assert imported.malformed.isEmpty()


def test_malformed_csv_records_are_reported(spark, tmp_path):
    # These synthetic records are intentionally malformed.
    malformed_records = ["2,Flow,long,1", "3,Short", "4,Extra,1,1,1"]
    (tmp_path / "a.csv").write_text(
        "\n".join([",".join(TRACKS.columns), "1,Ebb,,1", *malformed_records, ""])
    )
    imported = import_csv(spark, TRACKS, str(tmp_path))
    assert_rows(imported.rows, [(1, "Ebb", None, 1)])
    assert (
        sorted(row.malformed_record.strip() for row in imported.malformed.collect())
        == malformed_records
    )


def test_staged_tables_persist_in_checkpoint_dir_until_scope_exit_or_release(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.is_file() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()
    assert outer_df.count() == 3

    file = Path(outer_df.inputFiles()[0].removeprefix("file://"))
    release(outer_df)
    assert not file.exists()
