"""Test validation, cleanup and summary jobs against hand-computed results.

The input is a small catalogue and directory. All names, addresses and phone numbers are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rolodisc.jobs import all_jobs
from rolodisc.plans import checks, directory_edits
from rolodisc.sources.warehouse import Warehouse
from tests.support import assert_rows, make_feed_line, make_request, write_tables

TABLES = {
    "artists": [(1, "Marlow"), (2, "marlowe"), (3, "Echo"), (4, "Nobody")],
    "genres": [(1, "Dub"), (2, "Pop"), (3, "Ska")],
    "artist_genre": [(1, 1), (1, 2), (2, 1), (3, 2)],
    "albums": [
        (1, "Tide", 2010),
        (2, "Tide again", 2015),
        (3, "Dust", 2020),
        (4, "Blank", 2021),
    ],
    "artist_album": [(1, 1), (2, 1), (1, 2), (2, 2), (3, 3)],
    "tracks": [
        (1, "Ebb", 100, 1),
        (2, "Flow", 200, 1),
        (3, " EBB", 100, 2),
        (4, "flow", 200, 2),
        (5, "Ash", 60, 3),
        (6, "Grit", 60, 3),
        (7, "Sand", 60, 3),
        (8, "Speck", 11, 3),
        (9, "Storm", 301, 3),
        (10, "Hush", 0, 3),
        (11, "Lost", None, 3),
    ],
    "compilations": [(1, "Best", 2020), (2, "Best again", 2019), (3, "Soon", 2022)],
    "compilation_track": [
        *((1, track) for track in (1, 2, 3, 4, 5, 11)),
        *((2, track) for track in (1, 2, 3, 4, 5)),
    ],
    "catalog_feed": [
        make_feed_line(1, 1, "artists", artist_id=1, name="Taken"),
        make_feed_line(2, 2, "artists", artist_id=5, name=None),
        make_feed_line(3, 3, "artists", artist_id=5, name="x" * 101 + " "),
        make_feed_line(3, 3, "artists", artist_id=5, name="x" * 101 + " "),
        make_feed_line(4, 4, "genres", genre_id=4, name="Dub"),
        make_feed_line(5, 5, "artist_genre", artist_id=5, genre_id=9),
        make_feed_line(6, 6, "tracks", track_id=12, title="x" * 255 + " ", album_id=4),
        make_feed_line(7, 7, "albums", "delete", album_id=1),
        make_feed_line(8, 8, "tracks", "delete", track_id=1),
    ],
    "directory_clients": [
        (1, "Ann", "Lee", "ann@x.test"),
        (2, "Ann", "Lee", " ANN@x.test"),
        (3, "Bo", "Ng", None),
        (4, "Cy", "Roy", None),
    ],
    "phones": [
        (1, 2, "555-0101"),
        (2, 3, "555 0101"),
        (3, 3, "555 0101"),
        (4, 1, "0000000"),
        (5, 4, "0000000"),
        (6, 9, "555 0199"),
    ],
    "directory_requests": [
        make_request(
            1, "add_client", first_name="Di", last_name="Lee", email="ann@x.test"
        ),
        make_request(2, "add_client", first_name="Ed", last_name="Lee", email=" "),
        make_request(
            3, "add_client", first_name=None, last_name="Lee", email="new@x.test"
        ),
        make_request(
            4, "add_client", first_name="Flo", last_name="Lee", email="new@x.test"
        ),
    ],
}
EXPECTED = {
    "check_not_null": [(2, "artists", "name")],
    "check_length": [(3, "artists", "name", 101, 100)],
    "check_primary_key": [("artists", "1", 1, 1, True), ("artists", "5", 2, 2, False)],
    "check_unique": [
        ("genres", "name", "Dub", 1, True),
        ("directory_clients", "email", "ann@x.test", 1, True),
        ("directory_clients", "email", "new@x.test", 2, False),
    ],
    "check_foreign_key": [(5, "artist_genre", "genre_id", "genres", 9)],
    "cascade_delete": [
        ("albums", "1", "direct"),
        ("tracks", "1", "direct"),
        ("tracks", "2", "cascade"),
        *(("artist_album", key, "cascade") for key in ("1,1", "2,1")),
        *(
            ("compilation_track", key, "cascade")
            for key in ("1,1", "1,2", "2,1", "2,2")
        ),
    ],
    "artists_per_genre": [("Dub", 2), ("Pop", 2), ("Ska", 0)],
    "tracks_outside_compilations": [
        ("Grit",),
        ("Sand",),
        ("Speck",),
        ("Storm",),
        ("Hush",),
    ],
    "catalog_unlinked_rows": [
        ("artist_without_genre", 4),
        ("artist_without_album", 4),
        ("genre_without_artist", 3),
        ("album_without_artist", 4),
        ("album_without_track", 4),
        ("compilation_without_track", 3),
    ],
    "compilation_year_conflicts": [(2, 5, 3, 2019, 2020)],
    "duration_outliers": [
        (8, 3, 11, 60.0, "too_short"),
        (9, 3, 301, 60.0, "too_long"),
        (10, 3, 0, 60.0, "not_positive"),
    ],
    "duplicate_tracks": [(1, 1, 2), (3, 1, 2), (2, 2, 2), (4, 2, 2)],
    "album_reissues": [(2, 1, 2)],
    "similar_artist_names": [("marlow", "marlowe", 1, 1)],
    "similar_compilations": [(1, 2, 5, 5 / 6)],
    "artist_collaborations": [(1, 2, 2, 2010, 2015)],
    "artist_discography": [
        (1, "Marlow", 2, 4, 600, 2010, 2015, 2),
        (2, "marlowe", 2, 4, 600, 2010, 2015, 2),
        (3, "Echo", 1, 7, 492, 2020, 2020, 2),
        (4, "Nobody", 0, 0, 0, None, None, 0),
    ],
    "compilation_summary": [
        (1, "Best", 6, 1, 660, 3, 2),
        (2, "Best again", 5, 0, 660, 3, 2),
        (3, "Soon", 0, 0, 0, 0, 0),
    ],
    "genre_year_rollup": [
        *(
            ("genre_year", genre, year, 1, 2, 150.0)
            for genre in (1, 2)
            for year in (2010, 2015)
        ),
        ("genre_year", 2, 2020, 1, 7, 82.0),
        ("genre", 1, None, 2, 4, 150.0),
        ("genre", 2, None, 3, 11, 109.2),
        *(("year", None, year, 1, 2, 150.0) for year in (2010, 2015)),
        ("year", None, 2020, 1, 7, 82.0),
        ("all", None, None, 3, 11, 109.2),
    ],
    "top_compiled_artists_per_year": [
        (year, 1, *artist, 1)
        for year in (2019, 2020)
        for artist in TABLES["artists"][:3]
    ],
    "genre_overlap": [(1, 2, 1, 0.5, 0.75), (2, 1, 1, 0.5, 0.75)],
    "artist_release_gaps": [(1, 2011, 2014, 4), (2, 2011, 2014, 4)],
    "shared_phone_numbers": [("5550101", 2, 3, 2, 2)],
    "client_contact_clusters": [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    jobs = all_jobs()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda name: jobs[name](spark, folder).toArrow(), name)
            for name in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_rows(results[job].result(), EXPECTED[job])


@pytest.mark.parametrize("job", ["cascade_delete", "compilation_year_conflicts"])
def test_duplicate_links_are_reported_once(spark, make_tables, job):
    tables_with_duplicates = make_tables(
        **TABLES | {"compilation_track": TABLES["compilation_track"] * 2}
    )
    assert_rows(all_jobs()[job](spark, tables_with_duplicates.folder), EXPECTED[job])


def test_catalog_audit_counts_and_writes_violations(spark, folder, tmp_path):
    counts_df = checks.catalog_integrity_audit(spark, folder, tmp_path)
    assert_rows(
        counts_df.filter("violations > 0"),
        [
            ("artists", "primary_key", "artist_id", 7, 4),
            ("artists", "not_null", "name", 7, 1),
            ("artists", "length", "name", 7, 1),
            ("genres", "unique", "name", 4, 2),
            ("artist_genre", "foreign_key", "genre_id", 5, 1),
        ],
    )
    assert_rows(
        Warehouse(spark, tmp_path)
        .latest()["violations"]
        .select("rule_name", "line_id"),
        [
            *(("primary_key", line_id) for line_id in (None, 1, 2, 3)),
            *(("unique", line_id) for line_id in (None, 4)),
            ("not_null", 2),
            ("length", 3),
            ("foreign_key", 5),
        ],
    )


def test_directory_audit_detects_orphaned_phone(spark, folder, tmp_path):
    counts_df = checks.directory_integrity_audit(spark, folder, tmp_path)
    assert_rows(
        counts_df.filter("violations > 0"),
        [("phones", "foreign_key", "client_id", 6, 1)],
    )
    assert_rows(
        Warehouse(spark, tmp_path).latest()["violations"].select("phone_id"), [(6,)]
    )


def test_upsert_writes_skipped_requests_with_reason(spark, folder, tmp_path):
    directory_edits.clients_upsert_by_email(spark, folder, tmp_path)
    skipped_df = Warehouse(spark, tmp_path).latest()["skipped_requests"]
    assert_rows(
        skipped_df.select("request_id", "reason"), [(2, "no_email"), (3, "invalid")]
    )
