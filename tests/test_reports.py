"""Test report edge cases, sort orders and parameters on handwritten catalogues."""

import pyarrow.parquet as pq
import pytest

from rolodisc.jobs import expected_sql
from rolodisc.operators.catalog import reports, words
from rolodisc.plans.directory_lookups import clients_with_phones
from rolodisc.plans.reports import catalog_report_run
from tests.support import assert_rows, collect_rows, run_sql


def column(df):
    return sorted(value for (value,) in collect_rows(df))


def make_tracks_with_titles(*titles):
    return [(track_id, title, 100, 1) for track_id, title in enumerate(titles)]


def test_null_duration_ranks_longest_unless_filtered_out(make_tables):
    tables = make_tables(
        tracks=[(2, "Later", 300, 1), (1, "Tied", 300, 1), (3, "Open", None, 1)]
    )
    assert collect_rows(reports.longest_track(tables)) == [("Open", None)]
    assert collect_rows(reports.longest_timed_track(tables, count=5)) == [
        ("Tied", 300),
        ("Later", 300),
    ]


def test_patterns_match_substrings_and_word_search_matches_whole_words(make_tables):
    tables = make_tables(
        tracks=make_tracks_with_titles(
            "Мойка", "Enemy", "Не мой", "MY way", "my_way", "my2"
        )
    )
    assert column(reports.tracks_matching(tables)) == [
        "Enemy",
        "MY way",
        "my2",
        "my_way",
        "Мойка",
    ]
    assert column(reports.tracks_with_word(tables)) == ["MY way", "my_way", "Не мой"]
    assert column(reports.tracks_matching(tables, [])) == []
    assert column(
        words.look_up_words(words.build_word_index(tables), ["МОЙ", "Way"])
    ) == [2, 3, 4]


def test_single_word_artists_treats_only_spaces_as_separators(make_tables):
    tables = make_tables(artists=list(enumerate([" Solo ", "A-B", "", "A\tB", "A B"])))
    assert column(reports.single_word_artists(tables)) == ["", " Solo ", "A\tB", "A-B"]


def test_range_bounds_are_inclusive(make_tables):
    tables = make_tables(
        albums=[(1, "Tide", 1990), (2, "Dust", 1993)],
        tracks=[
            (1, "Even", 210, 1),
            (2, "Even", 210, 1),
            (3, "Short", 209, 2),
            (4, "", None, 1),
        ],
        compilations=[(1, "Old", 1989), (2, "First", 1990), (3, "Last", 1992)],
    )
    assert column(reports.tracks_at_least(tables)) == ["Even", "Even"]
    assert column(reports.compilations_between(tables, 1990, 1992)) == ["First", "Last"]
    count_df = reports.track_count_between(tables, 1990, 1992)
    assert count_df.first().asDict() == {"total_tracks_1990_1992": 3}
    assert column(reports.track_count_between(tables)) == [0]


def test_legacy_no_release_report_compares_artist_id_to_album_id(make_tables):
    tables = make_tables(
        artists=[(1, "Busy"), (2, "Idle")],
        albums=[(2, "Tide", 2020)],
        artist_album=[(1, 2)],
    )
    assert column(reports.artists_without_same_id_album(tables)) == ["Busy"]
    assert column(reports.artists_without_release(tables)) == ["Idle"]
    assert column(reports.artists_without_release(tables, year=1999)) == [
        "Busy",
        "Idle",
    ]


def test_albums_with_same_title_stay_separate_only_in_per_album_metrics(make_tables):
    tables = make_tables(
        albums=[
            (1, "Tide", 2020),
            (2, "Tide", 2020),
            (3, "Empty", 2020),
            (4, "Duo", 2020),
        ],
        tracks=[(1, "a", 1, 1), (2, "b", 2, 1), (3, "c", None, 1), (4, "d", None, 2)],
        artist_album=[(1, 1), (1, 2), (2, 4), (3, 4)],
        artist_genre=[(1, 1), (1, 2), (2, 1), (3, 2)],
    )
    assert_rows(reports.album_average_duration(tables), [("Tide", 1.5), ("Tide", None)])
    assert collect_rows(reports.albums_with_fewest_tracks(tables)) == [("Tide", 1)]
    assert column(reports.multi_genre_albums(tables)) == ["Tide"]


def test_shortest_track_artists_is_empty_when_shortest_track_has_no_artist(make_tables):
    tables = make_tables(
        artists=[(1, "Echo")],
        albums=[(1, "Credited", 2020), (2, "Anonymous", 2020)],
        artist_album=[(1, 1)],
        tracks=[(1, "Longer", 9, 1), (2, "Shortest", 8, 2)],
    )
    assert reports.shortest_track_artists(tables).isEmpty()


def test_artist_pattern_must_match_whole_name(make_tables):
    tables = make_tables(
        artists=[(1, "ECHO"), (2, "Echo Trio")],
        artist_album=[(1, 1), (2, 2)],
        tracks=[(1, "a", 1, 1), (2, "b", 1, 2)],
        compilations=[(1, "Hits", 2020), (2, "Hits", 2021), (3, "Jazz", 2021)],
        compilation_track=[(1, 1), (2, 1), (3, 2)],
    )
    assert column(reports.compilations_with_artist(tables, "echo")) == ["Hits"]
    assert column(reports.compilations_with_artist(tables, "echo%")) == ["Hits", "Jazz"]


def test_full_run_writes_every_report_and_preserves_sort_order(
    spark, data_dir, tmp_path
):
    totals = collect_rows(catalog_report_run(spark, data_dir, tmp_path))
    assert len(totals) == 14
    for name, row_count, text_length, number_sum in totals:
        sql = expected_sql()[name]
        expected = collect_rows(run_sql(data_dir, sql))
        values = [value for row in expected for value in row if value is not None]
        assert row_count == len(expected)
        assert text_length == sum(
            len(value) for value in values if isinstance(value, str)
        )
        assert number_sum == pytest.approx(
            sum(x for x in values if not isinstance(x, str))
        )

        files = sorted((tmp_path / name).glob("*/part-*"))
        written_rows = [
            row for file in files for row in collect_rows(pq.read_table(file))
        ]
        assert_rows(written_rows, expected)
        if "\nORDER BY" in sql:
            assert [row[0] for row in written_rows] == [row[0] for row in expected]


def test_client_listing_is_sorted_by_id(spark, awkward_dir):
    ids = [row.id for row in clients_with_phones(spark, awkward_dir).collect()]
    assert ids == sorted(ids)
