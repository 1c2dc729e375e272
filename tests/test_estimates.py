"""Approximate aggregates match the exact results within their documented error bounds."""

import pytest

from rolodisc.jobs import expected_sql
from rolodisc.operators.catalog import estimates
from rolodisc.plans import analytics
from tests.support import collect_rows, run_sql


@pytest.fixture(params=["large", "awkward"])
def folder(request, test_data, awkward_dir):
    return test_data / "sf0.1" if request.param == "large" else awkward_dir


def exact(folder, name):
    return collect_rows(run_sql(folder, expected_sql()[f"exact_{name}"]))


def assert_frequent_words(spark, folder):
    rows = collect_rows(analytics.approx_frequent_title_words(spark, folder))
    approx_counts = {(year, word): estimate for year, word, estimate in rows}
    for year, word, count, track_count in exact(folder, "title_word_counts"):
        if (year, word) in approx_counts:
            assert (
                abs(approx_counts.pop((year, word)) - count)
                <= 0.005 * track_count
                <= count
            )
        else:
            assert 100 * count < track_count
    assert not approx_counts


def test_approx_reach_is_close_to_exact_distinct_count(spark, folder):
    exact_counts = {row[:3]: row[3] for row in exact(folder, "genre_reach")}
    approx_counts = {
        row[:3]: row[3]
        for row in collect_rows(analytics.approx_genre_reach(spark, folder))
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_duration_quantiles_are_within_rank_error(spark, folder):
    durations_by_genre = dict(exact(folder, "genre_durations"))
    for genre, count, *quantiles in collect_rows(
        analytics.approx_duration_quantiles(spark, folder)
    ):
        durations = durations_by_genre.pop(genre)
        assert count == len(durations) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.1, 0.5, 0.9, 0.99], quantiles):
            ranks = (
                n for n, value in enumerate(durations, start=1) if value == estimate
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )
    assert not durations_by_genre


def test_finds_all_frequent_words(spark, folder):
    assert_frequent_words(spark, folder)


def test_finds_frequent_words_when_vocabulary_exceeds_sketch_size(spark, make_tables):
    titles = (f"a{n:x} b{n:x} c{n % 100} d{n % 201}" for n in range(100_000))
    tracks = [(key, title, 60, 1) for key, title in enumerate(titles)]
    assert_frequent_words(
        spark, make_tables(albums=[(1, "Tide", 2020)], tracks=tracks).folder
    )


def test_raises_when_sketch_cannot_meet_error_bound(make_tables):
    tracks = [(key, "a " * 125, 60, 1) for key in range(9000)]
    tables = make_tables(albums=[(1, "Tide", 2020)], tracks=tracks)
    with pytest.raises(ValueError, match="larger sketch"):
        estimates.frequent_title_words(tables, error=0.0001)
