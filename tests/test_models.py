"""Test that models outperform naive baselines on held-out data without data leakage."""

import re
from collections import Counter, defaultdict
from itertools import combinations, islice
from random import Random
from statistics import mean, median
from unittest.mock import patch

import pytest

from rolodisc.operators import joins
from rolodisc.operators.models import linkage, recommendations
from rolodisc.plans import models
from rolodisc.sources.warehouse import Warehouse
from tests.support import (
    assert_rows,
    max_rows_per_task,
    get_physical_plan,
    read_tables,
    collect_rows,
)


@pytest.fixture(scope="module")
def generated(test_data):
    return test_data / "sf0.01"


def group_pairs(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def test_duration_model_beats_median_baseline_without_leakage(
    spark, generated, make_tables, tmp_path
):
    tables = read_tables(generated)
    durations = {row["track_id"]: row["duration_seconds"] for row in tables["tracks"]}
    valid_durations = {
        key: value for key, value in durations.items() if 1 <= (value or 0) <= 3600
    }
    held_out = {key: value for key, value in valid_durations.items() if key % 5 == 0}
    train_median = median(value for key, value in valid_durations.items() if key % 5)

    predictions = collect_rows(
        models.predict_track_duration(spark, generated, tmp_path)
    )
    expected = [
        (key, key in held_out)
        for key in durations
        if key in held_out or durations[key] is None
    ]
    assert_rows([row[:2] for row in predictions], expected)
    model_mae = mean(
        abs(seconds - held_out[key])
        for key, is_held_out, seconds in predictions
        if is_held_out
    )
    baseline_mae = mean(abs(train_median - value) for value in held_out.values())
    assert model_mae <= 0.8 * baseline_mae
    evaluation_df = Warehouse(spark, tmp_path).latest()["duration_evaluation"]
    assert_rows(evaluation_df, [(len(held_out), model_mae, baseline_mae)])

    for row in tables["tracks"]:
        if row["track_id"] in held_out:
            row["duration_seconds"] = 3600
    assert_rows(
        models.predict_track_duration(spark, make_tables(**tables).folder), predictions
    )


def test_predicted_durations_are_in_range_with_edge_case_or_no_training_data(
    spark, awkward_dir, make_tables
):
    no_training_data = make_tables(
        tracks=[(1, "Ebb", None, 1), (5, "Flow", 9, 1), (6, "Junk", -1, 2)]
    )
    for folder in (awkward_dir, no_training_data.folder):
        predictions = collect_rows(models.predict_track_duration(spark, folder))
        assert predictions and all(
            1 <= seconds <= 3600 for _, _, seconds in predictions
        )


def test_genre_model_beats_most_frequent_baseline_without_leakage(
    spark, generated, make_tables, tmp_path
):
    tables = read_tables(generated)
    links = collect_rows(tables["artist_genre"])
    genres_by_artist = group_pairs(links)
    train_links = [link for link in links if link[0] % 5]
    genre_counts = Counter(genre for _, genre in train_links)
    most_frequent_genre = min(
        genre_counts, key=lambda genre: (-genre_counts[genre], genre)
    )
    albums_with_tracks = {row["album_id"] for row in tables["tracks"]}
    artists_with_tracks = {
        artist
        for artist, album in collect_rows(tables["artist_album"])
        if album in albums_with_tracks
    }

    predictions = collect_rows(models.predict_artist_genre(spark, generated, tmp_path))
    artist_ids = [row["artist_id"] for row in tables["artists"]]
    expected = [
        (key, key % 5 == 0)
        for key in artist_ids
        if key % 5 == 0 or key not in genres_by_artist
    ]
    assert_rows([row[:2] for row in predictions], expected)
    eval_predictions = {
        key: genre
        for key, _, genre in predictions
        if key in artists_with_tracks and key in genres_by_artist
    }
    hit_rate = mean(
        float(genre in genres_by_artist[key]) for key, genre in eval_predictions.items()
    )
    baseline_hit_rate = mean(
        float(most_frequent_genre in genres_by_artist[key]) for key in eval_predictions
    )
    assert hit_rate >= baseline_hit_rate + 0.2
    evaluation_df = Warehouse(spark, tmp_path).latest()["genre_evaluation"]
    assert_rows(evaluation_df, [(len(eval_predictions), hit_rate, baseline_hit_rate)])

    train_tables = make_tables(**{**tables, "artist_genre": train_links})
    assert_rows(models.predict_artist_genre(spark, train_tables.folder), predictions)


def test_genre_model_is_robust_to_album_crediting_all_artists(
    spark, generated, make_tables, tmp_path
):
    tables = read_tables(generated)
    ((largest_album_id, _),) = Counter(
        row["album_id"] for row in tables["tracks"]
    ).most_common(1)
    tables["artist_album"] += [
        (row["artist_id"], largest_album_id) for row in tables["artists"]
    ]
    models.predict_artist_genre(spark, make_tables(**tables).folder, tmp_path)
    metrics = Warehouse(spark, tmp_path).latest()["genre_evaluation"].first()
    assert metrics.model_hit_rate >= metrics.baseline_hit_rate + 0.2


@pytest.mark.parametrize(
    ("labels", "genre"), [([(1, 8), (1, 7), (5, 3)], 7), ([(5, 3)], None)]
)
def test_artist_without_albums_falls_back_to_most_frequent_genre(
    spark, make_tables, labels, genre
):
    tables = make_tables(artists=[(2, "Echo"), (5, "Marlow")], artist_genre=labels)
    predictions_df = models.predict_artist_genre(spark, tables.folder)
    assert_rows(predictions_df, [(2, False, genre), (5, True, genre)])


def test_recommends_full_list_of_unseen_tracks_per_compilation(spark, data_dir):
    links = collect_rows(read_tables(data_dir)["compilation_track"])
    seen_tracks = group_pairs(link for link in links if link[0] % 5 != link[1] % 5)
    candidates = set().union(*seen_tracks.values())
    recommended = collect_rows(models.recommend_compilation_tracks(spark, data_dir))
    expected_ranks = [
        (key, n + 1)
        for key in seen_tracks
        for n in range(min(10, len(candidates - seen_tracks[key])))
    ]
    assert_rows([row[:2] for row in recommended], expected_ranks)
    assert len({(key, track) for key, _, track in recommended}) == len(recommended)
    assert all(
        track in candidates and track not in seen_tracks[key]
        for key, _, track in recommended
    )


def test_recommendations_beat_popularity_baseline_without_leakage(
    spark, generated, make_tables, tmp_path
):
    links = set(collect_rows(read_tables(generated)["compilation_track"]))
    held_out = {link for link in links if link[0] % 5 == link[1] % 5}
    track_counts = Counter(track for _, track in links - held_out)
    tracks_by_popularity = sorted(
        track_counts, key=lambda track: (-track_counts[track], track)
    )
    baseline_hits = sum(
        (key, track) in held_out
        for key, seen_tracks in group_pairs(links - held_out).items()
        for track in islice(
            (track for track in tracks_by_popularity if track not in seen_tracks), 10
        )
    )
    recommended = collect_rows(
        models.recommend_compilation_tracks(spark, generated, tmp_path)
    )
    hits = sum((key, track) in held_out for key, _, track in recommended)
    assert hits >= 2 * baseline_hits > 0
    evaluation_df = Warehouse(spark, tmp_path).latest()["recommendation_evaluation"]
    assert_rows(evaluation_df, [(len(held_out), hits, baseline_hits)])

    train_tables = make_tables(compilation_track=links - held_out)
    assert_rows(
        recommendations.recommend_tracks(train_tables["compilation_track"]), recommended
    )


def test_candidate_scoring_splits_into_small_tasks_without_changing_results(
    make_tables, settings, monkeypatch
):
    rng = Random(7)
    links = {(key, key + rng.randrange(60)) for key in range(400) for _ in range(8)}
    hot_key_links = {(-1, track) for track in range(0, 460, 2)}
    links = make_tables(compilation_track=links | hot_key_links)["compilation_track"]
    settings({"spark.sql.shuffle.partitions": "2"})
    expected = collect_rows(recommendations.recommend_tracks(links))

    monkeypatch.setattr(joins, "ROWS_PER_TASK", 4000)
    monkeypatch.setattr(recommendations, "LINKS_PER_GROUP", 40)
    with patch.object(
        recommendations, "top_per_group", wraps=recommendations.top_per_group
    ) as spy:
        assert_rows(recommendations.recommend_tracks(links), expected)
    scores_df = spy.call_args_list[0].args[0]
    assert max_rows_per_task(scores_df) < scores_df.count() / 10
    joins_on_rank = re.findall(
        r"(\w+Join).*\nLeft keys \[1\]: \[rank#", get_physical_plan(scores_df)
    )
    assert joins_on_rank == ["SortMergeJoin"]


def make_clients_with_duplicates(count, copies, families=0, namesakes=0):
    """Generate synthetic client and phone rows, including duplicate clients with typos.

    Some distinct clients share a household phone or a common switchboard number.
    """
    rng = Random(4)

    def make_name(syllables):
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(syllables)
        )

    first_names = [make_name(3).title() for _ in range(150)]
    clients, phones = [], []
    for key in range(count):
        clients.append(
            (key, rng.choice(first_names), make_name(4).title(), f"m.{key}@x.test")
        )
        phones.append((key, f"+1555{key:07d}"))
        if key % 7 == 0:
            phones.append((key, f"+1555{key + 1:07d}"))
        if key % 3 == 0:
            phones.append((key, "+1 800 555 0100"))
    for key, first, last, email in clients[:copies]:
        last_name_variant = rng.choice(
            [last, last.upper(), last[:3] + last[4:], last[:5] + "x" + last[6:]]
        )
        email_variant = rng.choice(
            [email.upper(), f"m{key}+shop@x.test", f"new{key}@x.test", None]
        )
        clients.append((count + key, f" {first}", last_name_variant, email_variant))
        if rng.random() < 0.8:
            phones.append((count + key, f"1 (555) {key:07d}"))
    for key, first, last, _ in rng.choices(clients[:count], k=families):
        relative_name = rng.choice([other for other in first_names if other != first])
        clients.append(
            (-len(clients), relative_name, rng.choice([last, last + "a"]), None)
        )
        phones.append((clients[-1][0], f"+1555{key:07d}"))
    for n in range(namesakes):
        common_name = (
            rng.choice(["Ann", "Bo", "Cy", "Di"]),
            f"{'LNRT'[n % 4]}{'eo'[n % 7 % 2] * 3}",
        )
        clients.append(
            (-len(clients), *common_name, rng.choice([None, f"same{n}@x.test"]))
        )
        if n % 2:
            phones.append((clients[-1][0], f"+1777{n:07d}"))
    return clients, [(key, *phone) for key, phone in enumerate(phones)]


@pytest.mark.parametrize(
    "others", [{}, {"families": 400, "namesakes": 300}], ids=["few", "many"]
)
def test_linkage_meets_precision_and_recall_thresholds(make_tables, others):
    clients, phones = make_clients_with_duplicates(count=2000, copies=200, **others)
    people_df, links_df = linkage.link_clients(
        make_tables(directory_clients=clients, phones=phones)
    )
    clusters = group_pairs(
        (row.person_id, row.client_id) for row in people_df.collect()
    )
    predicted_pairs = {
        pair
        for cluster in clusters.values()
        for pair in combinations(sorted(cluster), 2)
    }
    true_positives = predicted_pairs & {(key, 2000 + key) for key in range(200)}
    assert len(true_positives) >= 0.95 * 200 and len(true_positives) >= 0.98 * len(
        predicted_pairs
    )
    assert (
        set(collect_rows(links_df.select("other_client_id", "client_id")))
        <= predicted_pairs
    )


def test_linkage_finds_true_match_despite_earlier_clients_sharing_phone_or_name(
    make_tables,
):
    clients, phones = make_clients_with_duplicates(count=2000, copies=200)
    clients += [(-2, "Boris", "Kovrova", None), (-1, "Anna", "Kovrova", "other@x.test")]
    clients += [
        (5001, "Anna", "Kovrova", "anna@x.test"),
        (5002, "anna", "KOVROVA", None),
    ]
    phones += [(9000 + key, key, "+1 777 555 0123") for key in (-2, 5001, 5002)]
    clients += [(key, "Test", "Test", "test@x.test") for key in range(6000, 7000)]
    people_df, _ = linkage.link_clients(
        make_tables(directory_clients=clients, phones=phones), 0.99
    )
    person_by_client = {row.client_id: row.person_id for row in people_df.collect()}
    assert [person_by_client[key] for key in (-2, -1, 5001, 5002)] == [
        -2,
        -1,
        5001,
        5001,
    ]
    assert {person_by_client[key] for key in range(6000, 7000)} == {6000}


def test_every_client_belongs_to_one_person(spark, data_dir):
    people = collect_rows(models.client_record_linkage(spark, data_dir))
    client_ids = [
        row["client_id"] for row in read_tables(data_dir)["directory_clients"]
    ]
    assert sorted(row[0] for row in people) == sorted(client_ids)
    clusters = group_pairs(
        (person_id, client_id) for client_id, person_id, _, _ in people
    )
    for _, person_id, cluster_size, probability in people:
        assert (person_id, cluster_size) == (
            min(clusters[person_id]),
            len(clusters[person_id]),
        )
        assert probability is None if cluster_size == 1 else 0.5 <= probability <= 1
