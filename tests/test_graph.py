"""Graph algorithms are correct on long chains, hubs and the code paths used for large graphs."""

from collections import Counter, defaultdict
from heapq import heappop, heappush
from random import Random
from unittest.mock import patch

import pytest

from rolodisc.jobs import all_jobs
from rolodisc.operators import communities, paths
from rolodisc.operators.catalog import network
from rolodisc.plans import network as jobs
from tests.support import assert_matches_sql, assert_rows, collect_rows


def make_artist_chain(make_tables, length):
    """Build a path graph of artists with random IDs, linked by albums, with endpoints named "End"."""
    ids = Random(5).sample(range(-(10**6), 10**6), length)
    tables = make_tables(
        artists=[(key, "End" if key in (ids[0], ids[-1]) else "Link") for key in ids],
        artist_album=[
            (key, album) for n, key in enumerate(ids) for album in (n, n + 1)
        ],
    )
    return ids, tables


@pytest.mark.parametrize(
    "job", ["artist_components", "artist_distance", "client_contact_clusters"]
)
def test_graph_job_matches_sql_with_many_partitions(spark, test_data, as_if_large, job):
    folder = test_data / "sf0.001"
    assert_matches_sql(all_jobs()[job](spark, folder), folder, job)


def test_long_chain_is_one_connected_component(make_tables, as_if_large):
    ids, tables = make_artist_chain(make_tables, 3000)
    assert_rows(
        network.artist_components(tables), [(key, min(ids), 3000) for key in ids]
    )


def test_distance_tie_in_long_chain_is_broken_by_lowest_source_id(make_tables):
    ids, tables = make_artist_chain(make_tables, 2001)
    expected = [
        (key, *min((n, ids[0]), (2000 - n, ids[-1]))) for n, key in enumerate(ids)
    ]
    assert_rows(network.artist_distance(tables, "END"), expected)


def test_long_path_search_converges_with_unreachable_artists(make_tables):
    links = [(key, album) for key in range(1000) for album in (key, key + 1)]
    links += [(key, key // 2) for key in range(10_000, 13_000)]
    artists = [(key, "Link" if key else "End") for key in {key for key, _ in links}]
    distances_df = network.artist_distance(
        make_tables(artists=artists, artist_album=links), "End"
    )
    assert_rows(distances_df, [(key, key, 0) for key in range(1000)])


def test_influence_avoids_pair_explosion_on_large_album(make_tables):
    num_artists = 60_000
    tables = make_tables(
        artist_album=[*((key, 1) for key in range(num_artists)), (0, 2), (-1, 2)]
    )
    influence = {
        row[0]: row[1:]
        for row in collect_rows(network.artist_influence(tables, iterations=2))
    }
    assert [influence[key][0] for key in (-1, 0, 1)] == [
        1,
        num_artists,
        num_artists - 1,
    ]
    assert sum(score for _, score in influence.values()) == pytest.approx(1)


def test_influence_avoids_pair_explosion_on_large_overlapping_albums(make_tables):
    album_artists = [range(start, start + 60_000) for start in (0, 20_000, 40_000)]
    links = [
        (key, album) for album, artists in enumerate(album_artists) for key in artists
    ]
    tables = make_tables(artist_album=[*links, (0, 9), (1, 9), (99_999, 9)])
    degree_by_artist = {
        row[0]: row[1]
        for row in collect_rows(network.artist_influence(tables, iterations=1))
    }
    degrees = [degree_by_artist[key] for key in (0, 2, 20_000, 40_000, 99_999)]
    assert degrees == [60_000, 59_999, 79_999, 99_999, 60_001]


def test_node_contraction_preserves_shortest_distances(spark):
    rng = Random(6)
    pairs = [(n, max(n - rng.randint(1, 3), 0)) for n in range(1, 120)]
    pairs += [rng.sample(range(20), 2) for _ in range(50)] + [
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    lengths = {frozenset(pair): rng.randint(1, 3) for pair in pairs}
    edges = [
        (*pair, length)
        for (a, b), length in lengths.items()
        for pair in ((a, b), (b, a))
    ]

    expected, heap = {}, [(0, 7, 7), (0, 100, 100)]
    while heap:
        distance, source, node = heappop(heap)
        if expected.setdefault(node, (node, distance, source)) == (
            node,
            distance,
            source,
        ):
            for _, neighbor, length in (edge for edge in edges if edge[0] == node):
                if neighbor not in expected:
                    heappush(heap, (distance + length, source, neighbor))
    sources_df = spark.sql(
        "VALUES (7L, 0L, 7L), (100L, 0L, 100L) AS t(node, distance, source)"
    )
    edges_df = spark.createDataFrame(edges, "node long, other long, length long")
    assert_rows(paths.shortest_paths(edges_df, sources_df), expected.values())


def test_communities_merge_until_convergence(make_tables):
    # Increasing edge weights make every node pick the same direction, so one group forms per pass.
    albums = [(n, n + 1) for n in range(1, 28) for _ in range(n)]
    tables = make_tables(
        artists=[(key, "Echo") for key in range(1, 29)],
        artist_album=[
            (artist, n) for n, artists in enumerate(albums) for artist in artists
        ],
    )
    with patch.object(
        communities, "_contract", wraps=communities._contract
    ) as contract_spy:
        communities_df = network.artist_communities(tables, min_affinity=0)
    assert_rows(communities_df, [(key, 1, 28) for key in range(1, 29)])
    assert contract_spy.call_count > 8


def test_detects_planted_communities_despite_hub_and_noise_edges(make_tables):
    rng, hub = Random(11), -1
    planted = [range(start, start + 8) for start in range(0, 320, 8)]
    albums = [rng.sample(members, 3) for members in planted for _ in range(16)]
    albums += [[hub, artist] for artist in range(320)]
    albums += [rng.sample(range(320), 2) for _ in range(30)]
    tables = make_tables(
        artists=[(key, "Echo") for key in range(-2, 320)],
        artist_album=[
            (artist, n) for n, artists in enumerate(albums) for artist in artists
        ],
    )
    detected = defaultdict(set)
    for artist, community, _ in collect_rows(network.artist_communities(tables)):
        detected[community].add(artist)
    assert detected[-2] == {-2}
    assert (
        sum(detected[members[0]] - {hub} == set(members) for members in planted) >= 36
    )


def test_communities_subdivide_connected_components(spark, test_data):
    folder = test_data / "sf0.01"
    components = {
        row[0]: row[1:] for row in collect_rows(jobs.artist_components(spark, folder))
    }
    memberships = collect_rows(jobs.artist_communities(spark, folder))
    sizes = Counter(community for _, community, _ in memberships)
    assert sorted(artist for artist, _, _ in memberships) == sorted(components)
    for artist, community, size in memberships:
        assert community <= artist and size == sizes[community]
        assert components[artist] == components[community]
    assert 5 < max(sizes.values()) < max(size for _, size in components.values()) / 3
