"""Test SimHash fingerprints and clusters against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from rolodisc.llm import jobs, simhash
from rolodisc.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    match_tiles,
)
from tests.llm.corpus import generate_text
from tests.support import assert_rows, collect_rows


def reference_fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text)
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_size]).encode(), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return components


@given(st.text("aBÉ \n\t\x0b\x1c\xa0", max_size=40), st.integers(1, 5))
def test_fingerprint_matches_reference(text, shingle_size):
    assert fingerprint(text, shingle_size) % 2**64 == reference_fingerprint(
        text, shingle_size
    )


def test_fingerprint_uses_all_shingles_of_long_text():
    text = "a " * 70_000 + "b " * 70_010
    assert fingerprint(text, 4) == fingerprint("b b b b", 4)


@pytest.mark.parametrize("distance, tile_size", [(4, 1024), (4, 5), (1, 5), (7, 5)])
def test_connected_components_match_brute_force(
    spark, as_if_large, distance, tile_size
):
    rng = random.Random(distance)

    def flip_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    boundary_values = [
        flip_bits(x, distance + index % 2) for index, x in enumerate(centres)
    ]
    # A sparse cluster in which most fingerprints share one segment or differ only in its top bit.
    sparse_cluster = [
        flip_bits(centres[2], 6, [*range(0, 42, 2), 63]) for _ in range(300)
    ]
    fingerprints = {
        (x + 2**63) % 2**64 - 2**63
        for x in (*centres, *boundary_values, *sparse_cluster)
    }

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = collect_rows(link_fingerprints(fingerprints_df, distance, tile_size))
    assert groups(fingerprints, edges) == groups(
        fingerprints, close_pairs(fingerprints, distance)
    )


def test_dense_cluster_yields_linear_edge_count(spark):
    rows = [(1 << low | 1 << high,) for low, high in combinations(range(63), 2)]
    fingerprints_df = spark.createDataFrame(rows, "fingerprint bigint")
    assert (
        len(rows) - 1
        <= link_fingerprints(fingerprints_df, 4, 256).count()
        <= 8 * len(rows)
    )


def assert_tiles_match(left_tile, right_tile, distance):
    is_close = (
        np.bitwise_count((left_tile[:, None] ^ right_tile).view(np.uint64)) <= distance
    )
    rows, columns = np.nonzero(is_close)
    actual = np.hstack(list(match_tiles(left_tile, right_tile, distance)))
    assert set(zip(*actual)) == set(zip(left_tile[rows], right_tile[columns]))


@pytest.mark.parametrize("distance", [1, 4, 6])
@pytest.mark.parametrize("segment_distance", [0, 1])
def test_large_sparse_tiles_avoid_all_pairs_comparison(
    monkeypatch, distance, segment_distance
):
    monkeypatch.delattr(simhash, "_compare_all")
    rng = np.random.default_rng(distance)
    segment_bits = 21
    tile = rng.integers(2**63, size=2000) << segment_bits
    free_bits = 1 << np.arange(segment_bits, 64)
    flip_counts = distance - segment_distance + np.arange(len(tile)) % 2
    flip_masks = [
        np.bitwise_or.reduce(rng.choice(free_bits, n, replace=False))
        for n in flip_counts
    ]
    assert_tiles_match(tile, tile ^ flip_masks ^ segment_distance, distance)


def test_large_near_duplicate_tiles_match_brute_force():
    tile = np.array([1 << low | 1 << high for low, high in combinations(range(50), 2)])
    assert_tiles_match(tile, tile, 2)


def test_near_duplicates_job_matches_brute_force(spark, generated_dir, generated):
    fingerprints = {
        row["doc_id"]: fingerprint(row["text"], 4) % 2**64 for row in generated
    }
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    components = groups(min_doc_ids, close_pairs(min_doc_ids, 4))
    expected = [
        (x, f"{y:016x}", min(map(min_doc_ids.get, components[y])))
        for x, y in fingerprints.items()
    ]
    assert_rows(jobs.near_duplicates(spark, generated_dir), expected)
    assert max(map(len, components.values())) > 1


def test_keeps_lowest_doc_id_per_cluster(documents):
    text = generate_text(1, words=3000)
    other_text = generate_text(2, words=3000)
    docs_df = documents(
        [(7, text), (3, text.upper() + " end"), (9, text), (8, other_text)]
    )
    assert_rows(drop_near_duplicates(docs_df).select("doc_id"), [(3,), (8,)])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_rows_are_kept_at_most_once(documents, settings, broadcast_limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    text_a, text_b, text_c = (generate_text(seed, words=200) for seed in range(3))
    docs_df = documents([(1, text_a), (2, text_a), (None, text_b)] * 3 + [(1, text_c)])
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text")
    assert_rows(deduplicated_df, [(1, text_a), (None, text_b), (1, text_c)])
