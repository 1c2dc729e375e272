"""Group near-duplicate documents by the Hamming distance of their 64-bit SimHash fingerprints.

Fingerprints are split into ``max_distance // 2 + 1`` segments, so any pair within ``max_distance``
differs by at most one bit in some segment. Each segment is expanded into variants with one wildcard
bit. Joining on those variants produces candidate pairs to verify, with no false negatives.

Three optimisations keep large duplicate groups cheap. Fingerprints are deduplicated before
indexing. Those that share a segment are batched into *tiles* of limited size, and the tiles of a
skewed segment are spread across tasks. Each task emits only the edges needed for connectivity.

With billions of documents, thousands of unrelated ones collide on each segment. Their tiles are
matched on blocks of the remaining bits, which avoids nearly all pairwise comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from rolodisc.llm.rows import document_key, keyed_rows, map_texts
from rolodisc.operators.components import as_stars, component_labels
from rolodisc.operators.joins import skew_join, repartition_for_fanout
from rolodisc.sources.scratch import stage, stage_and_count

BITS = 64
HASH_SEED = 42
SHINGLES_PER_CHUNK = 2**15
COMPARISONS_PER_STEP = 2**20
# Approximate cost of verifying one block lookup candidate, relative to one brute-force comparison.
LOOKUP_COST = 8


def fingerprint(text: str, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bitwise majority of the shingles' XXH64 hashes.

    Only A-Z are lower-cased, and words are split only on ASCII whitespace. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(size)))
    )
    hashes = map(xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while chunk := b"".join(islice(hashes, SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, BITS)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - size + 1), signed=True
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts with no words all have
    fingerprint zero and so share a component. Rows with a null id are matched like any other, but
    ``component_id`` is null only if every id in the component is null.
    """
    grouped = _with_groups(documents, shingle_words, max_distance, tile_size)
    return grouped.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicates`` component.

    The row with the smallest ``doc_id`` is kept, and deduplicated if it repeats. Texts are joined
    only to the keys of the rows to drop, so they are not shuffled if Spark broadcasts those keys.
    """
    grouped = _with_groups(documents, shingle_words, max_distance, tile_size)
    counts = grouped.groupBy(
        "document", F.expr("document = keeper AS is_keeper")
    ).count()
    duplicates, num_repeated = stage_and_count(
        counts.filter("count > 1 OR NOT is_keeper"), "is_keeper"
    )
    keyed_df = keyed_rows(documents, document_key("text"))
    deduplicated = skew_join(keyed_df, duplicates, "document", "left_anti")
    if num_repeated:
        repeated = skew_join(
            keyed_df, duplicates.filter("is_keeper"), "document", "left_semi"
        )
        deduplicated = deduplicated.union(repeated.dropDuplicates(["document"]))
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return edges (``node``, ``other``) that transitively connect near-duplicate fingerprints."""
    masks = _segment_masks(max_distance)
    segments = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    segments = segments.withColumn("bits", F.expr("fingerprint & mask"))
    skewed_segments = stage(
        segments.groupBy("mask", "bits")
        .agg(F.expr(f"int(ceil(count(*) / {tile_size})) AS tiles"))
        .filter("tiles > 1")
    )
    tiles = (
        skew_join(segments, skewed_segments, ["mask", "bits"], "left")
        .groupBy(
            "mask", "bits", F.expr("pmod(hash(fingerprint), nvl(tiles, 1)) AS tile")
        )
        .agg(
            F.collect_list("fingerprint").alias("members"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )
    # Distinct segments that share a variant have a 0 and a 1 at the wildcard bit, so each variant
    # goes to only one side of the join. Identical segments match once, on the zero wildcard.
    wildcards = f"filter(transform(sequence(0, {BITS - 1}), i -> mask & (1L << i)), w -> w != 0)"
    variants = stage(tiles).selectExpr(
        "*", f"explode(array_append({wildcards}, 0L)) AS wildcard"
    )
    zero_variants = variants.filter("bits & wildcard = 0").selectExpr(
        "mask",
        "bits",
        "wildcard",
        "tile AS lane",
        "members AS others",
        "in_all AS in_all_others",
        "in_any AS in_any_other",
    )
    one_variants = (
        variants.filter("bits & wildcard = wildcard")
        .withColumn("bits", F.expr("bits ^ wildcard"))
        .join(skewed_segments, ["mask", "bits"], "left")
        .selectExpr(
            "*",
            "explode(sequence(0, if(wildcard = 0, tile, nvl(tiles, 1) - 1))) AS lane",
        )
    )
    join_keys = ["mask", "bits", "wildcard", "lane"]
    always_differing_bits = "in_all & ~in_any_other | in_all_others & ~in_any"
    candidates = (
        repartition_for_fanout(zero_variants, *join_keys)
        .join(repartition_for_fanout(one_variants, *join_keys), join_keys)
        .filter(f"bit_count({always_differing_bits}) <= {max_distance}")
        .filter("(in_any | in_any_other) != (in_all & in_all_others)")
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in zip(*map(_tiles, batch.columns)))
        edges = (
            matches for pair in pairs for matches in match_tiles(*pair, max_distance)
        )
        for nodes, roots in as_stars(edges):
            yield pa.record_batch(
                {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
            )

    return candidates.select("members", "others").mapInArrow(
        verify, "node bigint, other bigint"
    )


def match_tiles(
    members: np.ndarray, others: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield every cross-tile pair within ``max_distance`` at least once, in (2, n) arrays."""
    comparisons = len(members) * len(others)
    if comparisons > COMPARISONS_PER_STEP:
        masks = _block_masks(members, others, max_distance)
        lookups = [_BlockLookup.of(members, others, mask) for mask in masks]
        if LOOKUP_COST * sum(lookup.candidates for lookup in lookups) < comparisons:
            return (
                matches
                for lookup in lookups
                for matches in lookup.close_pairs(max_distance)
            )
    return _compare_all(members, others, max_distance)


@dataclass(frozen=True)
class _BlockLookup:
    """Index from each member to the range of ``others`` that matches it on one block of bits."""

    members: np.ndarray
    others: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(
        cls, members: np.ndarray, others: np.ndarray, mask: np.int64
    ) -> _BlockLookup:
        members, others = (tile[np.argsort(tile & mask)] for tile in (members, others))
        starts = np.searchsorted(others & mask, members & mask, "left")
        ends = np.searchsorted(others & mask, members & mask, "right")
        return cls(members, others, starts, ends - starts)

    @property
    def candidates(self) -> int:
        return int(self.sizes.sum())

    def close_pairs(self, max_distance: int) -> Iterator[np.ndarray]:
        indices = np.arange(len(self.members))
        for offset in range(self.sizes.max()):
            indices = indices[self.sizes[indices] > offset]
            members = self.members[indices]
            others = self.others[self.starts[indices] + offset]
            if (is_match := _hamming_distance(members, others) <= max_distance).any():
                yield np.array([members[is_match], others[is_match]])


def _with_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and canonical group key (``keeper``)."""
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {BITS - 1}"
        )
    fingerprints = stage(
        map_texts(
            documents.select(document_key("text"), "text"),
            "text",
            ["document"],
            lambda texts: [(fingerprint(text, shingle_words),) for text in texts],
            "fingerprint bigint",
        )
    )
    min_key = F.expr(
        "min(struct(document.doc_id IS NULL AS is_unnamed, document)) AS first"
    )
    distinct_df, num_distinct = stage_and_count(
        fingerprints.groupBy("fingerprint").agg(min_key)
    )
    # In a very large corpus every segment has random collisions, which should not count as skew.
    expected_collisions = num_distinct >> (BITS // len(_segment_masks(max_distance)))
    edges = link_fingerprints(
        distinct_df, max_distance, tile_size + 2 * expected_collisions
    )
    labels = component_labels(edges).toDF("fingerprint", "label")
    labelled = distinct_df.join(labels, "fingerprint", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    canonical_keys = labelled.groupBy("label").agg(
        F.expr("min(first).document AS keeper")
    )
    groups = skew_join(labelled, canonical_keys, "label").select(
        "fingerprint", "keeper"
    )
    return skew_join(fingerprints, groups, "fingerprint")


def _segment_masks(max_distance: int) -> np.ndarray:
    num_segments = max_distance // 2 + 1
    bounds = pairwise(BITS * index // num_segments for index in range(num_segments + 1))
    return np.array([2**end - 2**start for start, end in bounds], np.uint64).view(
        np.int64
    )


def _block_masks(
    members: np.ndarray, others: np.ndarray, max_distance: int
) -> list[np.int64]:
    """Split the tiles' varying bits into enough blocks that every matching pair agrees on one."""
    varying = np.bitwise_or.reduce(np.append(members ^ members[0], others ^ others[0]))
    count = (
        max_distance
        - int(_hamming_distance(members[0] & ~varying, others[0] & ~varying))
        + 1
    )
    bits = 1 << np.arange(BITS, dtype=np.int64)
    bits = bits[bits & varying != 0]
    return [np.bitwise_or.reduce(bits[block::count]) for block in range(count)]


def _compare_all(
    members: np.ndarray, others: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    chunk_size = max(COMPARISONS_PER_STEP // len(others), 1)
    for start in range(0, len(members), chunk_size):
        distances = _hamming_distance(members[start : start + chunk_size, None], others)
        rows, columns = np.nonzero(distances <= max_distance)
        if len(rows):
            yield np.array([members[start + rows], others[columns]])


def _hamming_distance(fingerprints: np.ndarray, other: np.ndarray) -> np.ndarray:
    return np.bitwise_count((fingerprints ^ other).view(np.uint64))


def _tiles(column: pa.ListArray) -> Iterator[np.ndarray]:
    values = column.values.to_numpy()
    return (values[start:end] for start, end in pairwise(column.offsets.to_pylist()))
