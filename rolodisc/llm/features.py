"""Hashed n-gram features and bounded training-set sampling, shared by both text classifiers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.joins import skew_join
from rolodisc.sources.scratch import scratch_scope, stage

CHARACTERS_PER_SLICE = 2**20
_MULTIPLIER = np.uint32(0x9E3779B1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_hashes(symbols: np.ndarray, min_n: int, max_n: int) -> Iterator[np.ndarray]:
    """Yield 32-bit hashes of all n-grams of the symbols, one slice at a time to bound memory."""
    for start in range(0, len(symbols), CHARACTERS_PER_SLICE):
        chunk = symbols[start : start + CHARACTERS_PER_SLICE + max_n - 1]
        hashes = np.ones(len(chunk) + 1, np.uint32)
        hashes_by_size = []
        for size in range(1, max_n + 1):
            hashes = ((hashes ^ (hashes >> 15))[:-1] + chunk[size - 1 :]) * _MULTIPLIER
            hashes_by_size.append(hashes[:CHARACTERS_PER_SLICE])
        yield np.concatenate(hashes_by_size[min_n - 1 :])


def count_buckets(
    hashes: Iterable[np.ndarray], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map hashes to ``2 ** bits`` buckets and return the non-empty buckets and their counts."""
    partial_counts = [
        np.unique(chunk >> (32 - bits), return_counts=True) for chunk in hashes
    ]
    if len(partial_counts) == 1:
        return partial_counts[0]
    totals = np.zeros(2**bits, np.int64)
    for buckets, counts in partial_counts:
        totals[buckets] += counts
    return np.flatnonzero(totals), totals[totals > 0]


def sample_examples(
    examples: DataFrame, max_examples: int, max_characters: int, balanced: bool = False
) -> list[tuple[str, object]]:
    """Collect distinct, non-null ``text`` and ``label`` pairs up to the row and character limits.

    Sampling is by content hash, so it is deterministic and duplicates count once. A ``balanced``
    sample has roughly the same number of examples per label, where enough are available. Texts
    longer than a tenth of ``max_characters`` are skipped.
    """
    keyed = examples.filter("text != '' AND label IS NOT NULL").selectExpr(
        "text", "label", "xxhash64(text, label) AS key"
    )
    with scratch_scope(examples.sparkSession):
        text_sizes = keyed.selectExpr("key", "label", "char_length(text) AS size")
        candidates = text_sizes.filter(f"size * 10L <= {max_characters}").distinct()
        sort_key = F.shiftrightunsigned("key", 1).cast("double")
        if balanced:
            candidates = stage(candidates)
            candidates = skew_join(
                candidates, candidates.groupBy("label").count(), "label"
            )
            sort_key *= F.col("count")
        sampled_keys = stage(
            candidates.withColumn("draw", sort_key)
            .orderBy("draw", "key")
            .limit(max_examples)
            .selectExpr("key", "sum(size) OVER (ORDER BY draw, key) AS characters")
            .filter(f"characters <= {max_characters}")
        )
        sample = (
            keyed.join(F.broadcast(sampled_keys), "key", "left_semi")
            .distinct()
            .toArrow()
        )
    sample = sample.sort_by("key")
    texts = (
        text.decode(errors="replace")
        for text in sample["text"].cast("binary").to_pylist()
    )
    return list(zip(texts, sample["label"].to_pylist()))
