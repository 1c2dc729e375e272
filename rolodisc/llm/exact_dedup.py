"""Exact deduplication of documents, comparing full texts only for duplicate candidates.

Each partition counts short fingerprints of its texts in quotient filters, sharded by fingerprint
range. The filters are merged per shard, and documents whose fingerprint occurs more than once
become *candidates*. Only candidates are compared byte by byte, which also eliminates false
positives from hash collisions. Duplicates are pre-aggregated before every shuffle, so a very large
duplicate group does not cause task skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.llm.quotient_filter import FILTER_FIELDS, QuotientFilter
from rolodisc.llm.rows import named, text_or_empty
from rolodisc.operators import joins
from rolodisc.operators.joins import skew_join
from rolodisc.sources.scratch import stage, stage_and_count

FINGERPRINTS_PER_FILTER = 2**21
# Fingerprints are taken from the first 15 hex digits of the text's SHA-256.
MAX_FINGERPRINT_BITS = 60


@dataclass(frozen=True)
class _Suspects:
    """Fingerprints shared by multiple rows, with their total ``count`` and width in ``bits``."""

    fingerprints: DataFrame
    count: int
    bits: int

    def route(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows by ``text_sha256`` into known-unique rows and duplicate candidates."""
        df = df.withColumn("fingerprint", _fingerprint(self.bits))
        can_broadcast = self.count <= joins.MAX_BROADCAST_KEYS
        candidate_keys = (
            F.broadcast(self.fingerprints) if can_broadcast else self.fingerprints
        )
        return (
            skew_join(df, candidate_keys, "fingerprint", "left_anti"),
            skew_join(df, candidate_keys, "fingerprint", "left_semi"),
        )


def find_exact_duplicates(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts match only if they are byte-identical; null is treated as empty. The largest ``doc_id``
    in each group is kept, and null ids sort lowest. Duplicate rows each count towards
    ``group_size`` and get the same result. About one in ``2 ** spare_bits`` unique texts is a
    false positive and is compared unnecessarily; the setting does not affect the result.
    """
    texts = _with_digest(documents.select("doc_id", text_or_empty().alias("text")))
    digests, count = stage_and_count(texts.drop("text"))
    _, candidates = _find_suspects(digests, count, spare_bits).route(texts)
    joined = skew_join(
        digests, stage(_verified_groups(candidates)), "text_sha256", "left"
    )
    joined = joined.withColumn("keep_id", F.coalesce("keep_id", "doc_id"))
    return joined.fillna({"group_size": 1}).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(documents: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id`` and all its columns.

    Null text is treated as empty, and null ids sort lowest.
    """
    row = F.struct(*named(documents, documents.columns)).alias("row")
    texts = _with_digest(documents.select("doc_id", text_or_empty().alias("text"), row))
    digests, count = stage_and_count(texts.select("text_sha256"))
    unique, candidates = _find_suspects(digests, count, spare_bits).route(texts)
    deduped = candidates.groupBy("fingerprint", "text").agg(
        F.expr("max_by(row, struct(doc_id)) AS row")
    )
    return unique.select("row").union(deduped.select("row")).select("row.*")


def _verified_groups(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact text and return one row per group, keyed by digest, without text.

    Rows join back to their group on the digest, so a task shuffles each distinct text only once.
    On a SHA-256 collision, the job fails instead of merging different texts.
    """
    groups = candidates.groupBy("fingerprint", "text").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    size_expr = "if(count(*) = 1, max(group_size), raise_error('different texts share a digest'))"
    return (
        _with_digest(groups)
        .groupBy("text_sha256")
        .agg(F.max("keep_id").alias("keep_id"), F.expr(size_expr).alias("group_size"))
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("text_sha256", F.sha2("text", 256))


def _fingerprint(bits: int) -> Column:
    prefix = F.conv(F.substring("text_sha256", 1, MAX_FINGERPRINT_BITS // 4), 16, 10)
    return F.shiftright(prefix.cast("bigint"), MAX_FINGERPRINT_BITS - bits)


def _find_suspects(digests: DataFrame, count: int, spare_bits: int) -> _Suspects:
    bits = min(max(count.bit_length() + spare_bits, 1), MAX_FINGERPRINT_BITS)
    num_partitions = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_shards = max(num_partitions - 1, count // FINGERPRINTS_PER_FILTER)
    width = max(bits - target_shards.bit_length(), 0)

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_buffered = [], 0
        for batch in batches:
            buffer.append(batch.column(0).to_numpy())
            num_buffered += len(batch)
            if num_buffered >= FINGERPRINTS_PER_FILTER:
                yield _build_shard_filters(np.hstack(buffer), width)
                buffer, num_buffered = [], 0
        if num_buffered:
            yield _build_shard_filters(np.hstack(buffer), width)

    def find_duplicate_fingerprints(shard: pa.Table) -> pa.Table:
        filters = (
            QuotientFilter(**row) for row in shard.drop_columns("shard").to_pylist()
        )
        fingerprints, counts = QuotientFilter.merge(filters, width).entries()
        shard_offset = shard["shard"][0].as_py() << width
        return pa.table({"fingerprint": shard_offset + fingerprints[counts > 1]})

    duplicate_fingerprints = (
        digests.select(_fingerprint(bits).alias("fingerprint"))
        .mapInArrow(build_partition_filters, f"shard bigint, {FILTER_FIELDS}")
        .groupBy("shard")
        .applyInArrow(find_duplicate_fingerprints, "fingerprint bigint")
    )
    return _Suspects(*stage_and_count(duplicate_fingerprints), bits)


def _build_shard_filters(fingerprints: np.ndarray, width: int) -> pa.RecordBatch:
    """Shard fingerprints by their high bits and count the low ``width`` bits in a filter each."""
    fingerprints = np.sort(fingerprints)
    shards, starts = np.unique(fingerprints >> width, return_index=True)
    parts = np.split(fingerprints & (2**width - 1), starts[1:])
    filters = (QuotientFilter.build(part, np.ones_like(part), width) for part in parts)
    return pa.RecordBatch.from_pylist(
        [{"shard": shard, **asdict(qf)} for shard, qf in zip(shards.tolist(), filters)]
    )
