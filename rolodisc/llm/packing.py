"""Pack documents into fixed-length token sequences, preserving document order.

The ordered documents form one token stream, and cut positions are chosen by dynamic programming.
This minimises padding plus a penalty for each cut inside a document: small at a sentence boundary
and large elsewhere. For parallelism, the stream is first split at document boundaries into *runs*
of a few megabytes. Each run is packed independently, at the cost of one short sequence. The split
depends only on the documents, so the result is independent of the input partitioning.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from math import gcd
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.llm.byte_bpe import ByteBpe, slices
from rolodisc.llm.rows import text_or_empty
from rolodisc.operators.ordering import with_running_aggregates, with_sort_position
from rolodisc.sources.scratch import scratch_scope, stage

RUN_BYTES = 4 * 2**20
# Maximum number of shards used to distribute runs to tasks. Bounds the list of boundary keys.
MAX_SHARDS = 100_000
# Number of low bits in a sequence id for its index within the shard. High bits hold the shard id.
SEQUENCE_BITS = 32
PIECE_FIELDS = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, token_ids binary"
)


@dataclass(frozen=True)
class Windows:
    """The sequence length and the cut penalties, measured in padding tokens.

    ``sentence_penalty`` applies to a cut between two sentences of a document, and
    ``truncation_penalty`` to a cut inside a sentence. Mid-sentence cuts are considered only in
    sentences longer than that penalty or than a sequence, roughly every ``stride`` tokens.
    """

    length: int = 2048
    sentence_penalty: int = 8
    truncation_penalty: int = 64
    stride: int = 16


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: Windows = Windows(),
    order_by: Column | str = "doc_id",
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Pack documents and return one row per *piece*: the part of a document in a single sequence.

    Each document is tokenized and terminated with ``eos_id``; every token is in exactly one piece.
    The columns are ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence, and ``token_ids`` as little-endian uint32 values.
    Sequence ids increase with ``order_by`` (numeric or string) but are not consecutive.

    A null or empty text yields only ``eos_id``. Nulls sort first and ties are broken by a hash of
    id and text. Rows are not deduplicated, so upsampled sources keep all their copies.
    """
    tokenizer = ByteBpe(tokenizer_path)
    order_col = F.col(order_by) if isinstance(order_by, str) else order_by
    keyed = documents.select(
        F.col("doc_id").cast("bigint"),
        F.make_valid_utf8(text_or_empty()).cast("binary").alias("text"),
        order_col.alias("rank"),
    ).selectExpr(
        "doc_id",
        "text",
        "struct(rank IS NOT NULL known, rank, xxhash64(doc_id, text) tie) AS key",
    )
    shard_boundaries = _first_keys(keyed, run_bytes)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        key_tuples = zip(*(field.to_pylist() for field in keys.flatten()))
        return pa.array(
            [bisect_right(shard_boundaries, key) for key in key_tuples], pa.int32()
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            next_id = shard << SEQUENCE_BITS
            for doc_ids, texts in _runs(shard_rows, run_bytes):
                pieces = _pack_run(doc_ids, texts, tokenizer, eos_id, config, next_id)
                next_id = pieces["sequence_id"][-1].as_py() + 1
                yield pieces

    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        keyed.withColumn("shard", assign_shard("key"))
        .repartitionById(n_partitions, "shard")
        .sortWithinPartitions("shard", "key")
        .select("shard", "doc_id", "text")
        .mapInArrow(pack_partition, PIECE_FIELDS)
    )


def as_sequences(
    pieces: DataFrame, pad_id: int, length: int = Windows.length
) -> DataFrame:
    """Aggregate pieces into rows of ``sequence_id``, ``piece_lengths`` and padded ``token_ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("parts.length").alias("piece_lengths"),
        F.rpad(token_ids, 4 * length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "token_ids"
        ),
    )


def stored_order() -> Column:
    """Return a sort key that orders rows by input file name, then by position in the file.

    Rows that were not read from a file keep their partition order.
    """
    file_name = F.input_file_name()
    key_parts = (
        F.length(file_name),
        F.input_file_block_start() + 1,
        F.monotonically_increasing_id(),
    )
    name_length, split_offset, row_id = (
        F.lpad(F.hex(part), 16, "0") for part in key_parts
    )
    return F.concat(name_length, file_name, split_offset, row_id)


def choose_cuts(positions: list[int], penalties: list[int], length: int) -> list[int]:
    """Choose cuts from the first to the last of ``positions``, minimising padding plus penalties.

    Reaching position j from a cut at i costs ``cost[i] + positions[i]`` plus terms that depend
    only on j. The best i is therefore a sliding-window minimum, which a monotonic queue yields in
    constant time. Ties go to the latest cut.
    """
    queue = deque([(positions[0], positions[0])])
    predecessors = {}
    for position, penalty in zip(positions[1:], penalties[1:]):
        while position - queue[0][1] > length:
            queue.popleft()
        min_cost, predecessors[position] = queue[0]
        total_cost = min_cost + length + penalty
        while queue and queue[-1][0] >= total_cost:
            queue.pop()
        queue.append((total_cost, position))
    cuts = [positions[-1]]
    while cuts[-1] in predecessors:
        cuts.append(predecessors[cuts[-1]])
    return cuts[::-1]


def _first_keys(df: DataFrame, run_bytes: int) -> list[tuple]:
    """Return the start key of every shard after the first, without shuffling any text."""
    with scratch_scope(df.sparkSession):
        sizes = stage(df.selectExpr("key", "length(text) + 1L AS size", "0 AS stream"))
        total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
        shard_bytes = run_bytes * (total_bytes // (run_bytes * MAX_SHARDS) + 1)
        offsets = with_running_aggregates(
            with_sort_position(sizes, ["key"]),
            ["stream"],
            before={"start": ("sum", "size")},
        )
        shards = offsets.groupBy(F.expr(f"start DIV {shard_bytes}")).agg(
            F.min("key").alias("key")
        )
        return sorted(tuple(shard.key) for shard in shards.collect())[1:]


def _runs(
    rows: Iterable[tuple], run_bytes: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    doc_ids, texts, size = [], [], 0
    for _, doc_id, text in rows:
        if size >= run_bytes:
            yield doc_ids, texts
            doc_ids, texts, size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        size += len(text) + 1
    yield doc_ids, texts


def _pack_run(
    doc_ids: list[int],
    texts: list[bytes],
    tokenizer: ByteBpe,
    eos_id: int,
    config: Windows,
    first_sequence_id: int,
) -> pa.RecordBatch:
    ids, text_ends = tokenizer.encode(texts)
    sentence_ends = np.setdiff1d(
        tokenizer.sentence_ends(ids), np.unique(text_ends), assume_unique=True
    )
    sentence_ends += np.searchsorted(text_ends, sentence_ends)
    ids = np.insert(ids, text_ends, eos_id)
    doc_bounds = np.concatenate([[0], text_ends + np.arange(1, len(doc_ids) + 1)])

    positions, penalties = _possible_cuts(doc_bounds, sentence_ends, config)
    cuts = np.array(choose_cuts(positions.tolist(), penalties.tolist(), config.length))
    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": slices(ids, piece_bounds).cast(pa.binary()),
        }
    )


def _possible_cuts(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, config: Windows
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token positions where a sequence may end, and their penalties."""
    boundaries = np.sort(np.append(doc_bounds, sentence_ends))
    lengths = np.diff(boundaries)
    stride = gcd(config.length, config.stride)
    is_long = lengths > min(config.truncation_penalty, config.length)
    counts = np.where(is_long, (lengths - 1) // stride, 0)
    steps = np.arange(1, counts.sum() + 1) - np.repeat(counts.cumsum() - counts, counts)
    positions = np.sort(
        np.append(boundaries, np.repeat(boundaries[:-1], counts) + steps * stride)
    )
    penalties = np.full(len(positions), config.truncation_penalty)
    penalties[np.searchsorted(positions, sentence_ends)] = config.sentence_penalty
    penalties[np.searchsorted(positions, doc_bounds)] = 0
    return positions, penalties
