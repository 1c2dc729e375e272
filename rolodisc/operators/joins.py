"""Skew-resistant joins that stay distributed when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_BLOCK_SIZE = 1_000
# Keys are broadcast as 64-bit hashes, so this bounds the broadcast size for any key type.
MAX_BROADCAST_KEYS = 4_000_000
ROWS_PER_TASK = 500_000
# Four keys per 64-bit word and three bits per key give the Bloom filter about 1% false positives.
_KEYS_PER_WORD = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split skewed partitions.

    Spark skips skew handling when the join shares its partitioning with an adjacent operator,
    such as the aggregation that produced one side. Wrapping the join keys in an identity expression
    gives the join its own shuffles. A side that Spark measures as small is still broadcast.
    For non-inner joins, only ``left`` may be skewed.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    identity_exprs = {key: F.expr(f"greatest({key}, {key})") for key in join_keys}
    joined_df = left.withColumns(identity_exprs).join(
        right.withColumns(identity_exprs), join_keys, how
    )
    return joined_df.withColumns(identity_exprs)


def anti_join_large_table(
    batch: DataFrame, history_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the batch rows whose keys are absent from a much larger table.

    A direct anti-join would shuffle the large table. Semi-joining it to the batch's keys first lets
    Spark broadcast them, if they are few, and only scan the table. If the first key increases over
    time, as log ids do, the scan also skips all row groups older than the batch.
    """
    recent_df = history_df.filter(F.col(keys[0]) >= batch.agg(F.min(keys[0])).scalar())
    existing_keys_df = recent_df.select(*keys).join(
        batch.select(*keys).distinct(), list(keys), "left_semi"
    )
    return skew_join(batch, existing_keys_df, keys, "left_anti").select(batch.columns)


def prefilter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Drop rows whose keys cannot match the ``count`` rows of ``lookup_df``, without a shuffle.

    False positives are possible, so this only reduces the input to a later exact step. If there
    are too many keys to broadcast, they are aggregated into a Bloom filter, stored as a size-capped
    table of 64-bit words. Once it reaches the cap, the false positive rate gradually rises.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    if count <= MAX_BROADCAST_KEYS:
        hashes_df = F.broadcast(lookup_df.selectExpr(f"{hash_expr} AS wanted_digest"))
        return df.join(hashes_df, F.expr(f"{hash_expr} = wanted_digest"), "left_semi")
    word_index = (
        f"pmod({hash_expr}, {max(min(count // _KEYS_PER_WORD, MAX_BROADCAST_KEYS), 1)})"
    )
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter_df = lookup_df.groupBy(F.expr(f"{word_index} AS wanted_word")).agg(
        F.expr(f"bit_or({bitmask}) AS wanted_bits")
    )
    might_contain = F.expr(
        f"{word_index} = wanted_word AND (wanted_bits | {bitmask}) = wanted_bits"
    )
    return df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies the row count.

    Spark sizes tasks by their input, so it would otherwise run that step with too few tasks.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repartition_by_row_count(df: DataFrame, count: int, *keys: str) -> DataFrame:
    """Repartition by key for a step that processes ``count`` rows, targeting ``ROWS_PER_TASK``.

    Spark sizes tasks by compressed bytes, which underestimates the memory that narrow rows need
    in sorts and aggregations. It does not split these partitions, so the keys must not be skewed.
    """
    if count <= ROWS_PER_TASK:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(ceil(count / ROWS_PER_TASK), parallelism), *keys)


def with_group_size(df: DataFrame, group_col: str, name: str) -> DataFrame:
    """Add each group's row count as column ``name``, without moving the group into one task."""
    return skew_join(df, df.groupBy(group_col).agg(F.count("*").alias(name)), group_col)


def pairs_within_groups(
    df: DataFrame, group_col: str, member_col: str, block_size: int = PAIR_BLOCK_SIZE
) -> DataFrame:
    """Generate all member pairs within each group, for outputs that need every pair.

    Members must be unique within a group. Returns ``group_col``, ``low`` and ``high``. Large groups
    are hashed into blocks, and each pair of blocks gets its own join key, so no task pairs more
    than two blocks per key.
    """
    sized_df = with_group_size(
        df.select(group_col, member_col), group_col, "members"
    ).filter("members > 1")
    num_blocks = f"CAST(ceil(members / {block_size}) AS INT)"
    blocked_df = sized_df.selectExpr(
        group_col,
        member_col,
        f"{num_blocks} AS blocks",
        f"pmod(hash({member_col}), {num_blocks}) AS block",
    )
    left_df = blocked_df.selectExpr(
        group_col,
        f"{member_col} AS one",
        "block AS i",
        "explode(sequence(block, blocks - 1)) AS j",
    )
    right_df = blocked_df.selectExpr(
        group_col,
        f"{member_col} AS other",
        "block AS j",
        "explode(sequence(0, block)) AS i",
    )
    # Repartition both sides: Spark may broadcast either, and the other then sets the parallelism.
    return (
        repartition_for_fanout(left_df, group_col, "i", "j")
        .join(
            repartition_for_fanout(right_df, group_col, "i", "j"), [group_col, "i", "j"]
        )
        .filter("i < j OR one < other")
        .selectExpr(
            group_col, "least(one, other) AS low", "greatest(one, other) AS high"
        )
    )
