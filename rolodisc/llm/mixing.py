"""Interleave sources so that every prefix of the mixture has the target weights (Pfair scheduling).

Each source's documents are shuffled and split into equal-sized blocks, and the mixture is a
sequence of *slots* that hold one block each. Block k of a source with weight w is released at slot
floor(k / w) and is due before slot ceil((k + 1) / w). Released blocks are scheduled earliest
deadline first, and no deadline is missed. After any t slots, each source's block count therefore
differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, Proportionate progress,
1996).

Weights are integer shares of a *period*, after which the schedule repeats. For weights derived
from source sizes, the period spans the whole mixture. No Python code runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rolodisc.llm.pfair import (
    deadline_expr,
    long_period_slots,
    period_slots,
    release_time_expr,
)
from rolodisc.llm.rows import document_key, keyed_rows, text_or_empty
from rolodisc.operators.joins import skew_join
from rolodisc.operators.ordering import with_running_aggregates, with_sort_position
from rolodisc.sources.scratch import stage, stage_and_count

# Maximum period of a ``Mixture``, which is scheduled as a single unit. Longer ones are rejected.
MAX_PERIOD = 10_000
BLOCK_SIZE = 8192


@dataclass(frozen=True)
class Mixture:
    """Target weights, expressed as each source's number of blocks per period.

    The ``None`` key matches documents with a null source. Unlisted sources are pooled and
    scheduled as a single source with ``pool_share``. A share of zero excludes a source.
    """

    shares: Mapping[str | None, int]
    pool_share: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.pool_share, *self.shares.values(), 0) < 0
            or not 0 < self.period <= MAX_PERIOD
        ):
            raise ValueError(
                f"shares must not be negative and must add up to 1 to {MAX_PERIOD}"
            )

    @classmethod
    def of(cls, weights: Mapping[str | None, float], pool_weight: float = 0) -> Mixture:
        """Convert relative weights, such as 0.5, 0.3 and 0.2, to the smallest integer shares."""
        all_weights = [*weights.values(), pool_weight]
        ratios = [
            Fraction(weight).limit_denominator(MAX_PERIOD) for weight in all_weights
        ]
        scale = math.lcm(*(weight.denominator for weight in ratios))
        divisor = math.gcd(*(int(weight * scale) for weight in ratios)) or 1
        *shares, pool_share = (int(weight * scale) // divisor for weight in ratios)
        return cls(dict(zip(weights, shares)), pool_share)

    @property
    def period(self) -> int:
        return sum(self.shares.values()) + self.pool_share


@dataclass(frozen=True)
class TemperedMixture:
    """Target weights based on source size, with larger-than-average sources downweighted.

    A source of n times the average size has a *target* of ``n ** exponent`` times the average;
    a below-average source's target is its full size. Regardless of the size or number of sources,
    each is scheduled separately and gets enough blocks to cover its target.
    """

    exponent: float = 0.5

    def resolve(self, doc_sizes: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
        """Compute each source's ``share``, in blocks, from rows of ``source`` and ``size``."""
        sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("size"))
        mean = sources.agg(F.avg("size")).scalar()
        tempered = mean * F.pow(F.col("size") / mean, self.exponent)
        return sources.select(
            "source", F.ceil(F.least("size", tempered) / block_size).alias("share")
        )


class _Lanes(NamedTuple):
    """Documents with their ``lane`` (scheduling queue), per-lane shares, and one period's slots."""

    documents: DataFrame
    shares: DataFrame
    slots: DataFrame
    period: int


class _Schedule(NamedTuple):
    """Document positions, the number of filled slots, and the number of duplicated documents."""

    places: DataFrame
    filled_slots: int
    repeats: int


def schedule_sources(
    documents: DataFrame,
    weights: Mixture | TemperedMixture = TemperedMixture(),
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return each document's position in the mixture.

    The columns are ``doc_id``, ``source``, ``size``, the target ``weight``, the ``block`` of its
    source in which the document starts, that block's ``release``, ``deadline`` and ``slot``, a
    unique ``position`` to sort by, and ``selected``. The weights hold only until a source is
    exhausted, so documents in later slots are not selected.

    ``size`` is the quantity the weights apply to and defaults to the character count. Null and
    empty texts have size 1. Null sources and ids are treated as ordinary values. Rows are
    deduplicated on id, source and text. Deadline ties go to the source whose name sorts first.
    A source excluded by a ``Mixture`` has weight 0, no slots and no selected documents.
    """
    positions = _build_schedule(documents, weights, size, block_size, seed).places
    return positions.select("document.doc_id", *positions.columns[1:])


def mix_sources(
    documents: DataFrame,
    weights: Mixture | TemperedMixture = TemperedMixture(),
    size: Column | None = None,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``schedule_sources``, deduplicated and sorted by position.

    Each partition covers an equal range of slots. This balances partition sizes and avoids the
    extra scan of all texts that a global sort would need to sample its range boundaries.
    """
    positions, filled_slots, n_duplicated = _build_schedule(
        documents, weights, size, block_size, seed
    )
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_expr = f"int(slot * {n_partitions} DIV {max(filled_slots, 1)}) AS stretch"
    keyed = keyed_rows(documents, document_key("source", "text"))
    if n_duplicated:
        keyed = keyed.dropDuplicates(["document"])
    return (
        keyed.join(
            positions.filter("selected").selectExpr(
                "document", "position", partition_expr
            ),
            "document",
        )
        .repartitionById(n_partitions, "stretch")
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _build_schedule(
    documents: DataFrame,
    weights: Mixture | TemperedMixture,
    size: Column | None,
    block_size: int,
    seed: int,
) -> _Schedule:
    size = F.greatest(
        F.length(text_or_empty()) if size is None else size, F.lit(1)
    ).cast("bigint")
    source = F.col("source").cast("string").alias("source")
    doc_sizes, n_duplicated = stage_and_count(
        documents.select(document_key("source", "text"), source, size.alias("size"))
        .groupBy("document", "source")
        .agg(F.max("size").alias("size"), F.count("*").alias("copies")),
        "copies > 1",
    )
    if isinstance(weights, Mixture):
        docs_with_lane, shares, slots, period = _listed_lanes(doc_sizes, weights)
    else:
        docs_with_lane, shares, slots, period = _tempered_lanes(
            doc_sizes, weights, block_size
        )

    shuffled = docs_with_lane.withColumn("draw", F.xxhash64(F.lit(seed), "document"))
    ordered = with_sort_position(shuffled, ["lane", "draw", "document"])

    def with_slot(blocks: DataFrame) -> DataFrame:
        indexed = skew_join(blocks, shares, "lane").selectExpr(
            "*", "try_mod(block, share) AS turn"
        )
        slot_expr = f"block DIV nullif(share, 0) * {period} + step AS slot"
        return skew_join(indexed, slots, ["lane", "turn"], "left").selectExpr(
            "*", slot_expr
        )

    sizes_by_lane = (
        ordered.select("lane", "size")
        .union(shares.selectExpr("lane", "0L"))
        .groupBy("lane")
    )
    first_missing_blocks = sizes_by_lane.agg(
        F.expr(f"(sum(size) + {block_size - 1}) DIV {block_size} AS block")
    )
    first_unfilled_slot = (
        with_slot(first_missing_blocks).agg(F.min("slot")).first()[0] or 0
    )

    offsets = with_running_aggregates(
        ordered, ["lane"], before={"start": ("sum", "size")}
    )
    positions = with_slot(
        offsets.selectExpr("*", f"start DIV {block_size} AS block")
    ).selectExpr(
        "document",
        "source",
        "size",
        f"share / {period} AS weight",
        "block",
        f"{release_time_expr('block', period, 'nullif(share, 0)')} AS release",
        f"{deadline_expr('block', period, 'nullif(share, 0)')} AS deadline",
        "slot",
        f"slot * {block_size} + start % {block_size} AS position",
        f"coalesce(slot < {first_unfilled_slot}, false) AS selected",
    )
    return _Schedule(positions, first_unfilled_slot, n_duplicated)


def _tempered_lanes(
    doc_sizes: DataFrame, weights: TemperedMixture, block_size: int
) -> _Lanes:
    """Assign one lane per source. Lanes are never null and sort by source name, nulls last."""
    lane_expr = "nvl(concat('0', source), '1') AS lane"
    shares = stage(
        weights.resolve(doc_sizes, block_size).selectExpr(lane_expr, "share")
    )
    period = shares.agg(F.sum("share")).first()[0] or 1
    return _Lanes(
        doc_sizes.selectExpr("*", lane_expr),
        shares,
        long_period_slots(shares, period),
        period,
    )


def _listed_lanes(doc_sizes: DataFrame, mixture: Mixture) -> _Lanes:
    """Assign one lane per listed source, plus one shared by all unlisted sources."""
    spark = doc_sizes.sparkSession
    names = sorted(mixture.shares, key=lambda name: (name is None, name))
    block_counts = [*(mixture.shares[name] for name in names), mixture.pool_share]
    exploded = F.posexplode(F.lit(block_counts)).alias("lane", "share")
    shares = stage(spark.range(1, numPartitions=1).select(exploded))
    slots = stage(period_slots(spark, block_counts))
    return _Lanes(_with_lane(doc_sizes, names), shares, slots, mixture.period)


def _with_lane(df: DataFrame, names: list[str | None]) -> DataFrame:
    """Add ``lane``, the source's index in ``names``. Unlisted sources get ``len(names)``."""
    exploded = F.posexplode(F.lit(names).cast("array<string>")).alias("lane", "name")
    lane_lookup = F.broadcast(
        df.sparkSession.range(1, numPartitions=1).select(exploded)
    )
    joined = df.join(lane_lookup, F.col("source").eqNullSafe(F.col("name")), "left")
    return joined.withColumn("lane", F.coalesce("lane", F.lit(len(names)))).drop("name")
