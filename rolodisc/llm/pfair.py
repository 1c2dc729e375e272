"""Compute one period of a Pfair schedule, assigning a ``step`` to each (``lane``, ``turn``) block.

``turn`` is a block's index within its lane, and ``share`` is the lane's number of steps per period.
Every block is scheduled in the interval [release time, deadline), which keeps each lane less than
one block from its proportional allocation in every prefix of the schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.operators.joins import repartition_for_fanout
from rolodisc.operators.ordering import assign_keys
from rolodisc.sources.scratch import stage_and_count

# Initial steps per segment. This only partitions the work; it does not limit lanes or shares.
SEGMENT_STEPS = 1024
_GOLDEN_RATIO = 0.6180339887498949


def period_slots(spark: SparkSession, shares: list[int]) -> DataFrame:
    """Schedule a short period as a single segment. A lane is an index into ``shares``."""
    exploded_shares = F.posexplode(F.lit(shares).cast("array<bigint>")).alias(
        "lane", "share"
    )
    lanes = spark.range(1, numPartitions=1).select(exploded_shares).filter("share > 0")
    runs = lanes.selectExpr(
        "*", "0 AS stretch", "0L AS start", "0L AS turn", "share AS turns"
    )
    return _earliest_deadline_first(runs, sum(shares)).drop("share")


def long_period_slots(
    lanes: DataFrame, period: int, width: int = SEGMENT_STEPS
) -> DataFrame:
    """Schedule any number of (``lane``, ``share``) rows whose shares sum to ``period``.

    Blocks are sorted into segments (the ``stretch`` column) of ``width`` steps, and each segment is
    scheduled earliest deadline first (EDF). A block near a boundary can land in the wrong segment
    and violate its release time or deadline. Segments with violations are rescheduled with double
    the width and shifted boundaries until none remain. This terminates because EDF over a full
    period never produces a violation.
    """
    is_violation = f"step < {release_time_expr('turn', period)} OR step >= {deadline_expr('turn', period)}"

    def assign_segments(blocks: DataFrame, width: int) -> DataFrame:
        return blocks.selectExpr("*", f"(step + {width // 3}) DIV {width} AS stretch")

    def schedule_segments(blocks: DataFrame) -> DataFrame:
        runs = (
            repartition_for_fanout(blocks, "stretch")
            .groupBy("stretch", "lane", "share")
            .agg(
                *map(
                    F.expr,
                    ["min(step) AS start", "min(turn) AS turn", "count(*) AS turns"],
                )
            )
        )
        return _earliest_deadline_first(runs, period)

    segmented = assign_segments(_assign_provisional_steps(lanes), width)
    slots, violation_count = stage_and_count(schedule_segments(segmented), is_violation)
    while violation_count:
        width *= 2
        segmented = assign_segments(slots, width)
        invalid_segments = segmented.filter(is_violation).select("stretch").distinct()
        valid_slots = segmented.join(invalid_segments, "stretch", "left_anti").drop(
            "stretch"
        )
        rescheduled = schedule_segments(
            segmented.join(invalid_segments, "stretch", "left_semi")
        )
        slots, violation_count = stage_and_count(
            valid_slots.unionByName(rescheduled), is_violation
        )
    return slots.drop("share")


def release_time_expr(block: str, period: int, share: str = "share") -> str:
    """Return SQL for floor(block / weight), using a decimal product to avoid 64-bit overflow."""
    return f"(CAST({block} AS decimal(19)) * {period} DIV {share})"


def deadline_expr(block: str, period: int, share: str = "share") -> str:
    """Return SQL for ceil((block + 1) / weight)."""
    return f"((CAST({block} + 1 AS decimal(19)) * {period} + {share} - 1) DIV {share})"


def _assign_provisional_steps(lanes: DataFrame) -> DataFrame:
    """Assign a provisional step to every block, evenly spaced within each lane.

    Lanes with similar shares get different phase offsets so that their blocks don't cluster.
    """
    ranked, _ = assign_keys(lanes, "rank", ["share", "lane"])
    phase = f"rank * {_GOLDEN_RATIO}D % 1 AS phase"
    chunk_starts = f"explode(sequence(0L, share - 1, {SEGMENT_STEPS}L)) AS first"
    block_indices = (
        f"explode(sequence(first, least(first + {SEGMENT_STEPS}, share) - 1)) AS turn"
    )
    blocks = (
        repartition_for_fanout(
            ranked.selectExpr("lane", "share", phase, chunk_starts), "lane", "first"
        )
        .selectExpr("lane", "share", "phase", block_indices)
        .selectExpr("lane", "share", "turn", "(turn + phase) / share AS moment")
    )
    return assign_keys(blocks, "step", ["moment", "lane", "turn"], start_after=-1)[0]


def _earliest_deadline_first(runs: DataFrame, period: int) -> DataFrame:
    """Schedule ``turns`` blocks per lane in each segment, from the segment's minimum ``start``.

    The aggregate over the steps tracks each lane's next block, starting at ``turn``. If no block
    has been released yet, it selects the one with the earliest release time.
    """

    def head_expr(run: str, block_index: str) -> str:
        return f"""if({block_index} < {run}.turn + {run}.turns,
                      struct({release_time_expr(block_index, period, f"{run}.share")} AS release,
                             {deadline_expr(block_index, period, f"{run}.share")} AS deadline,
                             {block_index} AS turn),
                      NULL)"""

    earliest_block = """
        array_min(transform(state.heads, (head, at) -> if(head IS NULL, NULL,
            struct(greatest(head.release, step) AS ready, head.deadline AS deadline,
                   at AS at, head.turn AS turn))))"""
    next_head = head_expr("runs[at]", "(pick.turn + 1)")
    next_state = f"""
        struct(transform(state.heads, (head, at) -> if(at = pick.at, {next_head}, head)) AS heads,
               array_append(state.picks, struct(pick.at AS at, pick.turn AS turn)) AS picks)"""
    scheduled_blocks = f"""
        aggregate(
            sequence(start, start + steps - 1),
            struct(transform(runs, run -> {head_expr("run", "run.turn")}) AS heads,
                   CAST(array() AS array<struct<at: int, turn: bigint>>) AS picks),
            (state, step) -> transform(array({earliest_block}), pick -> {next_state})[0]
        ).picks"""
    sorted_runs = "sort_array(collect_list(struct(lane, share, turn, turns))) AS runs"
    return (
        runs.groupBy("stretch")
        .agg(*map(F.expr, [sorted_runs, "min(start) AS start", "sum(turns) AS steps"]))
        .selectExpr(f"""inline(transform({scheduled_blocks}, (pick, taken) -> struct(
                start + taken AS step, runs[pick.at].lane AS lane,
                pick.turn AS turn, runs[pick.at].share AS share)))""")
    )
