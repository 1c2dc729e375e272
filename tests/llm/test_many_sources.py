"""Tests that each of many sources gets its own blocks and stays within one block of its target."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from rolodisc.llm.mixing import TemperedMixture, schedule_sources
from rolodisc.llm.pfair import long_period_slots


def assert_proportionate(lane_order, shares):
    """Assert each lane's absolute lag is under one block. It peaks just before and after its slots."""
    period = sum(shares.values())
    block_counts = Counter()
    for slot, lane in enumerate(lane_order):
        assert abs(block_counts[lane] * period - shares[lane] * slot) < period
        block_counts[lane] += 1
        assert abs(block_counts[lane] * period - shares[lane] * (slot + 1)) < period
    assert block_counts == shares


def test_schedules_thousands_of_small_sources_individually(documents):
    shares = {"hot": 2000} | {f"site {n}": 2 for n in range(5000)}
    rows = [
        (n, "x", None, source) for n, source in enumerate(Counter(shares).elements())
    ]
    schedule = schedule_sources(
        documents(rows), TemperedMixture(1), F.lit(1), block_size=1
    ).collect()
    assert_proportionate(
        [row.source for row in sorted(schedule, key=lambda row: row.position)], shares
    )
    for row in schedule:
        assert row.selected and row.weight == pytest.approx(
            shares[row.source] / len(rows)
        )
        assert (
            row.release
            == row.block * len(rows) // shares[row.source]
            <= row.slot
            < row.deadline
        )


def test_reassigns_blocks_placed_in_wrong_slot_range(spark):
    shares = dict(enumerate([300, 170, *range(1, 20), *[1] * 30]))
    lanes_df = spark.createDataFrame(list(shares.items()), "lane int, share bigint")
    slots = sorted(
        long_period_slots(lanes_df, sum(shares.values()), width=12).collect()
    )
    assert [row.step for row in slots] == list(range(sum(shares.values())))
    assert_proportionate([row.lane for row in slots], shares)
