"""Tests that source mixing is earliest-deadline-first and stays within one block of its weights."""

import random
from collections import Counter
from fractions import Fraction
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from rolodisc.llm.mixing import (
    Mixture,
    TemperedMixture,
    mix_sources,
    period_slots,
    schedule_sources,
)
from tests.support import get_physical_plan, collect_rows


def reference_schedule(shares, num_slots):
    weights = [Fraction(share, sum(shares)) for share in shares]
    block_counts = Counter()
    for slot in range(num_slots):
        _, lane = min(
            (ceil((block_counts[lane] + 1) / weight), lane)
            for lane, weight in enumerate(weights)
            if weight and floor(block_counts[lane] / weight) <= slot
        )
        yield slot, lane, block_counts[lane]
        block_counts[lane] += 1
        assert all(
            abs(block_counts[i] - weight * (slot + 1)) < 1
            for i, weight in enumerate(weights)
        )


def corpus(**counts):
    rng = random.Random(0)
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [
        (n, "x" * rng.randint(1, 60), None, source) for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize(
    "shares", [[1], [5, 0, 3, 2], [90] + [1] * 30, [17, 41, 2, 29, 11, 1]]
)
def test_schedules_period_by_earliest_deadline(spark, shares):
    expected = list(reference_schedule(shares, sum(shares)))
    assert sorted(collect_rows(period_slots(spark, shares))) == expected


def test_repeats_period_until_a_source_is_exhausted(documents, as_if_large):
    df = documents(corpus(a=200, b=31, c=100, unlisted=5))
    mixture = Mixture.of({"a": 0.5, "b": 0.3, "c": 0.2})
    schedule = schedule_sources(df, mixture, size=F.lit(1), block_size=1).collect()
    expected = list(reference_schedule([5, 3, 2], 200))
    end_slot = next(slot for slot, lane, block in expected if (lane, block) == (1, 31))
    selected = sorted(
        (row.slot, "abc".index(row.source), row.block)
        for row in schedule
        if row.selected
    )
    assert selected == expected[:end_slot]
    assert all(row.release <= row.slot < row.deadline for row in schedule if row.weight)
    assert {(row.weight, row.slot) for row in schedule if row.source == "unlisted"} == {
        (0, None)
    }
    assert len(schedule) == 336


def test_character_counts_track_weights_in_every_prefix(documents):
    rows = corpus(hot=900, small=300, rare=40, rarer=40)
    mixture = Mixture({"hot": 3, "small": 4}, pool_share=1)
    mixed_rows = mix_sources(documents(rows), mixture, block_size=100).collect()
    assert (
        mixed_rows
        == mix_sources(documents(rows, partitions=7), mixture, block_size=100).collect()
    )
    assert len(mixed_rows) > 500
    char_counts = Counter()
    for row in mixed_rows:
        char_counts[row.source[0]] += len(row.text)
        for source, weight in {"h": 3 / 8, "s": 4 / 8, "r": 1 / 8}.items():
            assert (
                abs(char_counts[source] - weight * char_counts.total()) < 100 + 2 * 60
            )


def test_mix_has_balanced_partitions_and_no_duplicate_rows(documents):
    rows = corpus(a=400, b=400)
    mixed_df = mix_sources(
        documents(rows + rows[:1] * 400), Mixture({}, pool_share=1), block_size=100
    )
    assert sorted(row.doc_id for row in mixed_df.collect()) == list(range(800))
    partition_sizes = (
        mixed_df.groupBy(F.spark_partition_id()).agg(F.sum(F.length("text"))).collect()
    )
    smallest, *_, largest = sorted(size for _, size in partition_sizes)
    assert len(partition_sizes) == 8 and largest < 1.1 * smallest


def test_mix_stops_at_first_slot_of_empty_source(documents):
    df = documents(corpus(a=20))
    assert (
        mix_sources(df, Mixture({"a": 3, "b": 1}), F.lit(1), block_size=1).count() == 3
    )


def test_tempering_downsamples_only_large_sources(spark):
    sizes = {"hot": 900, None: 80, "tiny": 10, "tinier": 10}
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    assert (
        dict(collect_rows(TemperedMixture(1).resolve(sizes_df, block_size=1))) == sizes
    )
    assert dict(
        collect_rows(TemperedMixture(0).resolve(sizes_df, block_size=1))
    ) == sizes | {"hot": 250}
    block_counts = {"hot": 9, None: 3, "tiny": 1, "tinier": 1}
    assert (
        dict(collect_rows(TemperedMixture(0).resolve(sizes_df, block_size=30)))
        == block_counts
    )


def test_small_sources_are_mixed_fully_and_proportionally_under_skew(documents):
    rows = [*corpus(hot=19_978, small=19, tiny=2), (-1, "x", None, None)]
    schedule = schedule_sources(
        documents(rows), TemperedMixture(1), F.lit(1), block_size=1
    ).collect()
    counts = Counter(row[3] for row in rows)
    assert Counter(row.source for row in schedule if row.selected) == counts
    assert all(
        row.weight == pytest.approx(counts[row.source] / 20_000) for row in schedule
    )
    assert all(row.release <= row.slot < row.deadline for row in schedule)
    assert sorted(row.slot for row in schedule) == list(range(20_000))


def test_keeps_source_much_smaller_than_block_size(documents):
    rows = [*corpus(hot=2000, a=300, b=200), (-1, "x", None, None)]
    source_counts = Counter(
        row.source for row in mix_sources(documents(rows)).collect()
    )
    assert source_counts.pop("hot") < 2000
    assert source_counts == {"a": 300, "b": 200, None: 1}


def test_plan_has_no_python_udfs_or_cartesian_products(documents):
    plan = get_physical_plan(mix_sources(documents(corpus(a=5, b=5))))
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "InArrow", "Cartesian")
    )


@pytest.mark.parametrize(
    "weights", [{}, {"a": 0}, {"a": -1, "b": 2}, {"a": 10_000, "b": 1}]
)
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Mixture.of(weights)
