"""Test key assignment, running aggregates and joins for correctness and skew handling."""

from itertools import combinations
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rolodisc.jobs import all_jobs
from rolodisc.operators import joins, ordering, reach
from rolodisc.operators.joins import (
    anti_join_large_table,
    pairs_within_groups,
    skew_join,
)
from rolodisc.schema import CATALOG, generations
from tests.support import (
    assert_matches_sql,
    assert_rows,
    max_rows_per_task,
    get_physical_plan,
    collect_rows,
)


@pytest.mark.parametrize("partitions", [1, 13])
def test_keys_are_consecutive_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    ids = [-(2**63), *range(300), *(2**power for power in range(9, 63)), 2**63 - 1]
    df = spark.createDataFrame([(n,) for n in ids], "id bigint").repartition(partitions)
    keyed_df, last_key = ordering.assign_keys(df, "key", ["id"], start_after=2**40)
    assert_rows(keyed_df, [(n, key) for key, n in enumerate(ids, start=2**40 + 1)])
    assert last_key == 2**40 + len(ids)


def test_assign_keys_raises_on_overflow(spark):
    assert (
        ordering.assign_keys(spark.range(2), "key", ["id"], 2**63 - 3)[1] == 2**63 - 1
    )
    with pytest.raises(OverflowError):
        ordering.assign_keys(spark.range(3), "key", ["id"], 2**63 - 3)


def test_running_aggregates_span_range_partitions(spark, as_if_large):
    rng = Random(3)
    rows = [
        (n, rng.choice("aaaaaabbc"), rng.choice([None, *range(99)])) for n in range(400)
    ]
    positioned_df = ordering.with_sort_position(
        spark.createDataFrame(rows, "n int, key string, x int"), ["n"]
    )
    assert (
        positioned_df.select(F.shiftright("place", ordering.POSITION_BITS))
        .distinct()
        .count()
        == 8
    )

    result_df = ordering.with_running_aggregates(
        positioned_df,
        ["key"],
        {"total": ("sum", "x"), "high": ("max", "x")},
        {"low": ("min", "x")},
    )
    expected = []
    for n, key, _ in rows:
        preceding, following = (
            [x for _, row_key, x in frame if row_key == key and x is not None]
            for frame in (rows[:n], rows[n + 1 :])
        )
        expected.append(
            (
                n,
                sum(preceding),
                max(preceding, default=None),
                min(following, default=None),
            )
        )
    assert_rows(result_df.select("n", "total", "high", "low"), expected)


def test_running_aggregates_limit_partition_size_with_hot_key(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    position_expr = f"shiftleft(id div 100, {ordering.POSITION_BITS}) + id AS place"
    df = spark.range(6000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 1000) AS key", position_expr
    )
    aggregates = {"before": {"total": ("sum", "id")}, "after": {"next": ("min", "id")}}
    result_df = ordering.with_running_aggregates(df, ["key"], **aggregates, count=6000)
    assert_rows(result_df, ordering.with_running_aggregates(df, ["key"], **aggregates))
    assert max_rows_per_task(result_df) < 500


@pytest.mark.parametrize("broadcast_keys", [999, 125])
def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_keys)
    filtered_rows = collect_rows(
        joins.prefilter(spark.range(50_000), spark.range(0, 50_000, 50), ["id"], 1000)
    )
    assert sorted(key for (key,) in filtered_rows if key % 50 == 0) == list(
        range(0, 50_000, 50)
    )
    assert len(filtered_rows) < 4000


def test_large_group_pairs_are_unique_and_span_partitions(spark, as_if_large):
    groups = {1: range(40), 2: [7], 3: [-1, 5, 9]}
    rows = [(group, member) for group, members in groups.items() for member in members]
    single_partition_df = spark.createDataFrame(rows, "g int, m int").coalesce(1)
    pairs_df = pairs_within_groups(single_partition_df, "g", "m", block_size=6)
    assert_rows(
        pairs_df, [(g, *pair) for g in groups for pair in combinations(groups[g], 2)]
    )
    assert (
        pairs_df.filter("g = 1").select(F.spark_partition_id()).distinct().count() > 4
    )


def test_skew_join_between_aggregations_splits_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    counts_df = df.groupBy("key").count()
    totals_df = (
        skew_join(df, counts_df, "key")
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("count")))
    )
    assert len(totals_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(totals_df)


def test_anti_join_skips_history_older_than_batch(spark, tmp_path):
    old_path = tmp_path / "old.parquet"
    recent_path = tmp_path / "recent.parquet"
    pq.write_table(pa.table({"id": range(1000)}), old_path)
    pq.write_table(pa.table({"id": range(1000, 2000)}), recent_path)
    # Corrupt the old file's row data so that reading more than its footer would fail.
    original_bytes = old_path.read_bytes()
    old_path.write_bytes(original_bytes[:4] + b"\xff" * 1000 + original_bytes[1004:])
    history_df = spark.read.parquet(str(tmp_path))
    assert_rows(
        anti_join_large_table(spark.range(1998, 2002), history_df, "id"),
        [(2000,), (2001,)],
    )
    assert_rows(anti_join_large_table(spark.range(0), history_df, "id"), [])


@pytest.mark.parametrize(
    "job",
    [
        "artist_discography",
        "artist_influence",
        "compilation_summary",
        "top_compiled_artists_per_year",
    ],
)
def test_counts_are_exact_with_high_fanout_albums(spark, awkward_dir, monkeypatch, job):
    monkeypatch.setattr(reach, "HUB_SIZE", 2)
    assert_matches_sql(all_jobs()[job](spark, awkward_dir), awkward_dir, job)


def test_dependency_levels_order_parent_tables_first():
    assert [{spec.name for spec in level} for level in generations(CATALOG)] == [
        {"artists", "genres", "albums", "compilations"},
        {"artist_genre", "artist_album", "tracks"},
        {"compilation_track"},
    ]
