"""Hundreds of small conflict groups in one batch are each resolved independently.

All names, addresses and numbers in these tests are synthetic.
"""

from random import Random

import pytest
from pyspark.sql import functions as F

from rolodisc.operators import loading
from rolodisc.operators.conflicts import walk_conflicts, with_conflict_group
from rolodisc.operators.directory.outcomes import judge_edits
from rolodisc.schema import CATALOG
from tests import one_at_a_time
from tests.support import assert_rows, make_feed_line, read_tables, make_request

NUM_SCENARIOS = 300


@pytest.fixture(params=["in many partitions", "in few partitions"], autouse=True)
def layout(request):
    if request.param == "in many partitions":
        request.getfixturevalue("as_if_large")


def test_email_conflicts_match_sequential_reference(make_tables):
    rng = Random(8)
    request_ids = iter(rng.sample(range(10**6), 20 * NUM_SCENARIOS))
    clients, requests = [], []
    for scenario in range(NUM_SCENARIOS):
        client_ids = range(10 * scenario, 10 * scenario + rng.randint(1, 5))
        emails = [None, *(f"{n}@{scenario}.test" for n in range(rng.randint(1, 7)))]
        clients += [
            (client_id, "Ann", "Lee", rng.choice(emails)) for client_id in client_ids
        ]
        kinds = rng.choices(
            ["change_client", "add_client", "delete_client"], [16, 1, 1], k=20
        )
        for step, kind in enumerate(kinds):
            email = rng.choice([*emails, f"own{step}@{scenario}.test"])
            values = {"first_name": "Bo", "last_name": "Ng", "email": email}
            requests.append(
                make_request(next(request_ids), kind, rng.choice(client_ids), **values)
            )
    source = make_tables(directory_clients=clients, directory_requests=requests)

    tables = read_tables(source.folder)
    expected = (
        one_at_a_time.ReferenceDirectory(tables)
        .run(tables["directory_requests"])
        .outcomes
    )
    outcomes_df = judge_edits(source, source["directory_requests"])
    assert_rows(outcomes_df.select(outcomes_df.columns[:5]), expected)


def test_key_and_name_conflicts_match_sequential_reference(make_tables):
    rng = Random(9)
    feed = []
    for statement_id in rng.sample(range(10**6), 24 * NUM_SCENARIOS):
        scenario, spec = rng.randrange(NUM_SCENARIOS), rng.choice(CATALOG)
        for _ in range(rng.randint(1, 2)):
            ids = {
                c: 10 * scenario + rng.randrange(4)
                for c in spec.columns
                if c.endswith("_id")
            }
            values = {
                "name": f"{scenario} {rng.randrange(4)}",
                "title": "",
                "release_year": 2020,
            }
            feed.append(
                make_feed_line(len(feed), statement_id, spec.name, **ids, **values)
            )
    source = make_tables(catalog_feed=feed)

    _, results = one_at_a_time.load(read_tables(source.folder), "statement_id")
    validated_df = loading.judge_lines(
        source, source["catalog_feed"], CATALOG, "statement_id"
    )
    assert_rows(
        validated_df.select("line_id", "reason"),
        [(row["line_id"], reason) for _, _, lines, reason in results for row in lines],
    )


def test_conflict_groups_stay_intact_and_ordered_across_partitions(spark, as_if_large):
    df = spark.range(400).selectExpr(
        "id",
        "id % 40 AS world",
        "id DIV 80 AS party",
        "string((id + 40) DIV 80) AS prize",
    )
    conflicts_df = with_conflict_group(df, ["world", "party"], ["world", "prize"])
    result_df = walk_conflicts(
        conflicts_df,
        ["id"],
        lambda group: [([row[0] for row in group],)],
        "ids array<bigint>",
    )
    assert_rows(
        result_df, [(list(range(scenario, 400, 40)),) for scenario in range(40)]
    )
    assert result_df.select(F.spark_partition_id()).distinct().count() > 4


def test_hot_key_conflicts_are_pruned_before_resolution(make_tables, monkeypatch):
    def walk_conflicts_spy(df, *args):
        row_counts.append(df.count())
        return walk_conflicts(df, *args)

    row_counts = []
    monkeypatch.setattr(loading, "walk_conflicts", walk_conflicts_spy)
    inserts = [(n, key) for n in range(1, 500) for key in (-1, n // 2)]
    feed = [
        make_feed_line(n, stmt_id, "artists", artist_id=key, name="Echo")
        for n, (stmt_id, key) in enumerate(inserts)
    ]
    source = make_tables(catalog_feed=feed)
    validated_df = loading.judge_lines(
        source, source["catalog_feed"], CATALOG, "statement_id"
    )
    assert_rows(
        validated_df.filter("reason IS NULL").select("statement_id"), [(1,), (1,)]
    )
    assert sum(row_counts) == 1


def test_hot_key_conflicts_with_distinct_new_parents_are_pruned(
    make_tables, monkeypatch
):
    def walk_conflicts_spy(df, *args):
        row_counts.append(df.count())
        return walk_conflicts(df, *args)

    row_counts = []
    monkeypatch.setattr(loading, "walk_conflicts", walk_conflicts_spy)
    feed = [
        make_feed_line(n, n, "albums", album_id=n, title="", release_year=2020)
        for n in range(1, 300)
    ]
    feed += [
        make_feed_line(n, n, "tracks", track_id=1, title="", album_id=n - 300)
        for n in range(300, 600)
    ]
    source = make_tables(catalog_feed=feed)
    validated_df = loading.judge_lines(
        source, source["catalog_feed"], CATALOG, "statement_id"
    )
    loaded_df = validated_df.filter("reason IS NULL AND target_table = 'tracks'")
    assert_rows(loaded_df.select("statement_id"), [(301,)])
    assert sum(row_counts) == 1
