"""Batch directory edits produce the same results as applying the requests sequentially.

All names, addresses and numbers in these tests are synthetic.
"""

import re

import pytest
from pyspark.sql import DataFrameWriter

from rolodisc.jobs import expected_sql
from rolodisc.operators import integrity
from rolodisc.operators.directory import edits, listing, merging, search, sign_ups
from rolodisc.operators.directory.outcomes import judge_edits
from rolodisc.operators.joins import union_all
from rolodisc.plans import directory_edits
from rolodisc.schema import DIRECTORY
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse
from tests import awkward
from tests.one_at_a_time import ReferenceDirectory
from tests.support import (
    assert_rows,
    make_new_client_requests,
    get_physical_plan,
    read_tables,
    make_request,
    collect_rows,
    run_sql,
    write_table,
    write_tables,
)

OUTCOME_COLUMNS = ["request_id", "request_type", "status", "reason", "rows_affected"]


def assert_same_directory(tables, expected):
    for name, rows in expected.tables().items():
        assert_rows(tables[name], rows)
    assert_rows(tables["request_outcomes"].select(OUTCOME_COLUMNS), expected.outcomes)


def test_directory_replay_is_idempotent(spark, data_dir, tmp_path):
    tables = read_tables(data_dir)
    expected = ReferenceDirectory(tables).run(tables["directory_requests"])

    assert_rows(
        directory_edits.directory_replay(spark, data_dir, tmp_path), expected.listing()
    )
    published = Warehouse(spark, tmp_path).latest()
    assert_same_directory(published, expected)

    assert_rows(
        directory_edits.directory_replay(spark, data_dir, tmp_path), expected.listing()
    )
    assert Warehouse(spark, tmp_path).latest().version == published.version


@pytest.mark.parametrize(
    "kind",
    ["add_client", "add_phone", "change_client", "delete_phone", "delete_client"],
)
def test_each_request_type_matches_reference(spark, awkward_dir, tmp_path, kind):
    tables = read_tables(awkward_dir)
    getattr(directory_edits, f"{kind}s")(spark, awkward_dir, tmp_path)
    expected = ReferenceDirectory(tables).run(tables["directory_requests"], [kind])
    assert_same_directory(Warehouse(spark, tmp_path).latest(), expected)


def test_changes_are_counted_per_client(spark, data_dir):
    tables = read_tables(data_dir)
    expected = ReferenceDirectory(tables).run(
        tables["directory_requests"], ["change_client"]
    )
    client_by_request = {
        row["request_id"]: row["client_id"] for row in tables["directory_requests"]
    }
    statuses = [
        (client_by_request[outcome[0]], outcome[2]) for outcome in expected.outcomes
    ]
    rows = [
        (
            *client.values(),
            statuses.count((key, "applied")),
            statuses.count((key, "rejected")),
        )
        for key, client in expected.clients.items()
    ]
    assert_rows(directory_edits.change_clients(spark, data_dir), rows)


def test_dry_run_and_history_match_reference(spark, data_dir):
    tables = read_tables(data_dir)
    expected = ReferenceDirectory(tables).run(tables["directory_requests"])
    assert_rows(directory_edits.mutation_outcomes(spark, data_dir), expected.outcomes)
    assert_rows(directory_edits.client_history(spark, data_dir), expected.history())


def test_session_runs_stages_in_order(spark, data_dir, tmp_path, tmp_path_factory):
    tables = read_tables(data_dir)
    requests = tables["directory_requests"]
    expected = ReferenceDirectory(tables)
    totals = []
    listings = {}
    for stage, kind in enumerate(directory_edits.SESSION_STAGES, start=1):
        if kind == "find_client":
            state_dir = write_tables(
                tmp_path_factory.mktemp("state"), {**tables, **expected.tables()}
            )
            matches = run_sql(state_dir, expected_sql()["find_clients_batch"])
            matched_ids = matches["request_id"].to_pylist()
            search_ids = {
                row["request_id"] for row in requests if row["request_type"] == kind
            }
            row_counts = [matched_ids.count(search_id) for search_id in search_ids]
        else:
            expected.run(requests, [kind])
            row_counts = [
                outcome[-1] for outcome in expected.outcomes if outcome[1] == kind
            ]
        sizes = map(len, expected.tables().values())
        totals.append(
            (
                stage,
                kind,
                len(row_counts),
                sum(map(bool, row_counts)),
                sum(row_counts),
                *sizes,
            )
        )
        listings[kind] = expected.nested_listing()

    assert (
        collect_rows(directory_edits.directory_session(spark, data_dir, tmp_path))
        == totals
    )
    published = Warehouse(spark, tmp_path).latest()
    assert_same_directory(published, expected)
    assert_rows(published["search_results"], matches)
    for kind in directory_edits.LISTED_STAGES:
        assert_rows(published[f"listing_after_{kind}"], listings[kind])


def test_session_runs_without_existing_directory_tables(spark, tmp_path):
    sign_up = make_request(
        1, "add_client", first_name="Ann", last_name="Lee", phones=["555 0101"]
    )
    requests = [
        sign_up,
        make_request(2, "find_client", phone="0101"),
        make_request(3, "delete_client", 1),
    ]
    write_table(tmp_path / "directory_requests.parquet", "directory_requests", requests)
    totals = collect_rows(directory_edits.directory_session(spark, tmp_path))
    assert totals[-2:] == [
        (5, "find_client", 1, 1, 1, 1, 1),
        (6, "delete_client", 1, 0, 0, 1, 1),
    ]


def test_session_counts_reuse_exchanges_and_include_nulls_and_duplicates(
    spark, make_tables
):
    client = (1, "Ann", "Lee", None)
    search_request = make_request(1, "find_client", first_name="ann", phone="55")
    source = make_tables(
        directory_clients=[client, client, (None, "Ann", None, None)],
        phones=[(1, 1, "5555"), (1, 1, "5555"), (2, None, "555"), (3, 1, None)],
        directory_requests=[
            search_request,
            search_request,
            make_request(2, "find_client", last_name=""),
        ],
    )
    totals_df = directory_edits.directory_session(spark, source.folder)
    rows = collect_rows(totals_df.collect())
    assert rows[4] == (5, "find_client", 2, 1, 1, 3, 4)
    assert [row[-2:] for row in rows] == [(3, 4)] * 6
    assert len(re.findall(r"\(\d+\) ReusedExchange", get_physical_plan(totals_df))) >= 5


def test_search_does_not_materialize_substrings_shared_by_all_clients(
    spark, make_tables, monkeypatch
):
    source = make_tables(
        directory_clients=[
            (n, "Ann", "Lee", f"user{n}@example.test") for n in range(100)
        ],
        directory_requests=[
            make_request(1, "find_client", email="user42@example.test")
        ],
    )
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    matches_df = search.find_clients_batch(source, source["directory_requests"])
    assert_rows(matches_df.select("request_id", "client_id"), [(1, 42)])
    assert max(row_counts) < 100


def test_edits_do_not_affect_clients_added_in_same_session(
    spark, make_tables, tmp_path
):
    existing = [(7, "Bo", "Ng", None)]
    source = make_tables(
        directory_clients=existing, directory_requests=make_new_client_requests(8)
    )
    totals = collect_rows(
        directory_edits.directory_session(spark, source.folder, tmp_path)
    )
    assert [row[3] for row in totals] == [1, 0, 0, 0, 0, 0]
    published = Warehouse(spark, tmp_path).latest()
    assert_rows(published["directory_clients"], [*existing, (8, "Ann", "Lee", None)])
    assert_rows(published["phones"], [(1, 8, "555")])


@pytest.mark.parametrize("seed", [2, 3])
def test_distributed_edits_resolve_dense_conflicts(spark, as_if_large, tmp_path, seed):
    folder = write_tables(tmp_path, awkward.tables(seed))
    tables = read_tables(folder)
    source = TableFolder(spark, folder)
    expected = ReferenceDirectory(tables).run(tables["directory_requests"])
    changes = edits.apply_edits(source, source["directory_requests"])
    assert_same_directory(changes.applied_to(source), expected)


def test_client_history_spanning_all_partitions_matches_reference(
    spark, as_if_large, make_tables
):
    updates = [
        make_request(n, "change_client", 1, last_name=f"Lee {n // 3}")
        for n in range(200)
    ]
    for update in updates[::40]:
        update["first_name"] = f"Ann {update['request_id'] // 80}"
    source = make_tables(
        directory_clients=[(1, "Ann", "Lee", None)],
        directory_requests=[*updates, make_request(190_000, "delete_client", 1)],
    )
    tables = read_tables(source.folder)
    expected = ReferenceDirectory(tables).run(tables["directory_requests"]).history()
    assert_rows(directory_edits.client_history(spark, source.folder), expected)


@pytest.mark.parametrize(
    ("first_choice", "status"), [("free@x.test", "applied"), ("39@x.test", "rejected")]
)
def test_chained_email_updates_depend_on_first_outcome(
    as_if_large, make_tables, first_choice, status
):
    new_emails = [first_choice, *(f"{n}@x.test" for n in range(39))]
    source = make_tables(
        directory_clients=[(n, "Ann", "Lee", f"{n}@x.test") for n in range(40)],
        directory_requests=[
            make_request(n, "change_client", n, email=e)
            for n, e in enumerate(new_emails)
        ],
    )
    outcomes_df = judge_edits(source, source["directory_requests"])
    assert collect_rows(outcomes_df.select("status")) == [(status,)] * 40


def test_edit_batches_build_directory_incrementally(spark, make_tables):
    def apply_requests(*requests):
        changes = edits.apply_edits(
            tables,
            make_tables(directory_requests=requests)["directory_requests"],
            {row["request_type"] for row in requests},
            last_keys,
        )
        last_keys.update(changes.last_keys)
        tables.update(changes.applied_to(tables))

    def get_phones_by_client():
        return dict(
            collect_rows(listing.clients_with_phones(tables).select("id", "phones"))
        )

    tables, last_keys = dict(make_tables()), {}
    apply_requests(
        make_request(
            1,
            "add_client",
            first_name="Ada",
            last_name="Орлова",
            phones=["+1 01", "+1 02"],
        ),
        make_request(
            2, "add_client", first_name="Bo", last_name="Lind", phones=["+1 03"]
        ),
        make_request(
            3, "add_client", first_name="Cy", last_name="Moss", email="cy@x.test"
        ),
    )
    assert get_phones_by_client() == {1: ["+1 01", "+1 02"], 2: ["+1 03"], 3: []}

    apply_requests(
        make_request(4, "add_phone", 3, phone="+1 04"),
        make_request(5, "change_client", 1, email="ada@x.test", last_name=""),
        make_request(6, "delete_phone", 1, phone="+1 02"),
    )
    assert get_phones_by_client() == {1: ["+1 01"], 2: ["+1 03"], 3: ["+1 04"]}
    assert collect_rows(search.find_clients(tables, last_name="ОРЛ")) == [
        (1, "Ada", "Орлова", "ada@x.test")
    ]
    assert collect_rows(search.find_clients(tables, phone="+1 03")) == [
        (2, "Bo", "Lind", None)
    ]

    apply_requests(make_request(7, "delete_client", 3))
    apply_requests(
        make_request(
            8,
            "add_client",
            first_name="Di",
            last_name="Ng",
            email="cy@x.test",
            phones=[""],
        )
    )
    assert_rows(tables["phones"], [(1, 1, "+1 01"), (3, 2, "+1 03"), (5, 4, "")])


def test_incremental_run_applies_only_new_requests(spark, make_tables, tmp_path):
    old_request, new_request = (
        make_request(n, "add_phone", 1, phone=f"555 010{n}") for n in (1, 2)
    )
    for requests in ([old_request], [old_request, new_request]):
        source = make_tables(
            directory_clients=[(1, "Ann", "Lee", None)], directory_requests=requests
        )
        directory_edits.add_phones(spark, source.folder, tmp_path)
    phones_df = Warehouse(spark, tmp_path).latest()["phones"]
    assert_rows(phones_df, [(1, 1, "555 0101"), (2, 1, "555 0102")])


def test_reserved_keys_are_never_reused(spark, make_tables, tmp_path):
    for request_ids in ([30, 10], [30, 5]):
        source = make_tables(
            directory_clients=[(7, "Ann", "Lee", None)],
            directory_requests=[make_request(n, "add_client") for n in request_ids],
        )
        reserved_df = directory_edits.assign_keys(spark, source.folder, tmp_path)
    assert_rows(reserved_df, [(10, 8), (30, 9), (5, 10)])


def test_upsert_by_email_is_idempotent(spark, awkward_dir, tmp_path):
    upserted = directory_edits.clients_upsert_by_email(
        spark, awkward_dir, tmp_path
    ).toArrow()
    source = TableFolder(spark, awkward_dir)
    published = Warehouse(spark, tmp_path).latest()
    phones_added = sum(upserted["phones_added"].to_pylist())
    assert published["phones"].count() == source["phones"].count() + phones_added
    clients = upserted.select(["client_id", "first_name", "last_name", "email"])
    assert set(collect_rows(clients)) <= set(
        collect_rows(published["directory_clients"])
    )

    rerun_changes = sign_ups.upsert_by_email(
        published, source["directory_requests"], published.last_keys
    )
    for name in ("directory_clients", "phones"):
        assert_rows(rerun_changes.result(published, name), published[name])


def test_client_merge_reassigns_phones_and_fills_missing_email(spark, make_tables):
    source = make_tables(
        directory_clients=[
            (1, "Ann", "Lee", None),
            (2, "ANN", "Lee", "old@x.test"),
            (3, "Ann", "Le", "new@x.test"),
            (4, "Bo", "Ng", "bo@x.test"),
            (5, "Bo", "NG", "BO@x.test"),
        ],
        phones=[(10, 1, "555"), (11, 3, "555"), (12, 5, "")],
    )
    mapping_df = spark.sql("VALUES (1L, 1L), (2, 1), (3, 1), (4, 4), (5, 4)")
    merged = merging.merge_clients(
        source, mapping_df.toDF("client_id", "person_id")
    ).applied_to(source)
    expected_clients = [(1, "Ann", "Lee", "old@x.test"), (4, "Bo", "Ng", "bo@x.test")]
    assert_rows(merged["directory_clients"], expected_clients)
    assert_rows(merged["phones"], [(10, 1, "555"), (11, 1, "555"), (12, 4, "")])


def test_client_merge_preserves_phones_and_satisfies_constraints(
    spark, test_data, tmp_path
):
    source = TableFolder(spark, test_data / "sf0.01")
    removed_df = directory_edits.merge_duplicate_clients(spark, source.folder, tmp_path)
    assert_rows(
        directory_edits.merge_duplicate_clients(spark, source.folder, tmp_path),
        removed_df,
    )

    merged = Warehouse(spark, tmp_path).latest()
    removed_counts = [
        source[spec.name].count() - merged[spec.name].count() for spec in DIRECTORY
    ]
    assert removed_counts == [removed_df.count(), 0] and removed_counts[0] > 0
    lines_df = union_all(
        integrity.as_lines(merged[spec.name], spec) for spec in DIRECTORY
    )
    assert integrity.find_violations(lines_df, DIRECTORY).isEmpty()
