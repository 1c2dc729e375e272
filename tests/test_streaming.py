"""Test that streaming results are independent of batch boundaries, arrival order and restarts."""

from random import Random
from shutil import copytree, ignore_patterns

import pytest

from rolodisc.jobs import all_jobs
from rolodisc.sources.warehouse import Warehouse
from rolodisc.streaming import directory, feed, runner, traffic
from tests.one_at_a_time import ReferenceDirectory
from tests.support import (
    Stop,
    assert_matches_sql,
    assert_rows,
    timestamp_at,
    make_new_client_requests,
    make_feed_line,
    read_tables,
    make_request,
    crash_at_commit,
    write_table,
)

LOG_BY_JOB = {
    "stream_request_archive": "directory_requests",
    "stream_request_counts": "directory_requests",
    "stream_client_sessions": "directory_requests",
    "stream_phone_book": "directory_requests",
    "stream_feed_validation": "catalog_feed",
    "stream_album_average_duration": "catalog_feed",
    "stream_track_album_match": "catalog_feed",
}


class StreamSourceFolder:
    """A streaming source folder whose log table starts empty and receives one file at a time."""

    def __init__(self, folder, tables, log_table):
        self.folder = folder
        self.log = log_table
        self.files = 0
        (folder / f"{log_table}.parquet").mkdir(parents=True)
        for name in set(tables) - {log_table}:
            write_table(folder / f"{name}.parquet", name, tables[name])

    def deliver(self, rows):
        self.files += 1
        write_table(
            self.folder / f"{self.log}.parquet" / f"{self.files}.parquet",
            self.log,
            rows,
        )


@pytest.mark.parametrize("name", LOG_BY_JOB)
def test_out_of_order_batches_and_restarts_do_not_change_results(
    spark, awkward_dir, tmp_path, name
):
    job = all_jobs()[name]
    tables = read_tables(awkward_dir)
    source = StreamSourceFolder(tmp_path / "in", tables, LOG_BY_JOB[name])
    rows = tables[LOG_BY_JOB[name]]
    Random(7).shuffle(rows)

    job(spark, source.folder, tmp_path / "out").count()
    source.deliver(rows[0::3])
    job(spark, source.folder, tmp_path / "out")
    source.deliver(rows[1::3])
    source.deliver(rows[2::3] + rows[:60])
    result_df = job(spark, source.folder, tmp_path / "out", files_per_batch=1)
    assert_matches_sql(result_df, awkward_dir, name)


def test_edits_apply_in_order_of_arrival(spark, data_dir):
    tables = read_tables(data_dir)
    expected = ReferenceDirectory(tables)
    expected.run(tables["directory_requests"], order=["received_at", "request_id"])
    assert_rows(directory.stream_directory_apply(spark, data_dir), expected.listing())


def test_edits_and_keys_do_not_depend_on_batch_boundaries(spark, awkward_dir, tmp_path):
    tables = read_tables(awkward_dir)
    source = StreamSourceFolder(tmp_path / "in", tables, "directory_requests")
    first_new_client_id = ReferenceDirectory(tables).last_client + 1
    premature_delete = make_request(
        10**7, "delete_client", first_new_client_id, received_at=timestamp_at(days=9)
    )
    rows = [*tables["directory_requests"], premature_delete]
    rows.sort(key=lambda row: (row["received_at"], row["request_id"]))
    for batch in (rows[:150], rows[140:300], rows[:20] + rows[300:]):
        source.deliver(batch)
        result_df = directory.stream_directory_apply(
            spark, source.folder, tmp_path / "out"
        )

    expected = ReferenceDirectory(tables).run(rows, order=["received_at", "request_id"])
    assert_rows(result_df, expected.listing())
    snapshot = Warehouse(spark, tmp_path / "out").latest()
    assert_rows(snapshot["phones"], expected.tables()["phones"])
    assert snapshot["request_outcomes"].count() == len(expected.outcomes)


def test_later_batches_cannot_modify_client_added_by_stream(spark, tmp_path):
    initial_tables = {"directory_clients": [(7, "Bo", "Ng", None)], "phones": []}
    source = StreamSourceFolder(tmp_path / "in", initial_tables, "directory_requests")
    add_request, *later_requests = make_new_client_requests(8)
    for batch in ([add_request], later_requests):
        source.deliver(batch)
        directory.stream_directory_apply(spark, source.folder, tmp_path / "out")
    snapshot = Warehouse(spark, tmp_path / "out").latest()
    assert snapshot["request_outcomes"].filter("status = 'applied'").count() == 1
    assert_rows(
        snapshot["directory_clients"], [(7, "Bo", "Ng", None), (8, "Ann", "Lee", None)]
    )
    assert_rows(snapshot["phones"], [(1, 8, "555")])


@pytest.mark.parametrize("name", ["stream_request_counts", "stream_client_sessions"])
@pytest.mark.parametrize("published", [False, True])
def test_retried_batch_is_counted_exactly_once(
    spark, awkward_dir, tmp_path, name, published
):
    job = all_jobs()[name]
    tables = read_tables(awkward_dir)
    source = StreamSourceFolder(tmp_path / "in", tables, "directory_requests")
    source.deliver(tables["directory_requests"][:250])
    with crash_at_commit(1, published), pytest.raises(Exception, match=Stop.__name__):
        job(spark, source.folder, tmp_path / "out")
    source.deliver(tables["directory_requests"][200:])
    assert_matches_sql(job(spark, source.folder, tmp_path / "out"), awkward_dir, name)


def test_new_rows_are_processed_after_checkpoint_loss(spark, awkward_dir, tmp_path):
    rows = read_tables(awkward_dir)["directory_requests"]
    source = StreamSourceFolder(tmp_path / "in", {}, "directory_requests")
    source.deliver(rows[:250])
    traffic.stream_client_sessions(spark, source.folder, tmp_path / "out")

    copytree(
        tmp_path / "out", tmp_path / "restored", ignore=ignore_patterns("_checkpoints")
    )
    source.deliver(rows[250:])
    sessions_df = traffic.stream_client_sessions(
        spark, source.folder, tmp_path / "restored"
    )
    assert_matches_sql(sessions_df, awkward_dir, "stream_client_sessions")


def test_late_request_merges_two_sessions(spark, tmp_path):
    source = StreamSourceFolder(tmp_path / "in", {}, "directory_requests")
    event_times = [timestamp_at(0), timestamp_at(60), timestamp_at(90, seconds=1)]
    source.deliver(
        [
            make_request(n, "add_phone", 1, sent_at=ts)
            for n, ts in enumerate(event_times)
        ]
    )
    assert (
        traffic.stream_client_sessions(spark, source.folder, tmp_path / "out").count()
        == 3
    )

    source.deliver(
        [
            make_request(
                9,
                "add_phone",
                1,
                sent_at=timestamp_at(30),
                received_at=timestamp_at(days=30),
            )
        ]
    )
    assert_rows(
        traffic.stream_client_sessions(spark, source.folder, tmp_path / "out"),
        [
            (1, timestamp_at(0), timestamp_at(60), 3),
            (1, event_times[2], event_times[2], 1),
        ],
    )


def test_late_album_line_matches_tracks_within_one_hour(spark, tmp_path):
    source = StreamSourceFolder(tmp_path / "in", {"albums": []}, "catalog_feed")
    event_times = [
        timestamp_at(40, seconds=-1),
        timestamp_at(40),
        timestamp_at(160),
        timestamp_at(160, seconds=1),
    ]
    source.deliver(
        [
            make_feed_line(n, n, "tracks", album_id=5, sent_at=ts)
            for n, ts in enumerate(event_times)
        ]
    )
    feed.stream_track_album_match(spark, source.folder, tmp_path / "out")

    source.deliver(
        [
            make_feed_line(n, n, "albums", album_id=5, sent_at=timestamp_at(100))
            for n in (21, 20)
        ]
    )
    matches_df = feed.stream_track_album_match(spark, source.folder, tmp_path / "out")
    assert_rows(
        matches_df.select("line_id", "album_line_id"), enumerate([None, 20, 20, None])
    )


def test_archive_partitions_by_date_and_preserves_session_config(
    spark, make_tables, tmp_path
):
    requests = [
        make_request(1, "x"),
        make_request(2, "x", sent_at=None, received_at=timestamp_at(days=1)),
    ]
    traffic.stream_request_archive(
        spark, make_tables(directory_requests=requests).folder, tmp_path
    )
    partitions = {
        folder.name for folder in (tmp_path / "request_archive").glob("sent_date=*")
    }
    assert partitions == {"sent_date=2025-02-01", "sent_date=2025-02-02"}
    assert all(
        spark.conf.get(setting, None) is None for setting in runner.STATE_STORE_SETTINGS
    )
