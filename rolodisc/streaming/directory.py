"""Incrementally update the client directory from the request stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.operators.directory.edits import apply_edits
from rolodisc.operators.directory.listing import clients_with_origin
from rolodisc.operators.directory.requests import of_types, parse_edits
from rolodisc.operators.joins import skew_join, union_all
from rolodisc.plans.directory_edits import prepare_directory
from rolodisc.schema import CLIENTS, PHONES, REQUESTS, Tables
from rolodisc.sources.scratch import stage
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Snapshot
from rolodisc.streaming import runner

ENTRY_KEY = ["client_id", "phone_number"]


def stream_directory_apply(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply edit requests in arrival order and return the remaining clients.

    Rows are ordered within each micro-batch, which by default includes all available files. Files
    in different batches must arrive in ``received_at`` order.
    """
    source = TableFolder(spark, data_dir)
    warehouse = runner.open_warehouse(spark, output_dir)
    last_known_client = prepare_directory(warehouse, source, "start edits")

    def apply_batch(tables: Snapshot, batch: DataFrame) -> Changes:
        return apply_edits(
            tables,
            batch,
            last_keys=tables.last_keys,
            order_by=["received_at", "request_id"],
            last_known_client=last_known_client,
        )

    requests = runner.read_log_stream(spark, data_dir, REQUESTS, files_per_batch)
    snapshot = runner.merge_stream(requests, warehouse, "request_outcomes", apply_batch)
    return clients_with_origin(snapshot, snapshot["request_outcomes"])


def stream_phone_book(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``phone_book``: each client's numbers, applying requests in ``request_id`` order."""
    source = TableFolder(spark, data_dir)
    warehouse = runner.open_warehouse(spark, output_dir)
    initial_entries = _entries(source[PHONES.name]).join(
        source[CLIENTS.name], "client_id", "left_semi"
    )
    warehouse.apply(
        "start phone book", lambda _: Changes(replace={"phone_book": initial_entries})
    )
    requests = runner.read_log_stream(spark, data_dir, REQUESTS, files_per_batch)
    requests = of_types(requests, "add_phone", "delete_phone", "delete_client")
    merge_fn = partial(_merge_phone_book, source)
    return runner.merge_stream(requests, warehouse, "phone_book", merge_fn)[
        "phone_book"
    ]


def _merge_phone_book(stored: Tables, tables: Snapshot, batch: DataFrame) -> Changes:
    """Recompute the entries affected by a batch from their full request history.

    An entry counts the rows added after its last delete, or all its rows if it was never deleted.
    The merge is independent of arrival order and idempotent for redelivered requests.
    """
    valid_edits = (
        parse_edits(batch)
        .filter("verdict IS NULL")
        .withColumnRenamed("phone", "phone_number")
    )
    new_requests = valid_edits.join(
        stored[CLIENTS.name].select("client_id"), "client_id"
    )
    new_requests = stage(new_requests.select(*ENTRY_KEY, "request_type", "request_id"))
    history = (
        new_requests.union(tables["phone_requests"])
        if "phone_requests" in tables
        else new_requests
    )

    batch_clients = new_requests.select("client_id").distinct()
    deleted_clients = (
        of_types(history, "delete_client")
        .join(batch_clients, "client_id")
        .select("client_id")
    )
    deleted_clients = stage(deleted_clients.distinct())
    affected_keys = (
        new_requests.select(ENTRY_KEY)
        .dropna()
        .distinct()
        .join(deleted_clients, "client_id", "left_anti")
    )
    deleted_keys = (
        tables["phone_book"].join(deleted_clients, "client_id").select(ENTRY_KEY)
    )

    requests = skew_join(history, affected_keys, ENTRY_KEY, "left_semi")
    last_deletes = of_types(requests, "delete_phone").groupBy(ENTRY_KEY)
    last_deletes = last_deletes.agg(F.expr("max(request_id) AS deleted_by"))
    stored_phones = skew_join(
        stored[PHONES.name].select(ENTRY_KEY), affected_keys, ENTRY_KEY, "left_semi"
    )
    phones = union_all([of_types(requests, "add_phone").distinct(), stored_phones])
    active_phones = skew_join(phones, last_deletes, ENTRY_KEY, "left")
    active_phones = active_phones.filter(
        "deleted_by IS NULL OR request_id > deleted_by"
    )
    return Changes(
        remove={"phone_book": affected_keys.union(deleted_keys)},
        append={"phone_book": _entries(active_phones), "phone_requests": new_requests},
    )


def _entries(phones: DataFrame) -> DataFrame:
    return phones.groupBy(ENTRY_KEY).agg(F.expr("count(*) AS row_count"))
