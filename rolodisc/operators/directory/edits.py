"""Convert edit requests into a change set for the clients and phones tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.operators.directory.outcomes import judge_edits
from rolodisc.operators.directory.requests import (
    CLIENT_VALUE_COLUMNS,
    EDIT_TYPES,
    of_types,
)
from rolodisc.operators.joins import anti_join_large_table, skew_join, union_all
from rolodisc.operators.ordering import draw_keys, get_max_key
from rolodisc.schema import CLIENTS, PHONES, Tables
from rolodisc.session import run_in_parallel
from rolodisc.sources.scratch import stage

# Number of keys allocated to an applied request (as SQL), by table and request type.
KEYS_PER_REQUEST = {
    CLIENTS: {"add_client": "1"},
    PHONES: {"add_client": "size(phones)", "add_phone": "1"},
}


def apply_edits(
    tables: Tables,
    requests: DataFrame,
    types: Collection[str] = EDIT_TYPES,
    last_keys: Mapping[str, int] | None = None,
    order_by: Sequence[str] = ("request_id",),
    last_known_client: int | None = None,
) -> Changes:
    """Apply each request of the given types atomically; see ``judge_edits``.

    New keys are allocated sequentially after ``last_keys``, by default the highest stored keys.
    One row per request is appended to ``request_outcomes``, with its assigned ``client_id`` or
    ``phone_id`` and, for a deleted client, the ``phones_removed`` count. Requests already recorded
    in that table are skipped.
    """
    types, requests = set(types), of_types(requests, *types)
    if "request_outcomes" in tables:
        requests = anti_join_large_table(
            requests, of_types(tables["request_outcomes"], *types), "request_id"
        )
    outcomes, last_keys = run_in_parallel(
        requests.sparkSession,
        [
            partial(judge_edits, tables, requests, types, order_by, last_known_client),
            partial(keys_in_use, tables, types, last_keys),
        ],
    )
    outcomes, last_keys = _give_keys(outcomes, types, last_keys)
    # The boolean literal lets Spark prune the joins for request types that were not selected.
    applied = {
        edit_type: outcomes.filter(
            f"{edit_type in types} AND status = 'applied' AND request_type = '{edit_type}'"
        )
        for edit_type in EDIT_TYPES
    }
    deleted_client_ids = applied["delete_client"].select("client_id")
    new_phones = _new_phones(applied)

    changes = Changes(last_keys=last_keys)
    cascade_candidates = [new_phones]
    if types & {"add_client", "change_client"}:
        changes.append[CLIENTS.name] = _new_client_rows(tables[CLIENTS.name], applied)
    if types & {"change_client", "delete_client"}:
        updated_client_ids = applied["change_client"].select("client_id")
        changes.remove[CLIENTS.name] = updated_client_ids.union(
            deleted_client_ids
        ).distinct()
    if types & {"add_client", "add_phone"}:
        changes.append[PHONES.name] = new_phones.join(
            deleted_client_ids, "client_id", "left_anti"
        )
    if types & {"delete_phone", "delete_client"}:
        deleted_phones = stage(_dropped_phones(tables[PHONES.name], applied))
        changes.remove[PHONES.name] = deleted_phones.select("phone_id")
        cascade_candidates.append(deleted_phones.filter("is_named IS NULL"))
    changes.append["request_outcomes"] = _outcomes(
        outcomes, applied, union_all(cascade_candidates)
    )
    return changes


def keys_in_use(
    tables: Tables, types: set[str], last_keys: Mapping[str, int] | None = None
) -> dict[str, int]:
    """Fill in missing ``last_keys`` for the tables these request types insert into or delete from.

    Recording the high-water mark before rows are deleted prevents key reuse. Client ids found only
    in orphaned phone rows also count as in use; otherwise a new client would inherit those phones.
    """
    max_keys = dict(last_keys or {})
    if CLIENTS.name not in max_keys and types & {"add_client", "delete_client"}:
        clients_and_phones = union_all([tables[CLIENTS.name], tables[PHONES.name]])
        max_keys[CLIENTS.name] = get_max_key(clients_and_phones, "client_id")
    if PHONES.name not in max_keys and types - {"change_client"}:
        max_keys[PHONES.name] = get_max_key(tables[PHONES.name], "phone_id")
    return max_keys


def _give_keys(
    outcomes: DataFrame, types: set[str], last_keys: Mapping[str, int]
) -> tuple[DataFrame, dict[str, int]]:
    """Add ``last_client_id`` and ``last_phone_id``, the highest keys allocated as of each request."""
    sequences, table_by_column = {}, {}
    for spec, key_counts in KEYS_PER_REQUEST.items():
        column = f"last_{spec.key[0]}"
        if types & set(key_counts):
            when_clauses = " ".join(
                f"WHEN '{edit_type}' THEN {count}"
                for edit_type, count in key_counts.items()
            )
            key_count_expr = f"if(status = 'applied', CASE request_type {when_clauses} ELSE 0 END, 0)"
            sequences[column], table_by_column[column] = (
                key_count_expr,
                last_keys[spec.name],
            ), spec.name
        else:
            outcomes = outcomes.withColumn(column, F.expr("bigint(NULL)"))
    keyed_outcomes, max_keys = draw_keys(outcomes, sequences)
    return keyed_outcomes, {
        **last_keys,
        **{table_by_column[column]: key for column, key in max_keys.items()},
    }


def _new_client_rows(clients: DataFrame, applied: Tables) -> DataFrame:
    """Return new clients, plus updated, non-deleted ones with each field's latest non-null value."""
    latest_exprs = [
        f"max_by({name}, nvl2({name}, place, NULL)) AS new_{name}"
        for name in CLIENT_VALUE_COLUMNS
    ]
    updates = (
        applied["change_client"].groupBy("client_id").agg(*map(F.expr, latest_exprs))
    )
    updates = updates.join(applied["delete_client"], "client_id", "left_anti")
    merge_exprs = [
        f"coalesce(new_{name}, {name}) AS {name}" for name in CLIENT_VALUE_COLUMNS
    ]
    updated_clients = clients.join(updates, "client_id").selectExpr(
        "client_id", *merge_exprs
    )
    return updated_clients.union(
        applied["add_client"].select("last_client_id", *CLIENT_VALUE_COLUMNS)
    )


def _new_phones(applied: Tables) -> DataFrame:
    """Return the phone rows to insert, excluding numbers that a later request deletes."""
    new_client_phones = (
        applied["add_client"]
        .selectExpr("*", "posexplode(phones) AS (position, phone_number)")
        .selectExpr(
            "last_phone_id - size(phones) + position + 1 AS phone_id",
            "last_client_id AS client_id",
            "phone_number",
        )
    )
    added_phones = applied["add_phone"].filter("NOT is_undone")
    return new_client_phones.union(
        added_phones.select("last_phone_id", "client_id", "phone")
    )


def _dropped_phones(phones: DataFrame, applied: Tables) -> DataFrame:
    """Return existing phone rows deleted explicitly (``is_named``) or by cascade from a client."""
    phone_deletes = applied["delete_phone"].selectExpr(
        "client_id", "phone phone_number", "true is_named"
    )
    client_deletes = applied["delete_client"].selectExpr(
        "client_id", "true AS is_orphaned"
    )
    return (
        skew_join(
            phones, phone_deletes.distinct(), ["client_id", "phone_number"], "left"
        )
        .join(client_deletes, "client_id", "left")
        .filter("is_named OR is_orphaned")
        .select("phone_id", "client_id", "is_named")
    )


def _outcomes(outcomes: DataFrame, applied: Tables, phones: DataFrame) -> DataFrame:
    """Build ``request_outcomes`` rows with the assigned keys and each deleted client's phone count."""
    phone_counts = phones.groupBy("client_id").count()
    removed_counts = (
        applied["delete_client"]
        .join(phone_counts, "client_id")
        .select("place", "count")
    )
    is_applied = "status = 'applied' AND request_type = '{}'".format
    return outcomes.join(removed_counts, "place", "left").selectExpr(
        "request_id",
        "request_type",
        "status",
        "reason",
        "rows_affected",
        f"if({is_applied('add_client')}, last_client_id, client_id) AS client_id",
        f"if({is_applied('add_phone')}, last_phone_id, NULL) AS phone_id",
        "coalesce(count, 0) AS phones_removed",
        *CLIENT_VALUE_COLUMNS,
        "phone",
        "phones",
    )
