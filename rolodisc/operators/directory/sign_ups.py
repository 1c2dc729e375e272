"""Upsert sign-ups by email address."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.operators.directory.edits import keys_in_use
from rolodisc.operators.directory.requests import (
    CLIENT_VALUE_COLUMNS,
    of_types,
    parse_edits,
)
from rolodisc.operators.joins import skew_join
from rolodisc.operators.ordering import assign_keys
from rolodisc.schema import CLIENTS, PHONES, Tables
from rolodisc.session import run_in_parallel
from rolodisc.sources.scratch import stage


def upsert_by_email(
    tables: Tables, requests: DataFrame, last_keys: Mapping[str, int] | None = None
) -> Changes:
    """Upsert 'add_client' requests, updating the existing client on an email conflict.

    The latest request per email sets the names, and new phone numbers from all of its requests are
    added. One row per email is appended to ``email_upserts``. Requests that are invalid or have a
    blank email are appended to ``skipped_requests``.
    """
    skip_reason_expr = (
        "if(coalesce(trim(email), '') = '', 'no_email', verdict) AS reason"
    )
    sign_ups = parse_edits(of_types(requests, "add_client"))
    sign_ups = stage(
        sign_ups.selectExpr(
            "request_id", *CLIENT_VALUE_COLUMNS, "phones", skip_reason_expr
        )
    )
    valid_sign_ups = sign_ups.filter("reason IS NULL")
    by_email, max_keys = run_in_parallel(
        requests.sparkSession,
        [
            lambda: stage(_aggregate_by_email(tables[CLIENTS.name], valid_sign_ups)),
            partial(keys_in_use, tables, {"add_client"}, last_keys),
        ],
    )
    updates = by_email.filter("outcome = 'updated'")
    inserts = by_email.filter("outcome = 'inserted'")
    new_clients, max_keys[CLIENTS.name] = assign_keys(
        inserts, "client_id", ["first_id"], max_keys[CLIENTS.name]
    )
    upserts = updates.unionByName(new_clients)

    requested_phones = _offered_numbers(valid_sign_ups).join(
        upserts.select("email", "client_id"), "email"
    )
    existing_phones = skew_join(tables[PHONES.name], updates, "client_id", "left_semi")
    existing_phones = existing_phones.select("client_id", "phone_number").distinct()
    missing_phones = requested_phones.join(
        existing_phones, existing_phones.columns, "left_anti"
    )
    new_phones, max_keys[PHONES.name] = assign_keys(
        missing_phones, "phone_id", ["first_offer"], max_keys[PHONES.name]
    )

    new_phone_counts = new_phones.groupBy("email").agg(
        F.expr("count(*) AS phones_added")
    )
    outcomes = upserts.select(
        "email", "client_id", *CLIENT_VALUE_COLUMNS[:2], "outcome", "request_count"
    )
    return Changes(
        remove={CLIENTS.name: updates.select("client_id")},
        append={
            CLIENTS.name: upserts.select(CLIENTS.columns),
            PHONES.name: new_phones.select(PHONES.columns),
            "skipped_requests": sign_ups.filter("reason IS NOT NULL"),
            "email_upserts": outcomes.join(new_phone_counts, "email", "left").fillna(
                0, ["phones_added"]
            ),
        },
        last_keys=max_keys,
    )


def _aggregate_by_email(clients: DataFrame, valid_sign_ups: DataFrame) -> DataFrame:
    """Return each email's latest names, first request id, request count and lowest matching client id."""
    latest = valid_sign_ups.groupBy("email").agg(
        F.expr("max_by(first_name, request_id) AS first_name"),
        F.expr("max_by(last_name, request_id) AS last_name"),
        F.expr("min(request_id) AS first_id"),
        F.expr("count(*) AS request_count"),
    )
    clients_by_email = clients.join(latest, "email", "left_semi").groupBy("email")
    joined = latest.join(
        clients_by_email.agg(F.expr("min(client_id) AS client_id")), "email", "left"
    )
    return joined.selectExpr(
        "*", "if(client_id IS NULL, 'inserted', 'updated') AS outcome"
    )


def _offered_numbers(valid_sign_ups: DataFrame) -> DataFrame:
    return (
        valid_sign_ups.selectExpr(
            "email", "request_id", "posexplode(phones) AS (position, phone_number)"
        )
        .filter("phone_number != ''")
        .groupBy("email", "phone_number")
        .agg(F.expr("min(struct(request_id, position)) AS first_offer"))
    )
