"""Merge duplicate client records that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.operators.joins import skew_join
from rolodisc.schema import CLIENTS, PHONES, Tables
from rolodisc.sources.scratch import stage


def merge_clients(tables: Tables, person_mapping: DataFrame) -> Changes:
    """Merge each ``client_id`` in ``person_mapping`` into its surviving record, ``person_id``.

    The survivor keeps its names, and all phone rows are reassigned to it. A blank email is
    backfilled from the oldest duplicate that has one. Removed records are appended to
    ``client_merges`` with their ``survivor_id``.
    """
    survivor_ids = person_mapping.filter("client_id != person_id").selectExpr(
        "client_id", "person_id survivor_id"
    )
    duplicates = stage(tables[CLIENTS.name].join(survivor_ids, "client_id"))
    fallback_emails = (
        duplicates.filter("trim(email) != ''")
        .groupBy(F.expr("survivor_id AS client_id"))
        .agg(F.expr("min_by(email, client_id) AS email"))
    )
    clients_without_email = (
        tables[CLIENTS.name].filter("coalesce(trim(email), '') = ''").drop("email")
    )
    backfilled_clients = stage(clients_without_email.join(fallback_emails, "client_id"))
    phones_to_reassign = stage(
        skew_join(
            tables[PHONES.name], duplicates.select(survivor_ids.columns), "client_id"
        )
    )
    return Changes(
        remove={
            CLIENTS.name: duplicates.select("client_id").union(
                backfilled_clients.select("client_id")
            ),
            PHONES.name: phones_to_reassign.select("phone_id"),
        },
        append={
            CLIENTS.name: backfilled_clients,
            PHONES.name: phones_to_reassign.selectExpr(
                "phone_id", "survivor_id AS client_id", "phone_number"
            ),
            "client_merges": duplicates,
        },
    )
