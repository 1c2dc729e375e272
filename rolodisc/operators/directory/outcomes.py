"""Compute the outcome of each edit request as if the requests ran sequentially.

Client existence and the phone rows matched by a delete follow directly from the request order.
Only email conflicts need to be resolved iteratively.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.directory.emails import refused_claims, refused_sign_ups
from rolodisc.operators.directory.requests import (
    CLIENT_VALUE_COLUMNS,
    EDIT_TYPES,
    of_types,
    parse_edits,
)
from rolodisc.operators.joins import skew_join, union_all
from rolodisc.operators.ordering import (
    BEFORE_ALL,
    with_running_aggregates,
    with_sort_position,
)
from rolodisc.schema import Tables


def judge_edits(
    tables: Tables,
    requests: DataFrame,
    types: Collection[str] = EDIT_TYPES,
    order_by: Sequence[str] = ("request_id",),
    last_known_client: int | None = None,
) -> DataFrame:
    """Return one row per distinct request of the given types, with its values and outcome.

    ``status`` is 'applied', 'noop', 'not_found' or 'rejected'. Rejected requests have a ``reason``
    of 'invalid', 'unknown_client' or 'email_taken'. ``place`` is the sort position by ``order_by``,
    and ``is_undone`` flags an added phone that a later request deletes.

    Callers can only reference client ids they have already received, so requests never match a
    client added in this batch or one with an id above ``last_known_client``.
    """
    requests = of_types(requests, *types)
    edits = parse_edits(requests, keep=order_by)
    is_known = (
        "true" if last_known_client is None else f"client_id <= {last_known_client}"
    )
    if not set(types) <= {"add_client", "delete_phone"}:
        clients = tables["directory_clients"].filter(is_known)
        edits = _reject_missing_clients(edits, requests, clients, order_by)
    edits = with_sort_position(edits, order_by)

    pending_edits = edits.filter("verdict IS NULL")
    default_effect_exprs = [
        "false AS is_refused",
        "false AS is_undone",
        "0L AS rows_removed",
    ]
    effects = [edits.selectExpr("place", *default_effect_exprs).filter("false")]
    if {"add_client", "change_client"} & set(types):
        can_release_emails = {"change_client", "delete_client"} & set(types)
        find_email_conflicts = (
            refused_claims if can_release_emails else refused_sign_ups
        )
        email_conflicts = find_email_conflicts(
            tables["directory_clients"], pending_edits
        )
        effects.append(email_conflicts.selectExpr("place", "true AS is_refused"))
    if "delete_phone" in types:
        effects.append(
            _phone_removals(tables["phones"].filter(is_known), pending_edits)
        )

    verdict_expr = """CASE WHEN verdict IS NOT NULL THEN verdict
                      WHEN is_refused THEN 'email_taken'
                      WHEN request_type = 'delete_phone' AND rows_removed IS NULL THEN 'not_found'
                      ELSE 'applied' END"""
    is_rejection = "verdict NOT IN ('applied', 'noop', 'not_found')"
    return (
        edits.join(union_all(effects), "place", "left")
        .withColumn("verdict", F.expr(verdict_expr))
        .selectExpr(
            "request_id",
            "request_type",
            f"if({is_rejection}, 'rejected', verdict) AS status",
            f"if({is_rejection}, verdict, NULL) AS reason",
            "if(verdict = 'applied', coalesce(rows_removed, 1), 0) AS rows_affected",
            "client_id",
            *CLIENT_VALUE_COLUMNS,
            "phone",
            "phones",
            "place",
            "coalesce(is_undone, false) AS is_undone",
        )
    )


def _reject_missing_clients(
    edits: DataFrame, requests: DataFrame, clients: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Set ``verdict`` on edits whose client does not exist or was deleted by an earlier request."""
    sort_key = f"struct({', '.join(order_by)})"
    client_states = (
        requests.groupBy("client_id")
        .agg(
            F.expr(
                f"min(if(request_type = 'delete_client', {sort_key}, NULL)) AS deleted_at"
            )
        )
        .join(clients.selectExpr("client_id", "true AS is_stored"), "client_id")
    )
    # A phone delete only requires the phone row to exist, but a client delete cascades to that row.
    verdict_expr = f"""CASE WHEN verdict IS NOT NULL OR request_type = 'add_client' THEN verdict
                       WHEN {sort_key} > deleted_at
                           OR is_stored IS NULL AND request_type != 'delete_phone'
                       THEN if(request_type = 'add_phone', 'unknown_client', 'not_found') END"""
    validated = skew_join(edits, client_states, "client_id", "left").withColumn(
        "verdict", F.expr(verdict_expr)
    )
    return validated.drop("deleted_at", "is_stored")


def _phone_removals(phones: DataFrame, pending_edits: DataFrame) -> DataFrame:
    """Match each existing or added phone row to the next delete request for its client and number.

    Returns the ``place`` of each matched delete with its ``rows_removed``, and of each undone add.
    """
    phone_key = ["client_id", "phone"]
    phone_edits = pending_edits.filter("phone IS NOT NULL").selectExpr(
        *phone_key, "place", "if(request_type = 'add_phone', 1L, NULL) AS rows_added"
    )
    existing_counts = (
        skew_join(
            phones.selectExpr("client_id", "phone_number AS phone"),
            phone_edits.filter("rows_added IS NULL").select(phone_key).distinct(),
            phone_key,
            "left_semi",
        )
        .groupBy(phone_key)
        .agg(F.expr(f"{BEFORE_ALL} AS place"), F.expr("count(*) AS rows_added"))
    )
    next_delete_agg = {"removed_at": ("min", "if(rows_added IS NULL, place, NULL)")}
    return (
        with_running_aggregates(
            phone_edits.union(existing_counts), phone_key, after=next_delete_agg
        )
        .filter("rows_added IS NOT NULL AND removed_at IS NOT NULL")
        .selectExpr(
            "stack(2, removed_at, rows_added, place, NULL) AS (place, rows_removed)"
        )
        .filter(f"place > {BEFORE_ALL}")
        .groupBy("place")
        .agg(F.expr("sum(rows_removed) AS rows_removed"))
        .selectExpr("*", "rows_removed IS NULL AS is_undone")
    )
