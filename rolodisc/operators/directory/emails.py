"""Enforce email uniqueness across a batch of requests, as if they ran sequentially.

A claim is granted if no other client owns the address at that point, and granting it releases the
client's previous address. An outcome can therefore depend on an arbitrarily long chain of others.

Each stored address, claim or release is modelled as an *event* with these columns:

- ``place``: its position in request order; stored addresses sort before all requests.
- ``party``, ``is_new``: the existing client's id, or the position of the request that adds a client.
- ``email``: the address, or null if the client only releases its current one.
- ``granted``: null while the claim is pending.
- ``until``: an upper bound on the position at which the client releases this address.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.conflicts import walk_conflicts, with_conflict_group
from rolodisc.operators.joins import skew_join, union_all
from rolodisc.operators.ordering import AFTER_ALL, BEFORE_ALL, with_running_aggregates
from rolodisc.sources.scratch import stage_and_count

PARTY_COLUMNS = ["party", "is_new"]
EVENT_COLUMNS = ["place", *PARTY_COLUMNS, "email", "granted", "until"]
EVENTS_PER_OPEN_CLAIM = 16


def refused_sign_ups(clients: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute ``refused_claims`` for edits that only add clients and never release an address."""
    claims = edits.filter("email IS NOT NULL").select("email", "place")
    existing_owners = clients.join(
        claims.select("email").distinct(), "email", "left_semi"
    )
    by_email = claims.union(existing_owners.selectExpr("email", BEFORE_ALL)).groupBy(
        "email"
    )
    joined = skew_join(claims, by_email.agg(F.expr("min(place) AS first")), "email")
    return joined.filter("place > first").select("place")


def refused_claims(clients: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the ``place`` of every edit whose email belongs to another client at that point.

    ``edits`` are requests that succeed unless their email is taken. A distributed pass resolves
    every claim that does not depend on a pending one. The rest are split into independent conflict
    groups, which are processed in parallel, each in request order.
    """
    events, event_count = stage_and_count(_contested_events(clients, edits))
    results = [events.filter("false")]
    pending_count = event_count
    while pending_count:
        evaluated, remaining_count, pending_count = stage_and_count(
            _resolve_independent_claims(events), "matters", "granted IS NULL"
        )
        results.append(evaluated)
        events = evaluated.filter("matters").select(EVENT_COLUMNS)
        # Claims granted in one pass are only pruned in the next, which is worthwhile if there are many.
        is_stalled = len(results) > 2 and 2 * remaining_count > event_count
        if pending_count and (
            remaining_count <= EVENTS_PER_OPEN_CLAIM * pending_count or is_stalled
        ):
            conflicts = with_conflict_group(events, PARTY_COLUMNS, ["email"])
            schema = "place bigint, granted boolean"
            results.append(
                walk_conflicts(conflicts, ["place"], _resolve_claims_in_order, schema)
            )
            break
        event_count = remaining_count
    return union_all(results).filter("NOT granted").select("place")


def _contested_events(clients: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the events for addresses contested by multiple clients, plus those clients' releases.

    A claim on an uncontested address is granted and treated only as a release of the previous one.
    """
    request_events = edits.filter(
        "email IS NOT NULL OR request_type = 'delete_client'"
    ).selectExpr(
        "place",
        "client_id IS NULL AS is_new",
        "coalesce(client_id, place) AS party",
        "email",
    )
    claims = request_events.filter("email IS NOT NULL")
    existing_owners = clients.join(
        claims.select("email").distinct(), "email"
    ).selectExpr(
        f"{BEFORE_ALL} AS place", "false AS is_new", "client_id AS party", "email"
    )
    all_claims = claims.union(existing_owners)
    contested_emails = (
        all_claims.groupBy("email")
        .agg(
            F.expr(
                "min(party) < max(party) OR min(is_new) < max(is_new) AS is_contested"
            )
        )
        .filter("is_contested")
    )
    deletions = request_events.filter("email IS NULL")
    events = union_all(
        [skew_join(all_claims, contested_emails, "email", "left"), deletions]
    ).selectExpr(
        "place",
        *PARTY_COLUMNS,
        "if(is_contested, email, NULL) AS email",
        f"if(is_contested AND place > {BEFORE_ALL}, NULL, true) AS granted",
        f"{AFTER_ALL} AS until",
    )
    conflicting_parties = (
        skew_join(all_claims, contested_emails, "email")
        .select(PARTY_COLUMNS)
        .distinct()
    )
    return skew_join(events, conflicting_parties, PARTY_COLUMNS, "left_semi").select(
        EVENT_COLUMNS
    )


def _resolve_independent_claims(events: DataFrame) -> DataFrame:
    """Resolve the claims whose outcome does not depend on earlier pending claims.

    A client owns an address at least until its next event and at most until its next granted one.
    ``matters`` flags events that are still pending or whose ownership could block a pending claim.
    """
    ownership_intervals = with_running_aggregates(
        events,
        PARTY_COLUMNS,
        after={
            "next_event": ("min", "place"),
            "next_grant": ("min", "if(granted, place, NULL)"),
        },
    )
    ownership_intervals = ownership_intervals.filter("email IS NOT NULL").withColumn(
        "until", F.least("until", "next_grant")
    )
    ownership_bounds = with_running_aggregates(
        ownership_intervals,
        ["email"],
        before={
            "surely_held_until": ("max", "if(granted, least(until, next_event), NULL)"),
            "maybe_held_until": ("max", "until"),
            "stored_holders": ("sum", f"int(place = {BEFORE_ALL})"),
        },
        after={"next_open": ("min", "if(granted IS NULL, place, NULL)")},
    )
    # An ownership interval that ends exactly at a claim belongs to the client making that claim.
    granted_expr = """CASE WHEN granted THEN true
                      WHEN surely_held_until > place THEN false
                      WHEN surely_held_until = place AND stored_holders < 2 THEN true
                      WHEN maybe_held_until IS NULL OR maybe_held_until < place THEN true END"""
    retain_expr = (
        "if(granted IS NULL, verdict IS NOT FALSE, next_open < until) AS matters"
    )
    evaluated = ownership_bounds.selectExpr("*", f"{granted_expr} AS verdict")
    return evaluated.selectExpr(
        "place", *PARTY_COLUMNS, "email", "verdict AS granted", "until", retain_expr
    )


def _resolve_claims_in_order(events: Iterator[tuple]) -> Iterator[tuple]:
    email_by_party, owners_by_email = {}, {}
    for position, party_id, is_new, email, granted, until in events:
        party = (party_id, is_new)
        owners = owners_by_email.setdefault(email, {})
        if granted is None:
            granted = all(
                owner == party or owned_until < position
                for owner, owned_until in owners.items()
            )
            yield position, granted
            if granted:
                owners.clear()
        if granted:
            owners_by_email.get(email_by_party.get(party), {}).pop(party, None)
            email_by_party[party], owners[party] = email, until
