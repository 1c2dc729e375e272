"""Build the version history (SCD Type 2) of each existing client's names and email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.directory.outcomes import judge_edits
from rolodisc.operators.directory.requests import CLIENT_VALUE_COLUMNS
from rolodisc.operators.joins import union_all
from rolodisc.operators.ordering import BEFORE_ALL, with_running_aggregates
from rolodisc.schema import Tables
from rolodisc.sources.scratch import stage


def client_history(tables: Tables, requests: DataFrame) -> DataFrame:
    """Return one row per existing client and version, with the requests that opened and closed it.

    Version 1 is the stored row. Each applied update that changes a value opens a new version, and
    a delete closes the last one. Clients added in this batch count towards email conflicts but
    are excluded from the output.
    """
    clients = tables["directory_clients"]
    outcomes = judge_edits(
        tables, requests, ["add_client", "change_client", "delete_client"]
    )
    applied = outcomes.filter("status = 'applied' AND client_id IS NOT NULL")
    applied = applied.select(
        "client_id", "place", "request_id", "request_type", *CLIENT_VALUE_COLUMNS
    )
    changes = stage(_turning_points(clients, stage(applied)))

    first_changes = changes.groupBy("client_id").agg(
        F.expr("min(request_id) AS to_request_id")
    )
    initial_versions = clients.join(first_changes, "client_id", "left").selectExpr(
        "*", "1 AS version_no"
    )
    later_versions = with_running_aggregates(
        changes,
        ["client_id"],
        before={"earlier_turns": ("sum", "1")},
        after={"to_request_id": ("min", "request_id")},
    )
    later_versions = later_versions.filter("request_type = 'change_client'")
    later_versions = later_versions.selectExpr(
        "*", "int(earlier_turns + 2) AS version_no"
    )
    return union_all([initial_versions, later_versions]).selectExpr(
        "client_id",
        "version_no",
        *CLIENT_VALUE_COLUMNS,
        "request_id AS from_request_id",
        "to_request_id",
        "to_request_id IS NULL AS is_current",
    )


def _turning_points(clients: DataFrame, applied: DataFrame) -> DataFrame:
    """Return deletes and updates that change a value, with unset columns forward-filled."""
    initial_rows = clients.join(applied.select("client_id").distinct(), "client_id")
    events = union_all(
        [applied, initial_rows.selectExpr("*", f"{BEFORE_ALL} AS place")]
    )
    last_non_null_aggs = {
        f"old_{name}": ("max", f"nvl2({name}, struct(place, {name} AS value), NULL)")
        for name in CLIENT_VALUE_COLUMNS
    }
    new_value_exprs = {
        name: f"coalesce({name}, old_{name}.value)" for name in CLIENT_VALUE_COLUMNS
    }
    has_changed = " OR ".join(
        f"NOT {expr} <=> old_{name}.value" for name, expr in new_value_exprs.items()
    )
    return (
        with_running_aggregates(events, ["client_id"], before=last_non_null_aggs)
        .filter(
            f"request_type = 'delete_client' OR request_type = 'change_client' AND ({has_changed})"
        )
        .withColumns({name: F.expr(expr) for name, expr in new_value_exprs.items()})
        .select(applied.columns)
    )
