"""List clients with their phone numbers.

Each client's numbers are collected into a single row, so they are first deduplicated in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.operators.directory.requests import CLIENT_VALUE_COLUMNS
from rolodisc.schema import Tables


def clients_with_phones(tables: Tables) -> DataFrame:
    """Return every client with an array of its distinct non-empty ``phones``, oldest first."""
    phones_by_client = (
        tables["phones"]
        .filter("phone_number != ''")
        .groupBy("client_id", "phone_number")
        .agg(F.expr("min(phone_id) AS first_id"))
        .groupBy("client_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first_id, phone_number))) AS numbers"
            )
        )
    )
    joined = tables["directory_clients"].join(phones_by_client, "client_id", "left")
    phones_expr = "coalesce(numbers.phone_number, array()) AS phones"
    return joined.selectExpr("client_id AS id", *CLIENT_VALUE_COLUMNS, phones_expr)


def clients_with_origin(tables: Tables, outcomes: DataFrame) -> DataFrame:
    """Return every client with its phones and origin: already stored, or added in ``outcomes``.

    ``origin_id`` is the request id for added clients and the client id otherwise. ``phone_rows``
    counts all phone rows, including duplicates and empty numbers. ``phones`` is a pipe-delimited
    string of the distinct non-empty numbers in ascending order.
    """
    phones_expr = (
        "array_join(sort_array(collect_list(nullif(phone_number, ''))), '|') AS phones"
    )
    phones_by_client = (
        tables["phones"]
        .groupBy("client_id", "phone_number")
        .count()
        .groupBy("client_id")
        .agg(F.expr("sum(count) AS phone_rows"), F.expr(phones_expr))
    )
    added_clients = outcomes.filter(
        "request_type = 'add_client' AND status = 'applied'"
    )
    return (
        tables["directory_clients"]
        .join(added_clients.select("client_id", "request_id"), "client_id", "left")
        .join(phones_by_client, "client_id", "left")
        .selectExpr(
            "if(request_id IS NULL, 'stored', 'added') AS origin",
            "coalesce(request_id, client_id) AS origin_id",
            "client_id",
            *CLIENT_VALUE_COLUMNS,
            "coalesce(phone_rows, 0) AS phone_rows",
            "coalesce(phones, '') AS phones",
        )
    )
