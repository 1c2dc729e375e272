"""Parse edit requests and run the validations that do not need the directory tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.functions.rules import stored_value_expr, too_long
from rolodisc.schema import CLIENTS, PHONES

EDIT_TYPES = (
    "add_client",
    "add_phone",
    "change_client",
    "delete_phone",
    "delete_client",
)
CLIENT_VALUE_COLUMNS = ("first_name", "last_name", "email")
PHONE_NUMBER_FIELD = PHONES.field("phone_number")


def of_types(requests: DataFrame, *types: str) -> DataFrame:
    """Filter requests to the given types."""
    return requests.filter(F.col("request_type").isin(*types))


def parse_edits(requests: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Deduplicate and validate edit requests, nulling the values that their type does not use.

    ``verdict`` is 'noop' for an update that sets nothing, 'invalid' if a value to be stored is
    missing or too long, 'not_found' if the client id is missing, and otherwise null. Values are
    normalized for storage only when it is null. ``keep`` lists extra columns to pass through.
    """
    passthrough_columns = list(dict.fromkeys(["request_id", "request_type", *keep]))
    projected = requests.selectExpr(
        *passthrough_columns,
        "if(request_type = 'add_client', NULL, client_id) AS client_id",
        *(
            f"""CASE request_type WHEN 'add_client' THEN {name}
                                  WHEN 'change_client' THEN nullif({name}, '') END AS {name}"""
            for name in CLIENT_VALUE_COLUMNS
        ),
        "if(request_type IN ('add_phone', 'delete_phone'), phone, NULL) AS phone",
        "if(request_type = 'add_client', coalesce(phones, array()), NULL) AS phones",
    )
    verdict_expr = f"""CASE
        WHEN request_type = 'change_client' AND coalesce(first_name, last_name, email) IS NULL
            THEN 'noop'
        WHEN {" OR ".join(too_long(CLIENTS.field(name)) for name in CLIENT_VALUE_COLUMNS)}
            OR request_type = 'add_client' AND (first_name IS NULL OR last_name IS NULL)
            OR exists(phones, number -> number IS NULL OR {too_long(PHONE_NUMBER_FIELD, "number")})
            OR request_type = 'add_phone'
                AND (client_id IS NULL OR phone IS NULL OR {too_long(PHONE_NUMBER_FIELD, "phone")})
            THEN 'invalid'
        WHEN request_type != 'add_client' AND client_id IS NULL THEN 'not_found'
        END AS verdict"""
    storage_exprs = {
        name: stored_value_expr(CLIENTS.field(name)) for name in CLIENT_VALUE_COLUMNS
    }
    storage_exprs["phone"] = (
        f"if(request_type = 'add_phone', {stored_value_expr(PHONE_NUMBER_FIELD, 'phone')}, phone)"
    )
    storage_exprs["phones"] = (
        f"transform(phones, number -> {stored_value_expr(PHONE_NUMBER_FIELD, 'number')})"
    )
    value_exprs = [
        f"if(verdict IS NULL, {expr}, {name}) AS {name}"
        for name, expr in storage_exprs.items()
    ]
    validated = projected.distinct().selectExpr("*", verdict_expr)
    return validated.selectExpr(
        *passthrough_columns, "client_id", *value_exprs, "verdict"
    )
