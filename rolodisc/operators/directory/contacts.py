"""Find clients who share a phone number or email address after normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.functions.text import normalize_email, phone_digits
from rolodisc.operators import graph
from rolodisc.schema import Tables


def dialable_phones(tables: Tables) -> DataFrame:
    """Return phone rows with a valid number, adding the normalized number as ``digits``."""
    phones = tables["phones"].withColumn("digits", phone_digits("phone_number"))
    return phones.filter("digits IS NOT NULL")


def shared_phone_numbers(tables: Tables) -> DataFrame:
    """Return numbers shared by two or more clients, with their client, row and format counts."""
    return (
        dialable_phones(tables)
        .groupBy("digits")
        .agg(
            F.expr("count(DISTINCT client_id) AS client_count"),
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT phone_number) AS format_count"),
            F.expr("min(client_id) AS first_client_id"),
        )
        .filter("client_count > 1")
    )


def contact_clusters(tables: Tables) -> DataFrame:
    """Assign every client to a cluster, linking them transitively by shared numbers or emails."""
    clients = tables["directory_clients"]
    phones = dialable_phones(tables).join(clients, "client_id", "left_semi")
    # Prefix emails with @ so that an all-digit address cannot collide with a phone number.
    emails = clients.select("client_id", F.concat(F.lit("@"), normalize_email("email")))
    contacts = (
        phones.select("client_id", "digits").union(emails).toDF("node", "group_id")
    )
    edges = graph.star_edges(contacts.filter("group_id IS NOT NULL"))
    clusters = graph.connected_components(
        clients.selectExpr("client_id AS node"), edges
    )
    return clusters.toDF("client_id", "cluster_id", "cluster_size")
