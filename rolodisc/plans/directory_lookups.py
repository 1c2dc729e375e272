"""Search, list and cross-check the client directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rolodisc.operators.directory import contacts, listing, search
from rolodisc.operators.directory.requests import CLIENT_VALUE_COLUMNS
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse

# A search that uses every field and both wildcards; the names are Cyrillic.
EXAMPLE_SEARCH = {
    "first_name": "А",
    "last_name": "оВ",
    "email": "@_AIL%.example",
    "phone": "999%7",
}


def find_clients(spark: SparkSession, data_dir: str, **terms: str | None) -> DataFrame:
    """Find clients by partial match on ``first_name``, ``last_name``, ``email`` and ``phone``.

    A search without terms returns no rows.
    """
    return search.find_clients(TableFolder(spark, data_dir), **terms)


def find_example_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_clients`` with the terms in ``EXAMPLE_SEARCH``."""
    return find_clients(spark, data_dir, **EXAMPLE_SEARCH)


def find_clients_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every search in the request log against the stored directory."""
    source = TableFolder(spark, data_dir)
    searches = source["directory_requests"].filter("request_type = 'find_client'")
    return search.find_clients_batch(source, searches)


def clients_with_phones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write clients with phone arrays to ``client_listing``; return it flattened, sorted by id."""
    nested = listing.clients_with_phones(TableFolder(spark, data_dir))
    saved = Warehouse(spark, output_dir).save("client_listing", nested)
    phone_exprs = [
        "bigint(size(phones)) AS phone_count",
        "array_join(phones, '|') AS phones",
    ]
    return saved.selectExpr("id", *CLIENT_VALUE_COLUMNS, *phone_exprs).orderBy("id")


def shared_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers shared by multiple clients, ignoring formatting."""
    return contacts.shared_phone_numbers(TableFolder(spark, data_dir))


def client_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients linked by shared phone numbers or emails into people, households or firms."""
    return contacts.contact_clusters(TableFolder(spark, data_dir))
