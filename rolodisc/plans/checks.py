"""Validate incoming and stored rows against the declared constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rolodisc.operators import integrity
from rolodisc.operators.joins import union_all
from rolodisc.schema import CATALOG, CLIENTS, DIRECTORY, GENRES, TableSpec
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Warehouse


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed inserts with a null in a required column."""
    return integrity.check_not_null(
        _inserts(TableFolder(spark, data_dir), *CATALOG), CATALOG
    )


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed inserts whose name or title exceeds the maximum length."""
    return integrity.check_length(
        _inserts(TableFolder(spark, data_dir), *CATALOG), CATALOG
    )


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys in feed inserts that are duplicated or already exist."""
    source = TableFolder(spark, data_dir)
    return integrity.check_primary_key(_inserts(source, *CATALOG), CATALOG, source)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming genre names and client emails that are duplicated or already exist."""
    source = TableFolder(spark, data_dir)
    sign_ups = source["directory_requests"].filter("request_type = 'add_client'")
    inserts = [
        _inserts(source, GENRES),
        integrity.as_lines(sign_ups, CLIENTS, "request_id"),
    ]
    return integrity.check_unique(union_all(inserts), [GENRES, CLIENTS], source)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed inserts whose parent row is missing from both the stored tables and the feed."""
    source = TableFolder(spark, data_dir)
    return integrity.check_foreign_key(_inserts(source, *CATALOG), CATALOG, source)


def catalog_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per constraint as if the feed inserts were appended without validation.

    Invalid rows are written to ``violations``; those from the feed include their ``line_id``.
    """
    source = TableFolder(spark, data_dir)
    inserts = _inserts(source, *CATALOG).drop(
        "statement_id", "sent_at", "received_at", "verb"
    )
    return _run_audit(source, CATALOG, Warehouse(spark, output_dir), inserts.distinct())


def directory_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count violations per constraint in the stored client and phone tables.

    Invalid rows are written to ``violations``.
    """
    return _run_audit(
        TableFolder(spark, data_dir), DIRECTORY, Warehouse(spark, output_dir)
    )


def _run_audit(
    source: TableFolder,
    specs: Sequence[TableSpec],
    warehouse: Warehouse,
    *extra_lines: DataFrame,
) -> DataFrame:
    lines = union_all(
        [*extra_lines, *(integrity.as_lines(source[spec.name], spec) for spec in specs)]
    )
    violations = warehouse.save("violations", integrity.find_violations(lines, specs))
    return integrity.count_violations(violations, lines, specs)


def _inserts(source: TableFolder, *specs: TableSpec) -> DataFrame:
    return integrity.feed_lines(source["catalog_feed"], "insert", specs)
