"""Lossless CSV import and export in the dialect used for database bulk loads.

Files are UTF-8 with a header. Quotes are escaped by doubling and backslashes are literal. An
unquoted empty field is null and a quoted empty field is an empty string.
"""

from __future__ import annotations

import logging
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rolodisc.schema import TableSpec
from rolodisc.sources.scratch import stage_and_count

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV is not splittable, so limit file size: each file is read by a single task.
RECORDS_PER_FILE = 1_000_000

logger = logging.getLogger(__name__)


class CsvImportResult(NamedTuple):
    """Records that match the declared schema, and malformed records with their source file path."""

    rows: DataFrame
    malformed: DataFrame


def export_csv(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Write a table's declared columns to a new folder of CSV files."""
    writer = df.select(spec.columns).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.csv(path, mode="errorifexists", lineSep="\n", **CSV_OPTIONS)


def import_csv(
    spark: SparkSession, spec: TableSpec, path: str, line_sep: str = "\n"
) -> CsvImportResult:
    """Parse CSV files in a single pass with the declared schema, failing on a header mismatch."""
    records = spark.read.csv(
        path,
        schema=f"{spec.ddl}, malformed_record string",
        columnNameOfCorruptRecord="malformed_record",
        mode="PERMISSIVE",
        enforceSchema=False,
        multiLine=True,
        lineSep=line_sep,
        # Spark reads any field equal to nullValue as null, even if quoted, so use a unique sentinel.
        nullValue=uuid4().hex,
        **CSV_OPTIONS,
    )
    is_malformed = "malformed_record IS NOT NULL"
    parsed, malformed_count = stage_and_count(
        records.selectExpr("*", "_metadata.file_path"), is_malformed
    )
    if malformed_count:
        logger.warning(
            "%d records in %s don't fit table %s", malformed_count, path, spec.name
        )
    return CsvImportResult(
        parsed.filter(f"NOT {is_malformed}").select(spec.columns),
        parsed.filter(is_malformed).select("file_path", "malformed_record"),
    )
