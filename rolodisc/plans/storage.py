"""Create, store, export and import tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rolodisc.changes import Changes
from rolodisc.operators.joins import union_all
from rolodisc.schema import CATALOG, DIRECTORY, TRACKS, TableSpec
from rolodisc.sources.csv import export_csv, import_csv
from rolodisc.sources.scratch import new_scratch_path
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Snapshot, Warehouse


def create_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a warehouse with the source catalog data and an empty client directory.

    Existing tables keep their rows. Returns each column's definition and its table's row count.
    """
    warehouse = Warehouse(spark, output_dir)
    fill_tables(warehouse, TableFolder(spark, data_dir), CATALOG)
    specs = (*CATALOG, *DIRECTORY)
    created = warehouse.create_tables(specs)
    # The second call reads the definitions back from storage, verifying that they were persisted.
    reloaded = warehouse.create_tables(specs)
    if reloaded.version != created.version:
        raise RuntimeError(
            f"{warehouse.root} changed while its tables were being created"
        )
    return union_all(_describe_table(reloaded, spec.name) for spec in specs)


def fill_tables(
    warehouse: Warehouse, source: TableFolder, specs: Sequence[TableSpec]
) -> Snapshot:
    """Create missing tables and load source rows into those that have never been populated."""

    def seed_tables(tables: Snapshot) -> Changes:
        unpopulated = [spec.name for spec in specs if not tables.has_files(spec.name)]
        return Changes(append={name: source[name] for name in unpopulated})

    warehouse.create_tables(specs)
    return warehouse.apply(
        f"fill {', '.join(spec.name for spec in specs)}", seed_tables
    )


def scan_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "albums",
    partition_by: str | None = "release_year",
) -> DataFrame:
    """Write a table partitioned by ``partition_by`` and read it back with its declared schema."""
    target = TableFolder(spark, output_dir or new_scratch_path(spark))
    target.store(table, TableFolder(spark, data_dir)[table], partition_by)
    return target[table]


def tracks_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export tracks as database-compatible CSV, then re-import and return them.

    The files go to ``tracks.csv`` and any malformed records to ``malformed_records.parquet``.
    """
    base_path = output_dir or new_scratch_path(spark)
    export_csv(
        TableFolder(spark, data_dir)[TRACKS.name], TRACKS, f"{base_path}/tracks.csv"
    )
    imported = import_csv(spark, TRACKS, f"{base_path}/tracks.csv")
    imported.malformed.write.parquet(f"{base_path}/malformed_records.parquet")
    return imported.rows


def _describe_table(tables: Snapshot, name: str) -> DataFrame:
    column_structs = ", ".join(
        f"""struct('{field.name}' AS column_name, {ordinal} AS ordinal,
                   '{field.data_type}' AS data_type, {field.required} AS is_required,
                   int({field.max_length or "NULL"}) AS max_length)"""
        for ordinal, field in enumerate(tables.definition(name).fields, start=1)
    )
    count_df = tables[name].selectExpr("count(*) AS row_count")
    return count_df.selectExpr(
        f"'{name}' AS table_name", f"inline(array({column_structs}))", "row_count"
    )
