"""Helpers for writing test tables and comparing results with expected rows or DuckDB queries."""

from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rolodisc.jobs import expected_sql
from rolodisc.schema import SPECS
from rolodisc.sources.warehouse import Warehouse

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
LOG_START_TIME = datetime(2025, 2, 1)


def timestamp_at(minutes=0, **kwargs):
    """Return the timestamp at the given offset from ``LOG_START_TIME``."""
    return LOG_START_TIME + timedelta(minutes=minutes, **kwargs)


def make_request(request_id, request_type, client_id=None, **values):
    """Build a request log row."""
    base_fields = {
        "request_id": request_id,
        "request_type": request_type,
        "client_id": client_id,
    }
    return {
        "sent_at": LOG_START_TIME,
        "received_at": LOG_START_TIME,
        **base_fields,
        **values,
    }


def make_new_client_requests(client_id):
    """Build a sign-up that will be assigned ``client_id``, then one edit of each type for that id."""
    return [
        make_request(
            1, "add_client", first_name="Ann", last_name="Lee", phones=["555"]
        ),
        make_request(2, "add_phone", client_id, phone="777"),
        make_request(3, "change_client", client_id, last_name="Roy"),
        make_request(4, "delete_phone", client_id, phone="555"),
        make_request(5, "delete_client", client_id),
    ]


def make_feed_line(line_id, statement_id, target_table, verb="insert", **values):
    """Build a catalogue feed row."""
    base_fields = {
        "line_id": line_id,
        "statement_id": statement_id,
        "target_table": target_table,
    }
    return {
        "sent_at": LOG_START_TIME,
        "received_at": LOG_START_TIME,
        "verb": verb,
        **base_fields,
        **values,
    }


def write_table(path, table_name, rows):
    """Write rows (dicts, or tuples in schema order) to a single Parquet file."""
    spec = SPECS[table_name]
    schema = pa.schema(
        [(field.name, ARROW_TYPES[field.data_type]) for field in spec.fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, rows_by_table):
    for name in SPECS:
        write_table(
            Path(data_dir) / f"{name}.parquet", name, rows_by_table.get(name, [])
        )
    return str(data_dir)


def read_tables(data_dir):
    """Read each table in ``data_dir`` as a list of dicts, keyed by table name."""
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist() for name in SPECS
    }


def run_sql(data_dir, sql):
    """Run SQL in DuckDB over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SPECS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return pa.table(connection.sql(sql))


def collect_rows(result):
    """Collect the rows of a DataFrame, Arrow table or list as tuples."""
    if hasattr(result, "toArrow"):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [tuple(row.values() if isinstance(row, dict) else row) for row in result]


def assert_rows(actual, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""

    def sort_key(row):
        return [
            f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
        ]

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = [
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
            for x in expected_row
        ]
        assert (
            actual_row == expected_row or list(actual_row) == approx_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, job_name):
    """Assert that a result matches the columns, types and rows of the job's reference SQL."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, expected_sql()[job_name])
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows(actual, expected)


def get_physical_plan(df):
    """Return the formatted physical plan. After an action, this is the final adaptive plan."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


@contextmanager
def files_read_by_writes():
    """Record the set of input files for each Parquet write inside the block."""
    input_file_sets = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        input_file_sets.append(set(writer._df.inputFiles()))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield input_file_sets


def count_file_scans(input_file_sets, name):
    """Count the writes recorded by ``files_read_by_writes`` that read a path containing ``name``."""
    return sum(any(name in file for file in files) for files in input_file_sets)


def max_rows_per_task(df):
    """Return the row count of the largest partition."""
    return max(Counter(collect_rows(df.select(F.spark_partition_id()))).values())


class Stop(Exception):
    """Raised to simulate an application crash."""


def crash_at_commit(commit_number, published=False):
    """Return a context manager that crashes the nth warehouse commit, counting from 1.

    The crash occurs after the commit takes effect if ``published`` is true, otherwise before.
    """
    original_commit = Warehouse._commit
    commit_counter = count(1)

    def commit_or_crash(warehouse, manifest):
        if next(commit_counter) != commit_number:
            return original_commit(warehouse, manifest)
        if published:
            original_commit(warehouse, manifest)
        raise Stop

    return patch.object(Warehouse, "_commit", commit_or_crash)
