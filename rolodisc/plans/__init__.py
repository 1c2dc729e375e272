"""Runnable batch jobs.

Every job is a function of ``(spark, data_dir)`` that reads ``<data_dir>/<table>.parquet`` and
returns a DataFrame. Extra keyword arguments are passed to its operator. Jobs that write also take
an ``output_dir``, which defaults to scratch space. No job overwrites existing files: those that
use a ``Warehouse`` resume or add a version, and plain exports fail instead.

The ``sql`` folder holds DuckDB reference queries that define the expected output of most jobs.
"""

# Default artist for the reports that filter by artist name.
FEATURED_ARTIST = "Зорвелла"
