"""Intermediate tables in the cluster's shared checkpoint directory.

Staging a table truncates lineage, tolerates executor loss and gives Spark accurate size statistics,
so it is broadcast only when it really is small. Only directories created here are ever deleted.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rolodisc.sources.files import FileSystem

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rolodisc-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged inside the block on exit."""
    folder = new_scratch_path(spark)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        FileSystem(spark, folder).delete(folder)


def stage(
    rows: DataFrame, spark: SparkSession | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as a scratch table and read it back, using ``spark`` if given.

    ``partition_by`` names a low-cardinality column, so readers can prune partitions on it.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, partitionBy=partition_by)
    staged_df = spark.read.schema(rows.schema).parquet(path)
    if partition_by:
        staged_df = staged_df.select(rows.columns)
    _staged_paths[staged_df] = path
    return staged_df


def stage_and_count(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Stage ``rows`` and count matches per SQL condition (default: all rows) in a single pass."""
    observation = Observation()
    count_exprs = [
        f"count_if({cond}) AS count_{i}"
        for i, cond in enumerate(conditions or ["true"])
    ]
    staged_df = stage(rows.observe(observation, *map(F.expr, count_exprs)))
    metrics = observation.get
    return staged_df, *(metrics[f"count_{i}"] for i in range(len(count_exprs)))


def release(*staged_dfs: DataFrame) -> None:
    """Delete tables returned by ``stage``. They must not be read afterwards."""
    for df in staged_dfs:
        path = _staged_paths.pop(df)
        FileSystem(df.sparkSession, path).delete(path)


def _get_application_folder(spark: SparkSession) -> str:
    root = get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = f"{root.rstrip('/')}/rolodisc-{uuid4().hex}"
        FileSystem(spark, root).make_temporary_folder(folder)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]
