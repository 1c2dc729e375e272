"""Read a log as a stream and commit each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rolodisc.changes import Changes
from rolodisc.schema import TableSpec
from rolodisc.sources.scratch import stage
from rolodisc.sources.tables import TableFolder, no_rows
from rolodisc.sources.warehouse import Snapshot, Warehouse

MergeFunction = Callable[[Snapshot, DataFrame], Changes]

# A large backlog is committed in batches of this size, so progress survives a restart.
FILES_PER_BATCH = 10_000
# A table is compacted once per this many batches; the other batches write only their changes.
BATCHES_PER_COMPACTION = 32
# Keep streaming state on disk. These defaults apply unless the session overrides them.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def open_warehouse(spark: SparkSession, output_dir: str | None) -> Warehouse:
    """Open a warehouse that defers compaction to suit frequent small commits."""
    return Warehouse(spark, output_dir, deferred_removals=BATCHES_PER_COMPACTION - 1)


def read_log_stream(
    spark: SparkSession, data_dir: str, spec: TableSpec, files_per_batch: int | None
) -> DataFrame:
    """Stream a log with its declared schema, oldest files first.

    With ``files_per_batch=None``, all available files are read in one batch.
    """
    TableFolder(spark, data_dir).check(spec.name)
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern lets the path match either a single file or a folder.
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{{{spec.name}.parquet}}")


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process everything that has arrived since the checkpoint, then stop."""
    unset_keys = [
        key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
    ]
    try:
        for key in unset_keys:
            spark.conf.set(key, STATE_STORE_SETTINGS[key])
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    query.awaitTermination()


def merge_stream(
    stream: DataFrame, warehouse: Warehouse, table: str, merge_fn: MergeFunction
) -> Snapshot:
    """Commit ``merge_fn(tables, batch)`` for each micro-batch and return the final snapshot.

    The query ID and batch ID are committed with the changes, so a batch that Spark replays after
    a restart is skipped. ``table`` must be one of the tables that ``merge_fn`` writes. It names the
    checkpoint, and is created from an empty batch if the log has no files yet.
    """
    spark = warehouse.spark

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        step = f"stream {spark.sparkContext.getLocalProperty('sql.streaming.queryId')} to {table}"
        if warehouse.latest().has_run(step, batch_id):
            # Stateful operators commit their state only when the batch is consumed.
            batch.count()
        else:
            # Staging moves the batch into the caller's session, which has adaptive query execution.
            warehouse.apply(
                step, lambda tables: merge_fn(tables, stage(batch, spark)), batch_id
            )

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    run_available_now(spark, writer, f"{warehouse.root}/_checkpoints/{table}")
    if table not in warehouse.latest():
        empty_batch = no_rows(spark, stream.dtypes)
        warehouse.apply(f"create {table}", lambda tables: merge_fn(tables, empty_batch))
    return warehouse.latest()


def first_deliveries(
    batch: DataFrame, tables: Snapshot, state_table: str, key: str
) -> DataFrame:
    """Return a batch's distinct rows, excluding those whose ``key`` is already in ``state_table``.

    Redelivered rows are exact duplicates, so the state table is scanned only over the batch's
    ``received_at`` range. The caller must append the new rows' ``key`` and ``received_at`` to it.
    """
    if state_table not in tables:
        return batch.distinct()
    bounds = batch.selectExpr(
        "string(min(received_at))", "string(max(received_at))"
    ).first()
    min_ts, max_ts = (F.lit(bound).cast("timestamp_ntz") for bound in bounds)
    seen_keys = tables[state_table].filter(F.col("received_at").between(min_ts, max_ts))
    return batch.distinct().join(seen_keys, key, "left_anti")
