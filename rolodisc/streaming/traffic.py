"""Archive and monitor the stream of directory requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.schema import REQUESTS
from rolodisc.sources.scratch import new_scratch_path, stage
from rolodisc.sources.warehouse import Snapshot, Warehouse
from rolodisc.streaming import runner

IS_LATE = "(received_at > sent_at + INTERVAL 10 MINUTES) IS TRUE"
SESSION_GAP = "30 MINUTES"


def stream_request_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Write each request exactly once to ``request_archive``, partitioned by ``sent_date``."""
    root = output_dir or new_scratch_path(spark)
    requests = (
        runner.read_log_stream(spark, data_dir, REQUESTS, files_per_batch)
        .dropDuplicates(["request_id"])
        .selectExpr(
            "*",
            f"{IS_LATE} AS is_late",
            "date(coalesce(sent_at, received_at)) sent_date",
        )
    )
    writer = requests.writeStream.format("parquet").partitionBy("sent_date")
    writer = writer.option("path", f"{root}/request_archive")
    runner.run_available_now(spark, writer, f"{root}/_checkpoints/request_archive")
    archive = spark.read.schema(requests.schema).parquet(f"{root}/request_archive")
    return archive.select(
        "request_id", "request_type", "client_id", "sent_date", "is_late"
    )


def stream_request_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``request_counts``: total and late requests per event-time hour and request type."""
    counts = (
        runner.read_log_stream(spark, data_dir, REQUESTS, files_per_batch)
        .filter("sent_at IS NOT NULL")
        .select("request_id", "request_type", "sent_at", "received_at")
        .dropDuplicates(["request_id"])
        .groupBy(
            F.window("sent_at", "1 hour").start.alias("hour_start"), "request_type"
        )
        .agg(
            F.expr("count(*) AS request_count"),
            F.expr(f"count_if({IS_LATE}) AS late_count"),
        )
    )

    def upsert_counts(_: Snapshot, updates: DataFrame) -> Changes:
        keys = updates.select("hour_start", "request_type")
        return Changes(
            remove={"request_counts": keys}, append={"request_counts": updates}
        )

    warehouse = Warehouse(spark, output_dir)
    snapshot = runner.merge_stream(counts, warehouse, "request_counts", upsert_counts)
    return snapshot["request_counts"]


def stream_client_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = runner.FILES_PER_BATCH,
) -> DataFrame:
    """Maintain ``client_sessions``: each client's requests, sessionized by inactivity gap."""
    requests = (
        runner.read_log_stream(spark, data_dir, REQUESTS, files_per_batch)
        .select("request_id", "client_id", "sent_at", "received_at")
        .dropna()
    )
    warehouse = runner.open_warehouse(spark, output_dir)
    snapshot = runner.merge_stream(
        requests, warehouse, "client_sessions", _merge_sessions
    )
    return snapshot["client_sessions"]


def _merge_sessions(tables: Snapshot, batch: DataFrame) -> Changes:
    """Recompute sessions for a batch's clients from their existing sessions and the new requests.

    Requests in the same tumbling window of length ``SESSION_GAP`` always share a session. They are
    pre-aggregated, which reduces even a heavily skewed client to two rows per hour.
    """
    new_requests = stage(
        runner.first_deliveries(batch, tables, "session_requests", "request_id")
    )
    spans = (
        new_requests.groupBy("client_id", F.window("sent_at", SESSION_GAP))
        .agg(
            F.expr("min(sent_at) AS first_at"),
            F.expr("max(sent_at) AS last_at"),
            F.expr("count(*) AS request_count"),
        )
        .drop("window")
    )
    affected_clients = new_requests.select("client_id").distinct()
    if "client_sessions" in tables:
        spans = spans.unionByName(
            tables["client_sessions"].join(affected_clients, "client_id")
        )
    return Changes(
        remove={"client_sessions": affected_clients},
        append={
            "client_sessions": _join_spans(spans),
            "session_requests": new_requests.select("request_id", "received_at"),
        },
    )


def _join_spans(spans: DataFrame) -> DataFrame:
    window_spec = "PARTITION BY client_id ORDER BY first_at, last_at"
    prev_max_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        spans.selectExpr(
            "*", f"first_at > {prev_max_end} + INTERVAL {SESSION_GAP} AS after_pause"
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS pauses")
        .groupBy("client_id", "pauses")
        .agg(
            F.expr("min(first_at) AS first_at"),
            F.expr("max(last_at) AS last_at"),
            F.expr("sum(request_count) AS request_count"),
        )
        .drop("pauses")
    )
