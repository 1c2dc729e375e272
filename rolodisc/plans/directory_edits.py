"""Apply the request log to the client directory.

Each job updates the warehouse in ``output_dir``, whose tables are initialized from ``data_dir``,
and records every request in ``request_outcomes``. Jobs are idempotent: no request is applied twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.operators import ordering
from rolodisc.operators.directory import (
    edits,
    history,
    listing,
    merging,
    search,
    sign_ups,
)
from rolodisc.operators.directory.outcomes import judge_edits
from rolodisc.operators.directory.requests import (
    CLIENT_VALUE_COLUMNS,
    EDIT_TYPES,
    of_types,
)
from rolodisc.operators.joins import anti_join_large_table, union_all
from rolodisc.operators.models.linkage import link_clients
from rolodisc.schema import CLIENTS, DIRECTORY, PHONES, REQUESTS
from rolodisc.sources.tables import TableFolder
from rolodisc.sources.warehouse import Snapshot, Warehouse

SESSION_STAGES = (
    "add_client",
    "add_phone",
    "change_client",
    "delete_phone",
    "find_client",
    "delete_client",
)
LISTED_STAGES = ("add_client", "delete_phone", "delete_client")


def directory_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all edit requests in their original order and return the remaining clients."""
    snapshot = _apply_requests(Warehouse(spark, output_dir), data_dir, EDIT_TYPES)
    return listing.clients_with_origin(snapshot, snapshot["request_outcomes"])


def add_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested clients and their phones; return the values stored per request."""
    snapshot = _apply_requests(Warehouse(spark, output_dir), data_dir, ["add_client"])
    value_exprs = {name: name for name in CLIENT_VALUE_COLUMNS}
    value_exprs.update(
        phone_rows="bigint(size(phones))", phones="array_join(phones, '|')"
    )
    return snapshot.written("request_outcomes").selectExpr(
        "request_id",
        "status",
        "reason",
        "client_id",
        *(
            f"if(status = 'applied', {expr}, NULL) AS {name}"
            for name, expr in value_exprs.items()
        ),
    )


def add_phones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the requested phone numbers; return the values stored per request."""
    snapshot = _apply_requests(Warehouse(spark, output_dir), data_dir, ["add_phone"])
    phone_expr = "if(status = 'applied', phone, NULL) AS phone_number"
    outcomes = snapshot.written("request_outcomes")
    return outcomes.selectExpr(
        "request_id", "client_id", "status", "reason", "phone_id", phone_expr
    )


def change_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply client updates; return all clients with their applied and rejected request counts."""
    snapshot = _apply_requests(
        Warehouse(spark, output_dir), data_dir, ["change_client"]
    )
    counts = (
        snapshot.written("request_outcomes")
        .groupBy("client_id")
        .agg(
            F.expr("count_if(status = 'applied') AS applied_count"),
            F.expr("count_if(status = 'rejected') AS rejected_count"),
        )
    )
    return snapshot[CLIENTS.name].join(counts, "client_id", "left").fillna(0)


def delete_phones(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested phone numbers; return the deleted row count per request."""
    snapshot = _apply_requests(Warehouse(spark, output_dir), data_dir, ["delete_phone"])
    outcomes = snapshot.written("request_outcomes")
    return outcomes.select("request_id", "client_id", "status", "rows_affected")


def delete_clients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete the requested clients and their phones; return the deleted row counts per request."""
    snapshot = _apply_requests(
        Warehouse(spark, output_dir), data_dir, ["delete_client"]
    )
    outcomes = snapshot.written("request_outcomes")
    return outcomes.select(
        "request_id", "client_id", "status", "rows_affected", "phones_removed"
    )


def mutation_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Dry-run all edit requests and write their outcomes to ``expected_outcomes``."""
    source = TableFolder(spark, data_dir)
    evaluated = judge_edits(source, source[REQUESTS.name])
    outcomes = evaluated.select(
        "request_id", "request_type", "status", "reason", "rows_affected"
    )
    return Warehouse(spark, output_dir).save("expected_outcomes", outcomes)


def client_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each stored client's versions, derived from the request log, to ``client_history``."""
    source = TableFolder(spark, data_dir)
    versions = history.client_history(source, source[REQUESTS.name])
    return Warehouse(spark, output_dir).save("client_history", versions)


def clients_upsert_by_email(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert sign-ups into the directory, matching on email; return one row per email."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    warehouse.create_tables(DIRECTORY, start_from=source)
    snapshot = warehouse.apply(
        f"upsert by email {source.fingerprint(REQUESTS.name)}",
        lambda tables: sign_ups.upsert_by_email(
            tables, source[REQUESTS.name], tables.last_keys
        ),
    )
    return snapshot.written("email_upserts")


def merge_duplicate_clients(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.99,
) -> DataFrame:
    """Deduplicate clients by merging high-confidence matches; return the removed records."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def merge_duplicates(tables: Snapshot) -> Changes:
        people, _ = link_clients(tables, threshold)
        changes = merging.merge_clients(tables, people)
        changes.last_keys = edits.keys_in_use(
            tables, {"delete_client"}, tables.last_keys
        )
        return changes

    warehouse.create_tables(DIRECTORY, start_from=source)
    return warehouse.apply_if_changed("merge clients", merge_duplicates).written(
        "client_merges"
    )


def assign_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reserve consecutive client ids for all sign-ups and append them to ``reserved_keys``.

    The warehouse persists the high-water mark, so later runs and edits never reuse a reserved id.
    """
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)

    def reserve_keys(tables: Snapshot) -> Changes:
        pending = (
            of_types(source[REQUESTS.name], "add_client")
            .select("request_id")
            .distinct()
        )
        if "reserved_keys" in tables:
            pending = anti_join_large_table(
                pending, tables["reserved_keys"], "request_id"
            )
        last_key = tables.last_keys.get(CLIENTS.name)
        if last_key is None:
            last_key = ordering.get_max_key(tables[CLIENTS.name], "client_id")
        new_keys, last_key = ordering.assign_keys(
            pending, "client_id", ["request_id"], last_key
        )
        return Changes(
            append={"reserved_keys": new_keys}, last_keys={CLIENTS.name: last_key}
        )

    warehouse.create_tables([CLIENTS], start_from=source)
    step = f"reserve keys {source.fingerprint(REQUESTS.name)}"
    return warehouse.apply(step, reserve_keys)["reserved_keys"]


def directory_session(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process the log one request type at a time and return the totals per stage.

    Each edit stage commits a snapshot of the directory. The ``search_results`` and
    ``listing_after_<type>`` tables are then written in parallel from those snapshots.
    """
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    fingerprint = source.fingerprint(REQUESTS.name)
    last_known_client = prepare_directory(
        warehouse, source, f"open session {fingerprint}"
    )
    snapshots = {
        request_type: _apply_requests(
            warehouse, data_dir, [request_type], last_known_client
        )
        for request_type in SESSION_STAGES
        if request_type in EDIT_TYPES
    }
    snapshots["find_client"] = snapshots["delete_phone"]
    searches = of_types(source[REQUESTS.name], "find_client")

    def build_outputs(_: Snapshot) -> Changes:
        outputs = {
            "search_results": search.find_clients_batch(
                snapshots["find_client"], searches
            )
        }
        for stage in LISTED_STAGES:
            outputs[f"listing_after_{stage}"] = listing.clients_with_phones(
                snapshots[stage]
            )
        return Changes(replace=outputs)

    matches = warehouse.apply(f"search and list {fingerprint}", build_outputs)[
        "search_results"
    ]
    return _session_totals(snapshots, searches, matches)


def prepare_directory(warehouse: Warehouse, source: TableFolder, step: str) -> int:
    """Prepare for multi-batch edits and return the highest client id they can reference.

    Missing directory tables are created from the source, or empty if the source has none.
    The id is recorded under ``step``, so it is stable across restarts.
    """

    def record_last_keys(tables: Snapshot) -> Changes:
        return Changes(
            last_keys=edits.keys_in_use(tables, set(EDIT_TYPES), tables.last_keys)
        )

    warehouse.create_tables(
        DIRECTORY, start_from=source if CLIENTS.name in source else None
    )
    return warehouse.apply(step, record_last_keys).last_keys[CLIENTS.name]


def _session_totals(
    after: dict[str, Snapshot], searches: DataFrame, matches: DataFrame
) -> DataFrame:
    outcomes = union_all(
        after[stage].written("request_outcomes") for stage in EDIT_TYPES
    )
    match_counts = matches.groupBy("request_id").count()
    search_type_expr = "'find_client' AS request_type"
    stages = F.posexplode(F.lit(list(SESSION_STAGES))).alias("position", "request_type")
    metric_dfs = [
        searches.sparkSession.range(1, numPartitions=1).select(stages),
        outcomes.selectExpr("request_type", "rows_affected", "1 AS request_count"),
        searches.select("request_id")
        .distinct()
        .selectExpr(search_type_expr, "1 AS request_count"),
        match_counts.selectExpr(search_type_expr, "count AS rows_affected"),
    ]
    # Add the stage label after aggregating so Spark can reuse the count for unchanged tables.
    for stage, tables in after.items():
        for spec, column in ((CLIENTS, "client_rows"), (PHONES, "phone_rows")):
            count_df = tables[spec.name].groupBy().count()
            metric_dfs.append(
                count_df.selectExpr(f"'{stage}' AS request_type", f"count AS {column}")
            )
    totals = (
        union_all(metric_dfs)
        .groupBy("request_type")
        .agg(
            F.expr("count(request_count) AS request_count"),
            F.expr("count_if(rows_affected > 0) AS success_count"),
            F.expr("coalesce(sum(rows_affected), 0) AS rows_affected"),
            F.expr("coalesce(sum(client_rows), 0) AS client_rows"),
            F.expr("coalesce(sum(phone_rows), 0) AS phone_rows"),
            F.expr("max(position) + 1 AS stage"),
        )
    )
    return totals.select("stage", *totals.columns[:-1]).orderBy("stage")


def _apply_requests(
    warehouse: Warehouse,
    data_dir: str,
    request_types: Sequence[str],
    last_known_client: int | None = None,
) -> Snapshot:
    source = TableFolder(warehouse.spark, data_dir)

    def build_changes(tables: Snapshot) -> Changes:
        requests = source[REQUESTS.name]
        return edits.apply_edits(
            tables,
            requests,
            request_types,
            tables.last_keys,
            last_known_client=last_known_client,
        )

    warehouse.create_tables(DIRECTORY, start_from=source)
    return warehouse.apply(
        f"{' '.join(request_types)} {source.fingerprint(REQUESTS.name)}", build_changes
    )
