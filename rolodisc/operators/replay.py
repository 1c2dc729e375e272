"""Replay a mixed feed of insert and delete statements as if they ran sequentially.

A row is valid from its insert until the next delete of its key or of a parent row. Parents don't
depend on children, so tables are processed one dependency level at a time. The parents' validity
intervals determine the interval each incoming row would have, and two statements conflict on a key
only if those intervals overlap. Conflicts are then resolved as in a regular load.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.functions.rules import per_table_expr, row_key, stored_column_exprs
from rolodisc.operators import integrity, loading
from rolodisc.operators.integrity import CONSTRAINT_KEY_COLUMNS, KEY_RULES, feed_lines
from rolodisc.operators.joins import (
    anti_join_large_table,
    repartition_by_row_count,
    prefilter,
    skew_join,
    union_all,
)
from rolodisc.operators.loading import UNIT_COLUMNS
from rolodisc.operators.ordering import (
    AFTER_ALL,
    BEFORE_ALL,
    with_running_aggregates,
    with_sort_position,
)
from rolodisc.schema import Tables, TableSpec, generations, get_parent_specs
from rolodisc.session import run_in_parallel
from rolodisc.sources.scratch import stage, stage_and_count

STATEMENT_COLUMNS = ["statement_id", "verb", "target_table"]
_VALID_UNTIL_EXPR = f"nvl(died, {AFTER_ALL})"
# A constraint key, and whether the row uses it as a foreign key rather than as its own key.
_KEY_USAGE_COLUMNS = [*CONSTRAINT_KEY_COLUMNS, "is_link"]


def replay_statements(
    tables: Tables, lines: DataFrame, specs: Sequence[TableSpec]
) -> Changes:
    """Apply the statements ordered by id, verb and table; ``specs`` must include all parents.

    An insert is atomic, and is rejected if it violates a constraint at that point in the feed. A
    delete cascades to descendant rows and frees their keys for reuse. Lines of rejected inserts are
    appended to ``refused_lines`` with a ``reason``, and the ``line_id`` of each remaining new row
    to ``inserted_rows``. Statements already in ``replayed_statements`` are skipped.
    """
    is_known_table = F.col("target_table").isin([spec.name for spec in specs])
    lines = lines.filter(F.col("verb").isin("insert", "delete") & is_known_table)
    if "replayed_statements" in tables:
        lines = anti_join_large_table(
            lines, tables["replayed_statements"], *STATEMENT_COLUMNS
        )
    ordered_lines = with_sort_position(
        lines.distinct(), [*STATEMENT_COLUMNS, "line_id"]
    )
    ordered_lines = ordered_lines.selectExpr("*", "statement_id AS unit")
    deletes = integrity.marks(
        feed_lines(ordered_lines, "delete", specs), specs, ["primary_key"], "place"
    )
    delete_keys, violations, *insert_keys_by_level = run_in_parallel(
        lines.sparkSession,
        [
            partial(stage, deletes),
            partial(
                stage,
                loading.value_faults(feed_lines(ordered_lines, "insert", specs), specs),
            ),
            *(partial(_offers, ordered_lines, level) for level in generations(specs)),
        ],
    )
    # Affected stored and loaded rows, with their insert (place) and delete (died) positions.
    row_versions: list[DataFrame] = []
    changes, outcomes = Changes(), []

    for index, level in enumerate(generations(specs)):
        delete_events = _endings(delete_keys, row_versions, level)
        delete_conditions = [
            f"target_table = '{spec.name}' AND died IS NOT NULL" for spec in level
        ]
        stored, *delete_counts = stage_and_count(
            _stored_deaths(tables, level, delete_events, insert_keys_by_level[index:]),
            *delete_conditions,
        )
        row_versions.append(stored)
        key_lookups = _look_up_insert_keys(
            *insert_keys_by_level[index], delete_keys, union_all(row_versions), level
        )
        inserts = feed_lines(ordered_lines, "insert", level)
        outcomes.append(
            _resolve_insert_outcomes(inserts, key_lookups, violations, level)
        )
        loaded = outcomes[-1].filter("reason IS NULL")
        row_versions.append(loaded.select(stored.columns))
        for spec, is_deleted, delete_count in zip(
            level, delete_conditions, delete_counts
        ):
            if delete_count:
                changes.remove[spec.name] = stored.filter(is_deleted).select(*spec.key)
            remaining = loaded.filter(f"target_table = '{spec.name}' AND died IS NULL")
            changes.append[spec.name] = remaining.selectExpr(stored_column_exprs(spec))

    all_outcomes = union_all(outcomes)
    rejected = all_outcomes.filter("reason IS NOT NULL")
    changes.append["refused_lines"] = rejected.select(*lines.columns, "reason")
    changes.append["inserted_rows"] = all_outcomes.filter(
        "reason IS NULL AND died IS NULL"
    ).selectExpr(
        "target_table AS table_name",
        f"{per_table_expr(specs, row_key)} AS row_key",
        "line_id",
    )
    changes.append["replayed_statements"] = ordered_lines.select(
        STATEMENT_COLUMNS
    ).distinct()
    return changes


def get_row_lineage(
    tables: Tables, inserted: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return each distinct row's table and key, plus its source ``line_id`` and text, if any."""

    def select_key_and_text(spec: TableSpec) -> DataFrame:
        text_expr = next(
            (field.name for field in spec.fields if field.max_length), "string(NULL)"
        )
        projected = tables[spec.name].selectExpr(
            f"'{spec.name}'", row_key(spec), text_expr
        )
        return projected.toDF(*join_keys, "row_text")

    join_keys = ["table_name", "row_key"]
    rows = union_all(map(select_key_and_text, specs))
    rows = repartition_by_row_count(rows, rows.count(), *join_keys).distinct()
    return rows.join(inserted, join_keys, "left").select(
        *join_keys, "line_id", "row_text"
    )


def _offers(placed: DataFrame, specs: Sequence[TableSpec]) -> tuple[DataFrame, int]:
    """Stage and count the constraint keys of the inserts into the given tables."""
    inserts = integrity.to_stored_form(feed_lines(placed, "insert", specs), specs)
    insert_keys = integrity.marks(inserts, specs, KEY_RULES, "place", *UNIT_COLUMNS)
    return stage_and_count(insert_keys.drop("column_name"))


def _filter_keys_for_tables(
    constraint_keys: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Keep the constraint keys that refer to a primary key or unique value of the given tables."""
    return constraint_keys.filter(
        F.substring_index("scope", ".", 1).isin([spec.name for spec in specs])
    )


def _endings(
    delete_keys: DataFrame,
    row_versions: Sequence[DataFrame],
    specs: Sequence[TableSpec],
) -> DataFrame:
    """Return the keys of direct and cascading deletes, with their earliest position as ``died``."""
    delete_events = _filter_keys_for_tables(delete_keys, specs).selectExpr(
        *CONSTRAINT_KEY_COLUMNS, "false AS is_link", "place AS died"
    )
    if parents := get_parent_specs(specs):
        deleted_rows = union_all(row_versions).filter("died IS NOT NULL")
        deleted_parent_keys = integrity.marks(
            deleted_rows, parents, ["primary_key"], "died"
        )
        delete_events = delete_events.union(
            deleted_parent_keys.selectExpr(
                *CONSTRAINT_KEY_COLUMNS, "true AS is_link", "died"
            )
        )
    return delete_events.groupBy(_KEY_USAGE_COLUMNS).agg(F.expr("min(died) AS died"))


def _stored_deaths(
    tables: Tables,
    specs: Sequence[TableSpec],
    delete_events: DataFrame,
    insert_keys_by_level: Sequence[tuple[DataFrame, int]],
) -> DataFrame:
    """Return stored rows that are deleted or match an insert key, with any delete position.

    No other row affects an outcome, so this single scan also serves the child tables.
    """

    def extract_constraint_keys(spec: TableSpec) -> DataFrame:
        columns = [
            f.name for f in spec.fields if f.name in spec.key or f.unique or f.parent
        ]
        rows = tables[spec.name].selectExpr(f"'{spec.name}' AS target_table", *columns)
        constraint_keys = integrity.marks(rows, [spec], KEY_RULES, *rows.columns)
        return constraint_keys.selectExpr(
            *rows.columns,
            *CONSTRAINT_KEY_COLUMNS,
            "rule_name = 'foreign_key' AS is_link",
        )

    delete_events, key_count = stage_and_count(delete_events)
    referenced_keys = _filter_keys_for_tables(
        union_all(insert_keys for insert_keys, _ in insert_keys_by_level), specs
    )
    filter_keys = delete_events.select(_KEY_USAGE_COLUMNS).union(
        referenced_keys.selectExpr(*CONSTRAINT_KEY_COLUMNS, "false AS is_link")
    )
    key_count += sum(insert_key_count for _, insert_key_count in insert_keys_by_level)
    matched = prefilter(
        union_all(map(extract_constraint_keys, specs)),
        filter_keys,
        _KEY_USAGE_COLUMNS,
        key_count,
    )
    rows = (
        skew_join(matched, delete_events, _KEY_USAGE_COLUMNS, "left")
        .groupBy(matched.drop(*_KEY_USAGE_COLUMNS).columns)
        .agg(F.expr("min(died) AS died"))
    )
    # Rows are deleted by key, so rows sharing a deleted key are removed even if their parent stays.
    key_deleted_at = (
        f"max(died) OVER (PARTITION BY target_table, {per_table_expr(specs, row_key)})"
    )
    return rows.withColumns(
        {"died": F.expr(f"nvl(died, {key_deleted_at})"), "place": F.expr(BEFORE_ALL)}
    )


def _look_up_insert_keys(
    insert_keys: DataFrame,
    insert_key_count: int,
    delete_keys: DataFrame,
    existing_rows: DataFrame,
    specs: Sequence[TableSpec],
) -> DataFrame:
    """Flag each insert key as ``is_held`` if a stored or parent row has it at that position.

    ``ends`` is the position where the new row would be deleted through that key, directly or by
    cascade. Keys that can cause neither a delete nor a rejection are filtered out.
    """
    related_specs = [*specs, *get_parent_specs(specs)]
    existing_keys = integrity.marks(
        existing_rows, related_specs, ["primary_key", "unique"], "place", "died"
    )
    delete_keys = _filter_keys_for_tables(delete_keys, specs).selectExpr(
        "*", "place AS deleted_at"
    )
    key_events = union_all(
        [
            prefilter(
                existing_keys, insert_keys, CONSTRAINT_KEY_COLUMNS, insert_key_count
            ),
            delete_keys,
        ]
    ).drop("column_name")
    key_events, event_count = stage_and_count(key_events)
    claim_expr = "if(unit IS NOT NULL AND rule_name != 'foreign_key', true, NULL)"
    key_lookups = with_running_aggregates(
        union_all([insert_keys, key_events]),
        CONSTRAINT_KEY_COLUMNS,
        before={
            "held_until": (
                "max",
                f"if(nvl(unit, deleted_at) IS NULL, {_VALID_UNTIL_EXPR}, NULL)",
            ),
            "earlier_claim": ("max", claim_expr),
        },
        after={
            "next_delete": ("min", "deleted_at"),
            "later_claim": ("max", claim_expr),
        },
        count=insert_key_count + event_count,
    )
    parent_deleted_at = f"nullif(held_until, {AFTER_ALL})"
    row_deleted_at = (
        f"if(rule_name = 'foreign_key' AND is_held, {parent_deleted_at}, next_delete)"
    )
    may_violate = "if(rule_name = 'foreign_key', NOT is_held, is_held OR earlier_claim OR later_claim)"
    return stage(
        key_lookups.filter("unit IS NOT NULL")
        .selectExpr("*", "coalesce(held_until > place, false) AS is_held")
        .selectExpr("*", f"{row_deleted_at} AS ends")
        .filter(f"ends IS NOT NULL OR {may_violate}")
        .select(*insert_keys.columns, "is_held", "ends")
    )


def _resolve_insert_outcomes(
    inserts: DataFrame,
    key_lookups: DataFrame,
    violations: DataFrame,
    specs: Sequence[TableSpec],
) -> DataFrame:
    """Add each insert's statement rejection ``reason`` and delete position (``died``), if any."""
    delete_positions = key_lookups.groupBy("place").agg(F.expr("min(ends) AS died"))
    key_claims = stage(
        key_lookups.filter("rule_name != 'foreign_key'")
        .join(delete_positions, "place")
        .groupBy(
            *UNIT_COLUMNS,
            "rule_name",
            *CONSTRAINT_KEY_COLUMNS,
            F.expr(f"nvl(ends, {AFTER_ALL}) AS era"),
        )
        .agg(
            F.expr("min(place) AS place"),
            F.expr(f"max({_VALID_UNTIL_EXPR}) AS until"),
            F.expr("count(*) > 1 OR any(is_held) AS is_hopeless"),
        )
    )
    # Two validity intervals overlap if both contain the point just before one of them ends, so
    # expand each claim on a key into one regular uniqueness check per such point in its interval.
    endpoints = key_claims.selectExpr(
        *CONSTRAINT_KEY_COLUMNS, "era", "until AS moment"
    ).distinct()
    point_claims = skew_join(
        key_claims, endpoints, [*CONSTRAINT_KEY_COLUMNS, "era"]
    ).filter("place < moment AND moment <= until")
    point_claims = point_claims.withColumn("scope", F.concat_ws("@", "scope", "moment"))
    conflict_flags = point_claims.groupBy(CONSTRAINT_KEY_COLUMNS).agg(
        F.expr("count(*) > 1 AS is_contested")
    )
    orphans = key_lookups.filter("rule_name = 'foreign_key' AND NOT is_held")
    constraint_checks = [
        skew_join(point_claims, conflict_flags, CONSTRAINT_KEY_COLUMNS).selectExpr(
            "*", "true AS is_claim"
        ),
        orphans.selectExpr(*UNIT_COLUMNS, "rule_name", "true AS is_hopeless"),
        violations.filter(F.col("target_table").isin([spec.name for spec in specs])),
    ]
    rejected = stage(loading.refused_units(stage(union_all(constraint_checks)), specs))
    return stage(
        skew_join(inserts, rejected, UNIT_COLUMNS, "left").join(
            delete_positions, "place", "left"
        )
    )
