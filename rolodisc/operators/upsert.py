"""Upsert new and corrected rows into related tables by primary key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rolodisc.changes import Changes
from rolodisc.functions.rules import stored_column_exprs, value_violation_expr
from rolodisc.operators.joins import skew_join, union_all
from rolodisc.schema import Tables, TableSpec, generations
from rolodisc.sources.scratch import stage


def upsert(tables: Tables, lines: DataFrame, specs: Sequence[TableSpec]) -> Changes:
    """Insert or fully replace each key's row using the valid line with the highest ``line_id``.

    Parent tables are merged first. A line is valid if it passes the value checks and its parents
    exist by then. ``specs`` must include those parents and declare no unique column. Keys that were
    'inserted' or 'updated' go to ``<table>_upserts``, and invalid lines to ``unusable_lines``.
    """
    if any(field.unique for spec in specs for field in spec.fields):
        raise ValueError("merging by key cannot keep other columns unique")
    primary_keys = {spec.name: list(spec.key) for spec in specs}
    changes, invalid_dfs = Changes(), []
    for spec in (spec for level in generations(specs) for spec in level):
        validated = lines.filter(F.col("target_table") == spec.name).distinct()
        validated = validated.selectExpr(
            "*", f"{value_violation_expr([spec])} AS reason"
        )
        for foreign_key in spec.foreign_keys:
            parent_keys = changes.result(tables, foreign_key.parent).select(
                primary_keys[foreign_key.parent]
            )
            validated = _validate_foreign_key(
                validated, parent_keys.toDF(foreign_key.name), foreign_key.name
            )
        validated = stage(validated)
        invalid_dfs.append(validated.filter("reason IS NOT NULL"))
        changed_rows = stage(
            _differences(tables[spec.name], validated.filter("reason IS NULL"), spec)
        )
        changes.remove[spec.name] = changed_rows.filter("outcome = 'updated'").select(
            *spec.key
        )
        changes.append[spec.name] = changed_rows.select(spec.columns)
        changes.append[f"{spec.name}_upserts"] = changed_rows.select(
            *spec.key, "outcome"
        )
    changes.append["unusable_lines"] = union_all(invalid_dfs)
    return changes


def _validate_foreign_key(
    lines: DataFrame, parent_keys: DataFrame, fk_column: str
) -> DataFrame:
    matched_keys = parent_keys.join(
        lines.select(fk_column).distinct(), fk_column
    ).withColumn("found", F.lit(True))
    reason = F.expr("coalesce(reason, if(found, NULL, 'foreign_key'))")
    return (
        skew_join(lines, matched_keys, fk_column, "left")
        .withColumn("reason", reason)
        .select(lines.columns)
    )


def _differences(
    stored: DataFrame, valid_lines: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the latest incoming row per key if it is new or changed, with an ``outcome``."""
    key_columns = list(spec.key)
    latest_row_expr = (
        f"max_by(struct({', '.join(stored_column_exprs(spec))}), line_id) AS offered"
    )
    latest = valid_lines.groupBy(key_columns).agg(F.expr(latest_row_expr))
    current = stored.join(latest, key_columns, "left_semi")
    current = current.select(*key_columns, F.struct(spec.columns).alias("current"))
    return (
        latest.join(current, key_columns, "left")
        .filter("NOT offered <=> current")
        .selectExpr(
            "offered.*", "if(current IS NULL, 'inserted', 'updated') AS outcome"
        )
    )
